"""Jobs without a SQL statement: round trips, brute-force checks and error bounds."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberline.functions.murmur2 import partition_for
from emberline.operators.records import classify_frames, resolve
from emberline.operators.readings import valid_readings
from emberline.plans import audits, customers, dashboards, ordered, tables, topics
from emberline.plans.tables import DB_COLUMNS, unwrap_envelope
from emberline.sources import SCHEMAS, read_table
from tests.conftest import data_dir

TABLE_SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_topic_write_partitioned(spark, tables_name):
    base = data_dir(tables_name)
    got = topics.topic_write_partitioned(spark, base).toPandas()
    readings = (read_table(spark, base, "sensor_readings").filter(F.col("sensor_id").isNotNull())
                .dropDuplicates(["reading_id"]).toPandas())
    readings["partition"] = readings["sensor_id"].map(lambda k: partition_for(k, 4))
    readings = readings.sort_values(["arrival_ts", "reading_id"])
    readings["offset"] = readings.groupby("partition").cumcount()
    merged = got.merge(readings[["reading_id", "sensor_id", "partition", "offset"]], on="reading_id",
                       suffixes=("", "_want"))
    assert len(merged) == len(got) == len(readings)
    assert (merged["msg_key"] == merged["sensor_id"]).all()
    assert (merged["partition"] == merged["partition_want"]).all()
    assert (merged["offset"] == merged["offset_want"]).all()
    assert got.groupby("msg_key")["partition"].nunique().max() == 1


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_framed_encode_round_trip(spark, tables_name):
    base = data_dir(tables_name)
    decoded = customers.customer_topic_decode(spark, base)
    frames = customers.framed_encode(spark, base)
    assert frames.filter(F.substring("value", 1, 5) != F.unhex(F.lit("0000000002"))).count() == 0
    again = classify_frames(frames.withColumn("log_ts", F.current_timestamp()), customers.REGISTRY)
    assert again.filter(F.col("outcome") != "ok").count() == 0
    back = resolve(again, customers.REGISTRY, customers.CUSTOMER_V2).select(
        "partition", "offset", *customers.CUSTOMER_V2.names())
    want = decoded.drop("schema_id")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_json_envelope_round_trip(spark, tables_name):
    base = data_dir(tables_name)
    db = read_table(spark, base, "db_readings")
    wrapped = tables.json_envelope(spark, base)
    sample = wrapped.limit(50).toPandas()
    for value in sample["value"]:
        doc = json.loads(value)
        assert list(doc) == ["data"] and len(doc["data"]) == 1
        assert sorted(doc["data"][0]) == sorted(DB_COLUMNS)
    back = unwrap_envelope(wrapped, SCHEMAS["db_readings"])
    assert back.exceptAll(db).count() == 0 and db.exceptAll(back).count() == 0
    keys = wrapped.join(db, "reading_id").filter(~F.col("msg_key").eqNullSafe(F.col("reading_guid")))
    assert keys.count() == 0


def test_convert_records_modes(spark):
    base = data_dir("sf0.01")
    out = tables.convert_records(spark, base)
    db = read_table(spark, base, "db_readings")
    assert out.count() == 3 * db.count()
    rows = out.filter(F.col("reading_id") == db.agg(F.min("reading_id")).first()[0]).collect()
    by_mode = {r.mode: r.value for r in rows}
    assert by_mode["text"].startswith("Struct{reading_id=")
    plain = json.loads(by_mode["json"])
    framed = json.loads(by_mode["json_with_schema"])
    assert sorted(plain) == sorted(DB_COLUMNS)
    assert [f["field"] for f in framed["schema"]["fields"]] == DB_COLUMNS
    assert framed["payload"]["reading_id"] == plain["reading_id"]


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_parity_alerts(spark, tables_name):
    base = data_dir(tables_name)
    got = ordered.parity_alerts(spark, base).toPandas()
    samples = read_table(spark, base, "smoke_samples").dropDuplicates(["sample_id"]).toPandas()
    samples = samples.sort_values("sample_id").reset_index(drop=True)
    samples["counter"] = (samples.index % 10 + 1).astype(str)
    merged = got.merge(samples, on="sample_id")
    assert len(merged) == len(got)
    assert (merged["sensor_id"] == merged["counter"]).all()
    assert (got["draw"].abs() % 2 == 1).all()
    draws = (read_table(spark, base, "smoke_samples").dropDuplicates(["sample_id"])
             .select(F.xxhash64("sample_id", "ts").alias("d")).toPandas())
    assert len(got) == int((draws["d"].abs() % 2 == 1).sum())


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_approx_percentiles_within_rank_bound(spark, tables_name):
    base = data_dir(tables_name)
    got = dashboards.approx_sensor_percentiles(spark, base).toPandas().set_index("sensor_id")
    values = valid_readings(read_table(spark, base, "sensor_readings")).select(
        "sensor_id", "temperature").toPandas()
    for sensor, group in values.groupby("sensor_id"):
        vals = group["temperature"].sort_values().to_numpy()
        n = len(vals)
        assert got.loc[sensor, "n"] == n
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            v = got.loc[sensor, col]
            lo, hi = (vals < v).sum() + 1, (vals <= v).sum()
            assert lo <= hi, f"{v} is not a value of {sensor}"
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("tables_name", TABLE_SETS)
def test_approx_distinct_within_bound(spark, tables_name):
    base = data_dir(tables_name)
    got = dashboards.approx_distinct_sensors_hourly(spark, base).toPandas()
    values = valid_readings(read_table(spark, base, "sensor_readings")).select(
        "sensor_id", "event_ts").toPandas()
    values["bucket"] = values["event_ts"].dt.floor("h")
    exact = values.groupby("bucket")["sensor_id"].nunique()
    merged = got.assign(bucket=pd.to_datetime(got["bucket"])).set_index("bucket").join(
        exact.rename("exact"))
    assert len(merged) == len(exact)
    err = (merged["n_sensors"] - merged["exact"]).abs()
    ok = (err <= 0.05 * merged["exact"]) | ((merged["exact"] < 20) & (err <= 1))
    assert ok.all()


def test_replication_resumes_and_is_idempotent(spark, tmp_path):
    base = data_dir("sf0.01")
    source = read_table(spark, base, "db_readings")
    start = (0, 0)
    run_dir = str(tmp_path / "replica")
    partial = tables.replicate(spark, source, run_dir, start, max_rows=300, max_increments=2)
    first_two = source.where(F.unix_micros("reading_timestamp") < tables.time_cuts(source, "reading_timestamp", 300)[1])
    assert 300 < partial.count() <= 600
    assert partial.exceptAll(first_two).count() == 0 and first_two.exceptAll(partial).count() == 0
    full = tables.replicate(spark, source, run_dir, start, max_rows=300)
    assert full.exceptAll(source).count() == 0 and source.exceptAll(full).count() == 0
    again = tables.replicate(spark, source, run_dir, start, max_rows=300)
    assert again.count() == source.count()


def test_increments_are_time_ranges_within_the_budget(spark):
    hour = 3_600_000_000
    times = [0, 0, 1, hour, hour + 1, 2 * hour] + [5 * hour + i // 4 * 1_000_000 for i in range(12)] + [9 * hour] * 7
    rows = spark.createDataFrame([(t,) for t in times], "us long").select(F.timestamp_micros("us").alias("ts"))
    cuts = tables.time_cuts(rows, "ts", 5)
    sizes = [sum(a <= t < b for t in times) for a, b in zip([0, *cuts], cuts)]
    assert sizes == [5, 5, 4, 4, 7] and tables.time_cuts(rows.where("false"), "ts", 5) == []


def test_applied_feed_leaves_nothing_behind(spark):
    base = data_dir("odd")
    changes = read_table(spark, base, "reading_updates")
    applied = tables.upsert_changes(read_table(spark, base, "db_readings"), changes)
    assert audits.behind_feed(applied, changes).count() == 0


def test_upsert_is_independent_of_batching(spark, tmp_path):
    from emberline.operators.tables import UpsertTable
    base = data_dir("odd")
    changes = read_table(spark, base, "pressure_updates").filter(F.col("sensor_num").isNotNull())
    one = UpsertTable(spark, str(tmp_path / "one"), ["sensor_num"], ["updated_ts", "update_id"])
    one.upsert(changes, "all")
    two = UpsertTable(spark, str(tmp_path / "two"), ["sensor_num"], ["updated_ts", "update_id"])
    halves = changes.randomSplit([0.5, 0.5], seed=7)
    two.upsert(halves[1], "b")
    two.upsert(halves[0], "a")
    two.upsert(changes, "again")
    a, b = one.read(), two.read()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_appends_land_once(spark, tmp_path):
    from emberline.operators.tables import BatchLedger, append_batches_once, append_once
    # Made-up rows for the test: two batches, one with a repeated reading.
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), ("a", 2, 2.0), ("b", 3, 3.0)],
                                 "batch_id string, reading_id long, v double")
    ledger = BatchLedger(spark, str(tmp_path / "ledger"))
    target = str(tmp_path / "target")
    assert append_batches_once(rows, "batch_id", target, ledger, key="reading_id") == ["a", "b"]
    assert append_batches_once(rows, "batch_id", target, ledger, key="reading_id") == []
    restarted = BatchLedger(spark, str(tmp_path / "ledger"))
    assert restarted.committed() == {"a", "b"}
    assert not append_once(rows.filter("batch_id = 'a'").drop("batch_id"), "a", target, restarted)
    assert sorted(r.reading_id for r in spark.read.parquet(target).collect()) == [1, 2, 3]
