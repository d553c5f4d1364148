"""Stream jobs equal their batch jobs, however the input is cut and across restarts."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from emberline.plans.lateness import celsius_window_avg_stream
from emberline.sources import read_table
from emberline.streams.window_average import CelsiusWindowStream
from tests.compare import assert_same_frames, frame_of_spark
from tests.conftest import data_dir


def _arrival_chunks(spark, base, folder, n_chunks):
    """Write the reading log as files in arrival order, cut at arrival-time boundaries."""
    log = read_table(spark, base, "sensor_readings")
    edges = log.select(F.percentile_approx(F.unix_micros("arrival_ts"),
                                           [i / n_chunks for i in range(1, n_chunks)], 10000)
                       .alias("e")).first()["e"]
    bounds = [None] + sorted(set(edges)) + [None]
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        part = log
        if lo is not None:
            part = part.filter(F.unix_micros("arrival_ts") > lo)
        if hi is not None:
            part = part.filter(F.unix_micros("arrival_ts") <= hi)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/chunk={i:04d}")
        time.sleep(0.01)
    return f"{folder}"


def _files_dir(folder, chunks=None):
    """Link the chunk files, in arrival order, into one flat folder the stream reads."""
    flat = folder + "_flat"
    os.makedirs(flat, exist_ok=True)
    names = sorted(os.listdir(folder))
    for name in names if chunks is None else names[chunks[0]:chunks[1]]:
        for f in sorted(os.listdir(os.path.join(folder, name))):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(flat, f"{name}-{f}"))
                time.sleep(0.01)
    return flat


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_celsius_stream_equals_batch(spark, tmp_path, files_per_batch):
    base = data_dir("sf0.01")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 6)
    src = _files_dir(chunks, (0, 3))
    job = CelsiusWindowStream(spark, src, str(tmp_path / "out"))
    checkpoint = str(tmp_path / "checkpoint")
    job.start(checkpoint, max_files_per_trigger=files_per_batch).awaitTermination()
    _files_dir(chunks, (3, None))
    job.start(checkpoint, max_files_per_trigger=files_per_batch).awaitTermination()
    job.flush()
    got = job.results()
    want = celsius_window_avg_stream(spark, base)
    assert got.count() == want.count()
    joined = got.withColumnRenamed("avg_celsius", "a").join(
        want.withColumnRenamed("avg_celsius", "b"), ["sensor_id", "window_end"], "full")
    gap = F.abs(F.col("a") - F.col("b"))
    assert joined.filter(gap.isNull() | (gap > 1e-9)).count() == 0


def test_ingest_stream_is_idempotent(spark, tmp_path):
    from emberline.plans.tables import readings_ingest_validate
    from emberline.streams.ingest import ReadingIngestStream
    base = data_dir("odd")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 4)
    src = _files_dir(chunks, (0, 2))
    job = ReadingIngestStream(spark, src, str(tmp_path / "out"))
    job.start(str(tmp_path / "cp"), 1).awaitTermination()
    _files_dir(chunks, (2, None))
    job.start(str(tmp_path / "cp"), 1).awaitTermination()
    # Deliver the whole log again through a fresh query: nothing changes.
    again = ReadingIngestStream(spark, src, str(tmp_path / "out"))
    again.start(str(tmp_path / "cp2"), 2).awaitTermination()
    got, want = job.readings(), readings_ingest_validate(spark, base)
    assert_same_frames(frame_of_spark(got), frame_of_spark(want))
    bad = want.filter(F.col("status") != "ok")
    assert_same_frames(frame_of_spark(job.quarantine().select(*bad.columns)), frame_of_spark(bad))


def test_spike_stream_equals_batch(spark, tmp_path):
    from emberline.plans.ordered import spike_alerts_ttl_stream
    from emberline.streams.spike_alerts import alerts_flush_row, start_spike_alert_stream
    base = data_dir("sf0.01")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 3)
    log = read_table(spark, base, "sensor_readings")
    # The delay covers the latest arrival in the tables, so every reading is on time; a final
    # far-future reading (made up for the test) moves the watermark past all of them.
    alerts_flush_row(spark, log).coalesce(1).write.parquet(f"{chunks}/chunk=9999")
    src = _files_dir(chunks)
    out, cp = str(tmp_path / "alerts"), str(tmp_path / "cp")
    start_spike_alert_stream(spark, src, out, cp, delay="40 hours",
                             max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    want = spike_alerts_ttl_stream(spark, base)
    assert_same_frames(frame_of_spark(got.select(*want.columns)), frame_of_spark(want))


def test_serving_tables_equal_batch(spark, tmp_path):
    from emberline.plans.dashboards import latest_reading, latest_window_max_serving
    from emberline.streams.serving import SensorServingTables
    base = data_dir("odd")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 4)
    job = SensorServingTables(spark, _files_dir(chunks), str(tmp_path / "serving"))
    job.seed_sensors(read_table(spark, base, "sensors"))
    job.start(str(tmp_path / "cp"), 1).awaitTermination()
    got = job.latest_reading.read().select("sensor_id", "reading_id", "event_ts", "temperature")
    assert_same_frames(frame_of_spark(got), frame_of_spark(latest_reading(spark, base)))
    got = job.latest_window_max.read().select("sensor_id", "window_end", "max_temperature")
    assert_same_frames(frame_of_spark(got), frame_of_spark(latest_window_max_serving(spark, base)))


def _flush_copy(spark, df, path, **values):
    """One row of ``df``'s shape far past the data, made up for the test to advance the watermark."""
    row = df.limit(1)
    for name, value in values.items():
        row = row.withColumn(name, F.lit(value).cast(df.schema[name].dataType))
    row.coalesce(1).write.parquet(path)


def test_threshold_and_fire_streams_equal_batch(spark, tmp_path):
    from emberline.plans.joins import fire_risk_alert_stream, threshold_alert_stream
    from emberline.streams.alerts import (start_fire_risk_alert_stream,
                                            start_threshold_alert_stream)
    from emberline.streams.spike_alerts import alerts_flush_row
    base = data_dir("sf0.01")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 3)
    log = read_table(spark, base, "sensor_readings")
    alerts_flush_row(spark, log).coalesce(1).write.parquet(f"{chunks}/chunk=9999")
    readings_dir = _files_dir(chunks)
    rules = read_table(spark, base, "threshold_rules")
    rules.coalesce(1).write.parquet(str(tmp_path / "rules" / "a"))
    _flush_copy(spark, rules, str(tmp_path / "rules" / "b"), sensor_id="~flush",
                effective_ts="2200-01-01 00:00:00", rule_id=-1)
    rules_dir = _files_dir(str(tmp_path / "rules"))
    smoke = read_table(spark, base, "smoke_samples")
    smoke.coalesce(1).write.parquet(str(tmp_path / "smoke" / "a"))
    _flush_copy(spark, smoke, str(tmp_path / "smoke" / "b"), ts="2200-01-01 00:00:00",
                sample_id=-1, smoke_value=1.0)
    smoke_dir = _files_dir(str(tmp_path / "smoke"))
    start_threshold_alert_stream(spark, readings_dir, rules_dir,
                                 str(tmp_path / "t_out"), str(tmp_path / "t_cp"),
                                 delay="40 hours", max_files_per_trigger=1).awaitTermination()
    want = threshold_alert_stream(spark, base)
    got = spark.read.parquet(str(tmp_path / "t_out")).select(*want.columns)
    assert_same_frames(frame_of_spark(got), frame_of_spark(want))
    start_fire_risk_alert_stream(spark, readings_dir, smoke_dir,
                                 str(tmp_path / "f_out"), str(tmp_path / "f_cp"),
                                 delay="40 hours", shards=4, max_files_per_trigger=1
                                 ).awaitTermination()
    want = fire_risk_alert_stream(spark, base)
    got = spark.read.parquet(str(tmp_path / "f_out")).select(*want.columns)
    assert_same_frames(frame_of_spark(got), frame_of_spark(want))


def test_gating_and_rising_streams_equal_batch(spark, tmp_path):
    from emberline.plans.joins import gated_forwarding_stream, rising_temperature_alerts
    from emberline.streams.alerts import (start_gated_forwarding_stream,
                                            start_rising_temperature_stream)
    from emberline.streams.spike_alerts import alerts_flush_row
    base = data_dir("odd")
    chunks = _arrival_chunks(spark, base, str(tmp_path / "chunks"), 3)
    log = read_table(spark, base, "sensor_readings")
    alerts_flush_row(spark, log).coalesce(1).write.parquet(f"{chunks}/chunk=9999")
    readings_dir = _files_dir(chunks)
    switches = read_table(spark, base, "filter_switches")
    switches.coalesce(1).write.parquet(str(tmp_path / "switches" / "a"))
    _flush_copy(spark, switches, str(tmp_path / "switches" / "b"), sensor_id="~flush",
                ts="2200-01-01 00:00:00", switch_id=-1, duration_ms=1)
    switches_dir = _files_dir(str(tmp_path / "switches"))
    start_gated_forwarding_stream(spark, readings_dir, switches_dir, str(tmp_path / "g_out"),
                                  str(tmp_path / "g_cp"), delay="40 hours",
                                  max_files_per_trigger=1).awaitTermination()
    want = gated_forwarding_stream(spark, base)
    got = spark.read.parquet(str(tmp_path / "g_out")).select(*want.columns)
    assert_same_frames(frame_of_spark(got), frame_of_spark(want))
    start_rising_temperature_stream(spark, readings_dir, str(tmp_path / "r_out"),
                                    str(tmp_path / "r_cp"), delay="40 hours",
                                    max_files_per_trigger=1).awaitTermination()
    want = rising_temperature_alerts(spark, base)
    got = spark.read.parquet(str(tmp_path / "r_out")).filter(F.col("sensor_id") != "~flush")
    assert_same_frames(frame_of_spark(got.select(*want.columns)), frame_of_spark(want))
