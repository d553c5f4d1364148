"""Tables that jobs write, read from their folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberline.operators.tables import UpsertTable
from emberline.plans import customers, lateness, posts, readings, tables, topics
from emberline.sources import read_table
from tests.conftest import data_dir


def test_routes_have_their_own_outputs(spark, tmp_path):
    base = data_dir("odd")
    rows = readings.split_by_threshold(spark, base, str(tmp_path / "a"))
    high = spark.read.parquet(str(tmp_path / "a/readings/route=high"))
    assert high.count() == rows.filter("route = 'high'").count() == rows.filter("temperature >= 100").count()
    rows = lateness.late_readings_side_output(spark, base, str(tmp_path / "b"))
    late = spark.read.parquet(str(tmp_path / "b/readings/late=true"))
    assert 0 < late.count() == rows.filter("is_late").count() < rows.count()


def test_rejected_rows_go_to_quarantine(spark, tmp_path):
    base = data_dir("odd")
    customers.customer_topic_decode(spark, base, str(tmp_path / "customers"))
    found = customers.classified(read_table(spark, base, "customer_frames")).groupBy(
        (F.col("outcome") == "ok").alias("ok")).count().collect()
    want = {r["ok"]: r["count"] for r in found}
    stored = {ok: spark.read.parquet(str(tmp_path / "customers" / name)).count()
              for ok, name in ((True, "customers"), (False, "quarantine"))}
    assert stored == {True: want.get(True, 0), False: want.get(False, 0)}
    posts.post_stream_load(spark, base, str(tmp_path / "posts"))
    assert spark.read.parquet(str(tmp_path / "posts/quarantine")).filter("reject_reason IS NULL").count() == 0


def test_restart_from_committed_offsets_reads_nothing_twice(spark, tmp_path):
    base = data_dir("sf0.01")
    first = topics.topic_resume(spark, base, str(tmp_path / "first"))
    assert first.count() > 0
    committed = spark.read.parquet(str(tmp_path / "first/offsets"))
    again, after = topics.consume(read_table(spark, base, "post_log").filter("topic IN ('posts', 'post_deletes')"),
                                  committed, str(tmp_path / "again"))
    assert again.count() == 0 and sorted(after.collect()) == sorted(committed.collect())


def test_applying_changes_again_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.01")
    once = tables.reading_changes_upsert(spark, base, str(tmp_path / "once"))
    twice = tables.upsert_changes(once, read_table(spark, base, "reading_updates"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_corrected_means_replace_emitted_ones(spark, tmp_path):
    corrected = lateness.window_avg_corrections(spark, data_dir("sf0.01"), out_dir=str(tmp_path))
    means = UpsertTable(spark, f"{tmp_path}/window_means", ["sensor_id", "window_end"], ["revision"]).read()
    assert means.count() == spark.read.parquet(f"{tmp_path}/windows").count()
    assert means.filter("revision = 1").count() == corrected.count() > 0
    assert means.filter("revision = 1 AND avg_celsius IS DISTINCT FROM full_avg").count() == 0
