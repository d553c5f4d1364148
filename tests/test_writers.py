"""Jobs' side effects: routed outputs, side outputs and quarantines are written whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from emberline.operators.routing import write_routes
from emberline.plans import customers, lateness, posts, readings
from emberline.sources import read_table
from tests.conftest import data_dir


def test_routes_written_to_their_own_outputs(spark, tmp_path):
    base = data_dir("odd")
    routed = readings.split_by_threshold(spark, base)
    write_routes(routed, str(tmp_path / "routes"), mode="overwrite")
    low = spark.read.parquet(str(tmp_path / "routes" / "route=low"))
    high = spark.read.parquet(str(tmp_path / "routes" / "route=high"))
    assert low.count() + high.count() == routed.count()
    assert low.filter(F.col("temperature") >= 100).count() == 0
    assert high.filter(F.col("temperature") < 100).count() == 0


def test_late_side_output_keeps_every_reading(spark, tmp_path):
    base = data_dir("odd")
    flagged = lateness.late_readings(read_table(spark, base, "sensor_readings"))
    lateness.write_late_outputs(flagged, str(tmp_path / "out"))
    late = spark.read.parquet(str(tmp_path / "out" / "late=true"))
    on_time = spark.read.parquet(str(tmp_path / "out" / "late=false"))
    assert late.count() > 0
    assert late.count() + on_time.count() == flagged.count()
    outputs = lateness.late_outputs(flagged)
    assert outputs["late"].count() == late.count()


def test_post_quarantine_holds_the_rejected_records(spark):
    base = data_dir("odd")
    log = read_table(spark, base, "post_log")
    rejected = posts.rejected_posts(log)
    accepted_records = (posts.P.parsed_posts(log).filter(F.col("reject_reason").isNull()).count())
    assert rejected.count() + accepted_records == log.filter(F.col("topic") == "posts").count()
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0


def test_customer_quarantine_reasons(spark):
    base = data_dir("odd")
    frames = read_table(spark, base, "customer_frames")
    bad = customers.quarantine(frames)
    good = customers.customer_topic_decode(spark, base)
    assert bad.count() + good.count() == frames.count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"short_frame", "bad_magic", "unknown_schema", "bad_json", "invalid_record"}
    assert "invalid_record" in reasons and "unknown_schema" in reasons


def test_keyword_posts_published_to_a_log_table(spark, tmp_path):
    from emberline.operators.topics import keyed_partitions, write_log
    base = data_dir("odd")
    records = keyed_partitions(posts.keyword_post_stream(spark, base), "msg_key", 3)
    write_log(records, str(tmp_path / "topic"), mode="overwrite")
    back = spark.read.parquet(str(tmp_path / "topic"))
    assert back.count() == records.count()
    assert back.groupBy("msg_key").agg(F.countDistinct("partition").alias("p")).filter(
        F.col("p") > 1).count() == 0
