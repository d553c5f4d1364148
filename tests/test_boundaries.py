"""Time ranges that reach the scan, odd frames and ids, repeated loads and redelivered readings."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from emberline.functions.readings import shortest_double_text
from emberline.operators.records import frame_parts
from emberline.plans import dashboards, joins, tables
from emberline.sources.tables import SCHEMAS
from emberline.streams.window_average import CelsiusWindowStream

START = datetime(2025, 3, 3)


def readings(spark, rows):
    """Readings from (id, sensor, seconds of the event, seconds of the arrival, temperature)."""
    at = lambda seconds: START + timedelta(seconds=seconds)
    return spark.createDataFrame([{"reading_id": i, "sensor_id": s, "event_ts": at(e), "arrival_ts": at(a),
                                   "temperature": t, "location": None, "source_task": 0} for i, s, e, a, t in rows],
                                 SCHEMAS["sensor_readings"])


@pytest.mark.parametrize("job", [dashboards.bucket_mean_filled, dashboards.trailing_max, dashboards.sensor_summary,
                                 dashboards.sustained_avg_alert, joins.fire_alert_counts])
def test_time_range_reaches_the_scan(spark, sf001, job):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        job(spark, sf001).explain("formatted")
    scans = [x for x in text.getvalue().split("\n") if "PushedFilters" in x and "temperature" in x]
    assert scans and all("GreaterThan" in x and "event_ts" in x for x in scans)


def test_schema_ids_above_31_bits(spark):
    frames = spark.createDataFrame([(bytearray(b"\0" + bytes([255] * 4) + b"{}"),), (bytearray(b"\0\0\0\0\2{}"),)], "value binary")
    assert [r.schema_id for r in frame_parts(frames).collect()] == [-1, 2]


def test_sensor_ids_match_to_the_very_end(spark):
    rows = readings(spark, [(1, "sensor_1\n", 0, 0, 5.0), (2, "sensor_1", 0, 0, 5.0)])
    got = {r.reading_id: r.status for r in rows.withColumn("status", tables.reading_status()).collect()}
    assert got == {1: "bad_sensor_id", 2: "ok"}


def test_doubles_as_plain_decimals(spark):
    values = [0.0005, 31.5, 30.0, -0.00001, 12345678.5, 1e8]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(shortest_double_text("v")).collect()
    assert [r[0] for r in got] == ["0.0005", "31.5", "30.0", "-0.00001", "12345678.5", "100000000.0"]


def test_loads_add_up(spark, tmp_path):
    first = readings(spark, [(1, "sensor_1", 0, 0, 5.0), (2, "sensor_1", 1, 1, 6.0)])
    tables.ingest_readings(spark, first, str(tmp_path))
    assert tables.ingest_readings(spark, readings(spark, [(3, "sensor_1", 2, 2, 7.0)]), str(tmp_path)).count() == 3
    assert tables.ingest_readings(spark, first, str(tmp_path)).count() == 3


def test_redelivery_in_a_later_batch_counts_once(spark, tmp_path):
    job = CelsiusWindowStream(spark, "", str(tmp_path))
    job.process_batch(readings(spark, [(1, "sensor_1", 0, 0, 32.0), (2, "sensor_1", 1, 1, 212.0)]), 0)
    job.process_batch(readings(spark, [(2, "sensor_1", 1, 1, 212.0)]), 1)
    job.flush()
    assert [r.avg_celsius for r in job.results().collect()] == [pytest.approx(50.0)]
