"""Boundary and tie cases on small rows built by the tests (times in seconds, one sensor)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.functions.readings import smoke_level, to_celsius
from emberline.operators import lateness as L
from emberline.operators import ordered as O
from emberline.operators import windows as W
from emberline.operators.asof import asof_latest
from emberline.operators.intervals import merge_intervals, rows_in_islands
from emberline.operators.tables import timestamp_id_cursor_filter
from emberline.plans.joins import fire_risk_alerts
from emberline.plans.ordered import spike_alerts_ttl, spike_candidates
from emberline.plans.readings import threshold_routes
from emberline.plans.tables import update_matched, upsert_changes

T0 = dt.datetime(2025, 3, 3)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def secs(ts) -> float:
    return round((ts - T0).total_seconds(), 6)


def readings(spark, pairs, sensor="s"):
    rows = [(i + 1, sensor, at(t), at(a if a is not None else t), v)
            for i, (t, v, a) in enumerate((p + (None,))[:3] for p in pairs)]
    return spark.createDataFrame(rows, "reading_id long, sensor_id string, event_ts timestamp, "
                                       "arrival_ts timestamp, temperature double")


def test_celsius_then_window_mean(spark):
    df = readings(spark, [(0, 32.0), (4.999, 212.0), (5, 50.0)]).withColumn(
        "c", to_celsius("temperature"))
    out = {secs(r.window_end): r.avg for r in
           W.window_avg(df, "sensor_id", "event_ts", "c", "5s").collect()}
    assert out == {5.0: 50.0, 10.0: 10.0}


def test_threshold_route_and_smoke_levels(spark):
    df = readings(spark, [(0, 99.99), (1, 100.0)])
    assert [r.route for r in threshold_routes(df).orderBy("reading_id").collect()] == ["low", "high"]
    levels = spark.createDataFrame([(3.0,), (3.1,), (6.0,), (6.1,), (None,)], "v double")
    assert [r.l for r in levels.select(smoke_level("v").alias("l")).collect()] == \
        ["Low", "Medium", "Medium", "High", None]


def test_window_min_row_ties_go_to_earliest(spark):
    df = readings(spark, [(1, 7.0), (2, 5.0), (3, 5.0)])
    out = W.window_extreme_row(df, "sensor_id", "event_ts", "15s",
                               ["temperature", "event_ts", "reading_id"], ["reading_id"]).first()
    assert out.reading_id == 2


def test_running_max_keeps_first_time_of_maximum(spark):
    df = readings(spark, [(1, 5.0), (2, 9.0), (3, 9.0), (4, 2.0)])
    packed = F.struct(F.col("temperature").alias("t"), (-F.unix_micros("event_ts")).alias("n"))
    out = O.running_max_struct(df, ["sensor_id"], ["event_ts", "reading_id"], "event_ts", "1s",
                               packed, "m").select(
        "event_ts", F.col("m.t").alias("max_temp"),
        F.timestamp_micros(-F.col("m.n")).alias("max_ts")).orderBy("event_ts").collect()
    assert [(r.max_temp, secs(r.max_ts)) for r in out] == [(5.0, 1.0), (9.0, 2.0), (9.0, 2.0),
                                                            (9.0, 2.0)]


def test_fire_risk_with_low_and_high(spark):
    hot = readings(spark, [(1, 101.0), (5, 101.0), (10, 100.0), (11, 101.0)])
    smoke = spark.createDataFrame([(1, at(5), 7.0), (2, at(10), 1.0)],
                                  "sample_id long, ts timestamp, smoke_value double")
    low = sorted(secs(r.event_ts) for r in fire_risk_alerts(hot, smoke, "Low").collect())
    high = sorted(secs(r.event_ts) for r in fire_risk_alerts(hot, smoke, "High").collect())
    assert low == [1.0, 11.0] and high == [5.0]


def test_switch_gates_half_open_interval(spark):
    switches = spark.createDataFrame([("s", 0, 10_000_000), ("s", 5_000_000, 2_000_000)],
                                     "sensor_id string, _s long, _e long")
    switches = switches.withColumn("_e", F.col("_s") + F.col("_e")).withColumn(
        "switch_id", F.monotonically_increasing_id())
    base_us = int((T0 - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    switches = switches.withColumn("_s", F.col("_s") + base_us).withColumn(
        "_e", F.col("_e") + base_us)
    islands = merge_intervals(switches, "sensor_id", "_s", "_e", "switch_id")
    assert islands.count() == 1
    rows = readings(spark, [(0, 1.0), (9, 1.0), (10, 1.0)])
    got = sorted(secs(r.event_ts) for r in
                 rows_in_islands(rows, islands, "sensor_id", "event_ts", "_s", "_e").collect())
    assert got == [0.0, 9.0]


def test_row_and_window_lateness(spark):
    # Arrivals in this order with event times 20, 11, 15, 4; delay 5; windows of 10.
    df = readings(spark, [(20, 1.0, 1), (11, 1.0, 2), (15, 1.0, 3), (4, 1.0, 4)])
    out = L.late_flags(L.with_watermark_column(df, "5s", segment="2s"), "10s").orderBy(
        "arrival_ts").collect()
    assert [secs(r.event_ts) for r in out if r.is_late] == [11.0, 4.0]
    assert [secs(r.event_ts) for r in out if r.late_for_window] == [4.0]


def test_allowed_lateness_counts(spark):
    # Arrivals (event times) 1, 3, 16, 4, 21, 5; delay 5, size 10, lateness 5.
    df = readings(spark, [(1, 1.0, 1), (3, 1.0, 2), (16, 1.0, 3), (4, 1.0, 4), (21, 1.0, 5),
                          (5, 1.0, 6)])
    fated = L.window_fate(L.with_watermark_column(df, "5s"), "10s", "5s")
    out = sorted((secs(r.window_end), r.n, r.kind) for r in L.lateness_counts(fated).collect())
    assert out == [(10.0, 2, "first"), (10.0, 3, "update"), (20.0, 1, "first"), (30.0, 1, "first")]


def test_spike_and_ttl(spark):
    df = readings(spark, [(0, 100.0), (1, 110.0), (2, 122.0), (3, 0.0), (4, 50.0)])
    got = spike_candidates(df).filter(
        (F.col("prev.temperature") > 0)
        & (F.try_divide("temperature", "prev.temperature") > 1.1)).collect()
    assert [(r.temperature, r.prev.temperature) for r in got] == [(122.0, 110.0)]
    ttl = readings(spark, [(0, 10.0), (3599, 20.0), (7199, 40.0)])
    alerts = spike_alerts_ttl(ttl).collect()
    assert [secs(r.event_ts) for r in alerts] == [3599.0]


def test_timestamp_id_cursor(spark):
    df = spark.createDataFrame([(at(5), 2), (at(5), 3), (at(6), 1)], "ts timestamp, id long")
    base_us = int((at(5) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    got = sorted((secs(r.ts), r.id) for r in
                 df.filter(timestamp_id_cursor_filter("ts", "id", base_us, 2)).collect())
    assert got == [(5.0, 3), (6.0, 1)]


def test_upsert_and_update_matched(spark):
    cols = ("reading_id long, reading_guid string, reading_timestamp timestamp, "
            "reading_value double, reading_description string, sensor_id string")
    target = spark.createDataFrame([(1, "g", at(0), 1.0, "a", "s")], cols)
    changes = spark.createDataFrame([(10, 1, 2.0, "b", at(1)), (11, 2, 3.0, "c", at(1))],
                                    "update_id long, reading_id long, reading_value double, "
                                    "reading_description string, update_ts timestamp")
    up = {r.reading_id: r.reading_description for r in upsert_changes(target, changes).collect()}
    matched = {r.reading_id: r.reading_description
               for r in update_matched(target, changes).collect()}
    assert up == {1: "b", 2: "c"} and matched == {1: "b"}


def test_asof_prefers_same_instant_right_row(spark):
    left = readings(spark, [(5, 1.0)])
    right = spark.createDataFrame([("s", at(5), 1, "x"), ("s", at(4), 2, "y")],
                                  "sensor_id string, rts timestamp, rid long, p string")
    got = asof_latest(left, right, ["sensor_id"], "event_ts", "rts", ["rid"], ["p"], "1s",
                      "hit").first()
    assert got.hit.p == "x"


def test_filter_series_anchors_the_pattern(spark):
    from emberline.operators.dashboard import filter_series
    # Made-up series for the test.
    df = spark.createDataFrame([("sensor_1", at(0)), ("sensor_10", at(0)), ("xsensor_1", at(0)),
                                ("sensor_1", at(-20))], "sensor string, ts timestamp")
    got = filter_series(df, "sensor", "sensor_1", "ts", "2025-03-03 00:00:00", "10s")
    assert [r.sensor for r in got.collect()] == ["sensor_1"]
