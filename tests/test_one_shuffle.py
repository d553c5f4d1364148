"""Jobs over ordered readings shuffle the readings once, by sensor and time, and drop copies there."""

from __future__ import annotations

import pytest

from emberline.plans import joins, lateness, ordered
from emberline.sources import SCHEMAS

RULES = "rule_id long, sensor_id string, effective_ts timestamp, threshold double"


def _readings(spark, *rows):
    frame = spark.createDataFrame(rows, "reading_id long, sensor_id string, second double, temperature double")
    return frame.selectExpr("reading_id", "sensor_id", "timestamp_micros(1741046400000000 + CAST(second * 1000000 AS long)) AS event_ts",
                            "timestamp_seconds(0) AS arrival_ts", "temperature", "CAST(NULL AS string) AS location", "0 AS source_task")


#: Two sensors, a day apart at the middle, with a copy of every other reading.
ROWS = [(1, "a", 0.0, 50.0), (2, "a", 0.5, 60.0), (3, "a", 1.0, 61.0), (4, "a", 86_399.5, 10.0), (5, "a", 86_400.0, 99.0),
        (6, "a", 86_400.2, 98.0), (7, "b", 3.0, 1.0), (8, "b", 200_000.0, 9.0)]
ROWS = ROWS + ROWS[::2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_early_results_need_one_shuffle(spark, tmp_path):
    _readings(spark, *ROWS).select(*SCHEMAS["sensor_readings"].names).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    found = lateness.early_window_results(spark, str(tmp_path))
    assert _plan(found).count("Exchange") == 1
    rows = found.where("sensor_id = 'a' AND window_end < timestamp_seconds(1741046411)").orderBy("fire_ts").collect()
    assert [(r.n, r.avg_temp, r.is_final) for r in rows] == [(2, 55.0, False), *[(3, 57.0, False)] * 8, (3, 57.0, True)]


@pytest.mark.parametrize("job", ["rises", "timers"])
def test_readings_are_dealt_by_sensor_and_time_only(spark, job):
    readings = _readings(spark, *ROWS)
    if job == "timers":
        found = joins.rising_alerts(readings)
        expected = [("a", 0.5), ("b", 200_000.0)]
        actual = sorted(found.selectExpr("sensor_id", "(unix_micros(armed_ts) - 1741046400000000) / 1000000 AS second").collect())
    else:
        rules = spark.createDataFrame([(1, "b", None, 2.0)], RULES).selectExpr(
            "rule_id", "sensor_id", "timestamp_seconds(1741046500) AS effective_ts", "threshold")
        found = joins.threshold_alerts(readings, rules, raw=readings)
        expected = [(5, 10.0, 4.0), (8, 1.0, 2.0)]
        actual = sorted(found.select("reading_id", "previous", "threshold").collect())
    assert [tuple(r) for r in actual] == expected
    rows = found if job == "timers" else ordered.spike_candidates(readings, readings)
    assert "hashpartitioning(reading_id" not in _plan(rows) and "hashpartitioning(coalesce(sensor_id" not in _plan(rows)
