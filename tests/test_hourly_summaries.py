"""Ranges answered from hourly summaries against the readings themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from emberline.operators.readings import valid_readings
from emberline.operators.summaries import HourlySummaries, quantile
from emberline.plans.dashboards import sensor_range_summary
from emberline.sources import read_table
from tests.conftest import data_dir

START = dt.datetime(2025, 3, 3)


def rank_error(values: np.ndarray, found: float, share: float) -> float:
    """How far the ranks that ``found`` holds among the sorted values lie from ``share`` of them."""
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    assert low <= high, f"{found} is not one of the values"
    wanted = share * len(values)
    return max(0.0, low - wanted, wanted - high)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranges_equal_those_of_the_readings(spark, tmp_path, tables):
    base = data_dir(tables)
    got = {(r.sensor_id, r.days): r for r in sensor_range_summary(spark, base, out_dir=str(tmp_path)).collect()}
    readings = valid_readings(read_table(spark, base, "sensor_readings")).select("sensor_id", "event_ts", "temperature").toPandas()
    now, expected = dt.datetime(2025, 3, 31), 0
    for days in (1, 7, 28):
        inside = readings[(readings.event_ts >= now - dt.timedelta(days=days)) & (readings.event_ts < now)]
        for sensor, own in inside.groupby("sensor_id"):
            row, values = got[sensor, days], np.sort(own.temperature.to_numpy())
            expected += 1
            assert (row.n, row.min_temp, row.max_temp) == (len(values), values[0], values[-1])
            assert row.mean_temp == pytest.approx(values.mean())
            assert row.min_temp <= row.median_temp <= row.p95_temp <= row.max_temp
            assert rank_error(values, row.median_temp, 0.5) <= 0.01 * len(values) + 1
            assert rank_error(values, row.p95_temp, 0.95) <= 0.01 * len(values) + 1
    assert len(got) == expected > 0
    stored = HourlySummaries(spark, f"{tmp_path}/hours", "sensor_id").table.read()
    assert stored.count() == stored.select("sensor_id", "hour").distinct().count()


def test_batches_add_up_and_may_be_repeated(spark, tmp_path):
    draw = np.random.default_rng(3)
    values = draw.normal(size=60_000)
    rows = spark.createDataFrame([(str(i % 2), START + dt.timedelta(seconds=i % 10_000), float(v)) for i, v in enumerate(values)]
                                 + [("0", START, None)], "key string, ts timestamp, v double")
    hours = HourlySummaries(spark, f"{tmp_path}/t", "key")
    for revision, part in enumerate(["v < -1", "v >= -1 AND v < 1", "v >= 1 OR v IS NULL", "false"]):
        hours.add(rows.where(part), "ts", "v", revision)
    hours.add(rows.where("false"), "ts", "v", 3)
    hours.add(rows.where("v >= 1"), "ts", "v", 2)
    found = hours.ranges("2025-03-04 00:00:00", [1]).select("key", "n", "total", quantile(0.5).alias("median")).collect()
    assert len(found) == 2
    for row in found:
        own = np.sort(values[int(row["key"])::2])
        assert row.n == len(own) and row.total == pytest.approx(own.sum())
        assert rank_error(own, row["median"], 0.5) <= 0.01 * len(own) + 1


def test_ranges_start_at_full_hours(spark, tmp_path):
    with pytest.raises(ValueError, match="full hour"):
        HourlySummaries(spark, str(tmp_path), "key").ranges("2025-03-31 00:30:00", [1])
