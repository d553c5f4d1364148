"""Rising-temperature timers against a row-by-row state machine."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from emberline.operators.readings import valid_readings
from emberline.operators.timers import rising_timer_firings
from emberline.plans.joins import rising_temperature_alerts
from emberline.sources import read_table
from tests.conftest import data_dir

EPOCH = dt.datetime(2025, 3, 3)


def simulate(rows, duration_us):
    """Reference state machine: rows are (key, ts_us, tiebreak, value) in any order."""
    out = []
    by_key = {}
    for key, ts, tb, v in rows:
        by_key.setdefault(key, []).append((ts, tb, v))
    for key, items in by_key.items():
        items.sort()
        prev = None
        pending = None
        for ts, _, v in items:
            if pending is not None and pending + duration_us < ts:
                out.append((key, pending, pending + duration_us))
                pending = None
            if prev is None or prev == 0.0 or v < prev:
                pending = None
            elif v > prev and pending is None:
                pending = ts
            prev = v
        if pending is not None:
            out.append((key, pending, pending + duration_us))
    return sorted(out)


def _frame(spark, rows):
    data = [(k, EPOCH + dt.timedelta(microseconds=t), i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "sensor_id string, event_ts timestamp, reading_id long, "
                                       "temperature double")


def _us(ts):
    return int((pd.Timestamp(ts) - pd.Timestamp(EPOCH)) / pd.Timedelta(microseconds=1))


def test_golden_case(spark):
    s = 1_000_000
    rows = [("a", 0, 50.0), ("a", 1 * s, 51.0), ("a", 5 * s, 51.0), ("a", 12 * s, 52.0),
            ("a", 15 * s, 49.0), ("a", 16 * s, 50.0)]
    got = rising_timer_firings(_frame(spark, rows), duration="10s").collect()
    assert sorted((_us(r.armed_ts) // s, _us(r.fire_ts) // s) for r in got) == [(1, 11), (16, 26)]


def test_zero_previous_and_deadline_ties(spark):
    s = 1_000_000
    # A zero previous value cancels; a reading exactly at the deadline is processed first.
    rows = [("b", 0, 0.0), ("b", 1, 5.0), ("b", 2, 6.0), ("b", 2 + s, 7.0), ("b", 3 + s, 6.0),
            ("c", 0, 1.0), ("c", 10, 2.0), ("c", 10, 3.0), ("c", 10 + s, 2.0)]
    got = rising_timer_firings(_frame(spark, rows), duration="1s").collect()
    expected = simulate([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], s)
    assert sorted((r.sensor_id, _us(r.armed_ts), _us(r.fire_ts)) for r in got) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_state_machine(spark, tables):
    base = data_dir(tables)
    valid = valid_readings(read_table(spark, base, "sensor_readings")).toPandas()
    rows = [(r.sensor_id, _us(r.event_ts), r.reading_id, r.temperature)
            for r in valid.itertuples()]
    expected = simulate(rows, 1_000_000)
    got = rising_temperature_alerts(spark, base).collect()
    actual = sorted((r.sensor_id, _us(r.armed_ts), _us(r.fire_ts)) for r in got)
    assert actual == expected
    assert all(r.message == f"Temperature of sensor {r.sensor_id} monotonically increased for 1 second"
               for r in got)
