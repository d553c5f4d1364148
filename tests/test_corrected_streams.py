"""Alert streams fed in many batches: any arrival, redelivery and restarts give the result of a batch."""

from __future__ import annotations

import os

import pytest
from emberline.plans import joins, ordered
from emberline.sources import SCHEMAS
from emberline.streams import corrected

JOBS = {joins.fire_risk_alert_stream: {"smoke_samples": "sample_id"}, joins.threshold_alert_stream: {"threshold_rules": "rule_id"},
        joins.gated_forwarding_stream: {"filter_switches": "switch_id"}, joins.rising_temperature_alerts: {},
        ordered.spike_alerts_ttl_stream: {}}


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    readings = lambda *rows: spark.createDataFrame(rows, "reading_id long, sensor_id string, second long, temperature double").selectExpr(
        "reading_id", "sensor_id", "timestamp_seconds(1741000000 + second) AS event_ts", "timestamp_seconds(0) AS arrival_ts",
        "temperature", "CAST(NULL AS string) AS location", "0 AS source_task", "'sensor_readings' AS _table")
    rule = corrected.Rule((ordered.VALID_READINGS,), lambda r: ordered.spike_alerts_ttl(r.distinct(), raw=r), ("reading_id",), "event_ts")
    stream = corrected.CorrectedStream(spark, rule, "", str(tmp_path))
    for batch, (rows, alerts) in enumerate([
            ([(1, "a", 0, 50.0), (3, "a", 20, 60.0)], [(3, 50.0)]),
            ([(2, "a", 10, 58.0)], [(2, 50.0)]),  # the late reading explains one alert and raises another
            ([(4, "b", 5, 1.0)], [(2, 50.0)]),
            ([(5, "a", 200_000, 99.0), (6, "a", 200_001, 199.0)], [(2, 50.0), (6, 99.0)])]):
        for _ in range(2):
            stream.process_batch(readings(*rows), batch)
        assert sorted((r.reading_id, r.previous) for r in stream.results().collect()) == alerts


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_nothing_has_arrived(spark, tmp_path, job):
    for name in ["sensor_readings", *JOBS[job]]:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path), out_dir=str(tmp_path / "out")).count() == 0
