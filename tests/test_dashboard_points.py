"""The dashboard's points: how rows arrive, and stops in between, change nothing."""

from __future__ import annotations

import os
import random

import pytest

from emberline.plans import dashboards, reference_sql
from emberline.sources import SCHEMAS, read_table
from emberline.streams import points
from emberline.streams.points import DashboardPoints
from tests.compare import assert_same_frames, duck_connection, frame_of_duck, frame_of_spark
from tests.conftest import data_dir

STREAMS = {"sensor_readings": "reading_id", "smoke_samples": "sample_id", "pressure_updates": "update_id"}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_gives_the_same_points(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(points, "MAX_BATCHES", 3)
    base = data_dir("odd")
    for name, key in STREAMS.items():  # scattered over files, with some rows delivered again
        rows = read_table(spark, base, name)
        again = rows.where(f"pmod(hash({key}, {seed}), 7) = 0")
        (rows.unionByName(again).selectExpr("*", f"pmod(xxhash64({key}, {seed}, rand({seed}) < 0.5), 6) AS file")
         .repartition(1).write.partitionBy("file").parquet(str(tmp_path / "all" / name)))
    draw = random.Random(seed)
    for step in range(3):
        for name in STREAMS:
            target = tmp_path / "in" / f"{name}.parquet"
            target.mkdir(parents=True, exist_ok=True)
            for file in sorted((tmp_path / "all" / name).glob("file=*/*.parquet")):
                copy = target / f"{file.parent.name}.parquet"
                if not copy.exists() and (step == 2 or draw.random() < 0.4):
                    os.link(file, copy)
        feed = DashboardPoints(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        feed.start(str(tmp_path / "checkpoint"), max_files_per_trigger=2).awaitTermination()
    expected = frame_of_duck(duck_connection(base), reference_sql("dashboard_point_feed"))
    assert_same_frames(frame_of_spark(feed.points()), expected)


def test_late_samples_take_alerts_back_and_restore_them(spark, tmp_path):
    def at(second):
        return spark.sql(f"SELECT timestamp_seconds(1741000000 + {second})").first()[0]

    feed = DashboardPoints(spark, "", str(tmp_path))

    def alerts(batch, *rows):
        for _ in range(2):  # a stopped batch runs again
            feed.process_batch(spark.createDataFrame(rows, points.EVENT), batch)
        return {(r.sensor, r.ts): r.value for r in feed.points().where("measurement = 'smoke_alerts'").collect()}

    hot = lambda i, second, sensor="1": ("temperature_readings", i, sensor, at(second), 120.0)
    smoke = lambda i, second, value: ("smoke_alerts", i, None, at(second), value)
    assert alerts(0, hot(1, 100), hot(2, 100), hot(3, 90_000 * 3)) == {("1", at(100)): 2, ("1", at(270_000)): 1}
    assert alerts(1, smoke(1, 50, 9.0)) == {}
    assert alerts(2, smoke(2, 100, 1.0)) == {("1", at(100)): 2, ("1", at(270_000)): 1}
    assert alerts(3, smoke(3, 100, 5.0), hot(4, 99, "2")) == {}
    assert alerts(4, hot(5, 270_000)) == {}
    assert alerts(5, smoke(4, 200_000, 3.0)) == {("1", at(270_000)): 2}


def test_empty_tables(spark, tmp_path):
    for name in STREAMS:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert dashboards.dashboard_point_feed(spark, str(tmp_path)).count() == 0
