"""Streams that judge late readings, roll up hours and answer from their state, cut into batches and restarted."""

from __future__ import annotations

import datetime as dt

import pytest

from emberline.plans import reference_sql
from emberline.plans.windows import hourly_rollup
from emberline.sources import SCHEMAS, read_table, read_table_stream
from emberline.streams.late_readings import LatenessCounts, LateReadings
from emberline.streams.live_state import keep_latest, latest_of
from emberline.streams.rollups import hourly_means
from tests.compare import assert_same_frames, duck_connection, frame_of_duck, frame_of_spark
from tests.conftest import data_dir
from tests.test_streams import _arrival_chunks, _files_dir, _flush_copy


def expected(base, job):
    return frame_of_duck(duck_connection(base), reference_sql(job))


@pytest.fixture
def chunks(spark, tmp_path):
    return _arrival_chunks(spark, data_dir("sf0.01"), str(tmp_path / "chunks"), 5)


@pytest.mark.parametrize("kind, job", [(LateReadings, "late_readings_side_output"), (LatenessCounts, "allowed_lateness_counts_stream")])
def test_late_readings_are_judged_alike_in_any_batches(spark, tmp_path, chunks, kind, job, monkeypatch):
    base = data_dir("sf0.01")
    source = _files_dir(chunks, (0, 2))
    part = lambda n: spark.read.schema(SCHEMAS["sensor_readings"]).parquet(f"{chunks}/chunk={n:04d}")
    stream = kind(spark, source, str(tmp_path / "out"))
    stream.start(max_files_per_trigger=1).awaitTermination()
    assert stream.readings().where("late").count() > 0
    with monkeypatch.context() as patched:  # a stop after the readings are stored, before the batch is finished
        def stop(*args):
            raise RuntimeError("stopped")
        patched.setattr(stream, "update", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stream.process_batch(part(2), 2)
    _files_dir(chunks, (2, None))
    stream = kind(spark, source, str(tmp_path / "out"))
    stream.start(max_files_per_trigger=1).awaitTermination()
    stream.process_batch(part(1), 99)  # delivered again
    found = stream.readings().drop("late", "batch") if kind is LateReadings else stream.counts()
    assert_same_frames(frame_of_spark(found), expected(base, job))


def test_hours_of_a_stream_equal_those_of_the_table(spark, tmp_path):
    base = data_dir("sf0.01")
    log = read_table(spark, base, "sensor_readings")
    log.coalesce(1).write.parquet(str(tmp_path / "log/1"))
    _flush_copy(spark, log, str(tmp_path / "log/2"), sensor_id="end", temperature=1.0, reading_id=-1, event_ts=dt.datetime(2030, 1, 1))
    stream = hourly_means(read_table_stream(spark, str(tmp_path / "log/*"), "sensor_readings", 1), "40 days")
    (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", str(tmp_path / "c"))
     .option("path", str(tmp_path / "hours")).trigger(availableNow=True).start().awaitTermination())
    found = spark.read.parquet(str(tmp_path / "hours"))
    want = hourly_rollup(spark, base)
    assert_same_frames(frame_of_spark(found.where("sensor_id <> 'end'")), frame_of_spark(want))


def test_state_answers_with_the_latest_readings(spark, tmp_path):
    base = data_dir("odd")
    query = keep_latest(read_table_stream(spark, f"{base}/sensor_readings.parquet", "sensor_readings"), str(tmp_path / "c"))
    query.awaitTermination()
    assert_same_frames(frame_of_spark(latest_of(spark, str(tmp_path / "c"))), expected(base, "latest_reading"))
