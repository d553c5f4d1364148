"""User functions over windows and groups agree with the built-in aggregates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from emberline.operators import windows as W
from emberline.operators.extend import grouped_reduce, window_apply
from emberline.operators.readings import valid_readings
from emberline.sources import read_table
from tests.compare import assert_same_frames, frame_of_spark
from tests.conftest import data_dir


def _extremes(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"sensor_id": [rows["sensor_id"].iloc[0]],
                         "window_end": [rows["window_end"].iloc[0]],
                         "min_temp": [rows["temperature"].min()],
                         "max_temp": [rows["temperature"].max()]})


def test_window_apply_equals_built_in(spark):
    df = valid_readings(read_table(spark, data_dir("odd"), "sensor_readings"))
    got = window_apply(df, "sensor_id", "event_ts", "1d", _extremes,
                       "sensor_id string, window_end timestamp, min_temp double, max_temp double")
    want = W.window_min_max(df, "sensor_id", "event_ts", "temperature", "1d")
    assert_same_frames(frame_of_spark(got), frame_of_spark(want.select(*got.columns)))


def test_grouped_reduce_equals_sum(spark):
    df = valid_readings(read_table(spark, data_dir("odd"), "sensor_readings"))

    def total(values: pd.Series) -> float:
        return float(values.sum())

    got = grouped_reduce(df, ["sensor_id"], "temperature", total, "sum_temp")
    want = df.groupBy("sensor_id").agg(F.sum("temperature").alias("sum_temp"))
    assert_same_frames(frame_of_spark(got), frame_of_spark(want))
