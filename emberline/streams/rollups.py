"""Hourly means of short windows, kept by one stream with two aggregations in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.readings import is_valid_reading


def hourly_means(readings: DataFrame, delay: str = "1 day", every: str = "5 seconds") -> DataFrame:
    """Per sensor and hour, the unweighted mean of its means in windows of length ``every``.

    ``readings`` is a stream, or a table. An hour is appended once no reading up to ``delay`` late can
    change it; readings that are later still don't count. Copies within ``delay`` count once.
    """
    valid = readings.where(is_valid_reading()).withWatermark("event_ts", delay)
    valid = valid.dropDuplicatesWithinWatermark(["reading_id"]) if readings.isStreaming else valid.dropDuplicates(["reading_id"])
    short = valid.groupBy("sensor_id", F.window("event_ts", every)).agg(F.avg("temperature").alias("mean"))
    hourly = short.groupBy("sensor_id", F.window(F.window_time("window"), "1 hour").alias("hour")).agg(
        F.avg("mean").alias("mean_temp"), F.count("*").alias("n_windows"))
    return hourly.select("sensor_id", F.col("hour.start").alias("bucket"), "mean_temp", "n_windows")
