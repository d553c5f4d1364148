"""Per-sensor tumbling-window jobs over valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_start
from emberline.operators import windows as W
from emberline.operators.readings import valid_readings
from emberline.sources import read_table


def _readings(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    return valid_readings(read_table(spark, base_dir, "sensor_readings"), dedupe=dedupe)


def window_max(spark: SparkSession, base_dir: str, size: str = "10s") -> DataFrame:
    """Highest temperature per sensor and 10-second window (copies cannot change a max)."""
    return W.window_max(_readings(spark, base_dir, dedupe=False),
                        "sensor_id", "event_ts", "temperature", size)


def window_min_max(spark: SparkSession, base_dir: str, size: str = "5s") -> DataFrame:
    """Lowest and highest temperature per sensor and 5-second window."""
    return W.window_min_max(_readings(spark, base_dir, dedupe=False),
                            "sensor_id", "event_ts", "temperature", size)


def window_min_row(spark: SparkSession, base_dir: str, size: str = "15s") -> DataFrame:
    """The coldest whole reading per sensor and 15-second window; earliest wins ties."""
    out = W.window_extreme_row(_readings(spark, base_dir, dedupe=False), "sensor_id", "event_ts",
                               size, order=["temperature", "event_ts", "reading_id"],
                               carry=["reading_id", "event_ts", "temperature"])
    return out.select("sensor_id", "window_end", "reading_id", "event_ts", "temperature")


def window_first(spark: SparkSession, base_dir: str, size: str = "10s") -> DataFrame:
    """The first reading by event time per sensor and 10-second window."""
    out = W.window_extreme_row(_readings(spark, base_dir, dedupe=False), "sensor_id", "event_ts",
                               size, order=["event_ts", "reading_id"],
                               carry=["temperature"])
    return out.select("sensor_id", "window_end", "reading_id", "event_ts", "temperature")


def window_avg_mergeable(spark: SparkSession, base_dir: str, size: str = "15s") -> DataFrame:
    """Sum, count and mean temperature per sensor and 15-second window."""
    return W.window_sum_count_avg(_readings(spark, base_dir), "sensor_id", "event_ts",
                                  "temperature", size)


def keyed_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total temperature and reading count per sensor."""
    return (_readings(spark, base_dir).groupBy("sensor_id")
            .agg(F.sum("temperature").alias("sum_temp"), F.count("temperature").alias("n")))


def hourly_rollup(spark: SparkSession, base_dir: str, inner: str = "5s",
                  outer: str = "1h") -> DataFrame:
    """Unweighted hourly mean of 5-second window means, per sensor.

    Two chained aggregations; the second groups the (much smaller) window means
    by the hour their window starts in.
    """
    inner_means = (_readings(spark, base_dir)
                   .withColumn("_start", bucket_start("event_ts", inner))
                   .groupBy("sensor_id", "_start").agg(F.avg("temperature").alias("_mean")))
    return (inner_means.withColumn("bucket", bucket_start("_start", outer))
            .groupBy("sensor_id", "bucket")
            .agg(F.avg("_mean").alias("mean_temp"), F.count("*").alias("n_windows")))
