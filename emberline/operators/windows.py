"""Tumbling event-time window aggregates keyed by sensor.

Windows are epoch-aligned ``[start, end)`` and labelled by their end. Every
aggregate is mergeable, so Spark combines partial results before the shuffle
and a hot sensor only contributes one partial row per window and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_end


def with_window_end(df: DataFrame, ts: str, size: str, name: str = "window_end") -> DataFrame:
    return df.withColumn(name, bucket_end(ts, size))


def window_avg(df: DataFrame, key: str, ts: str, value: str, size: str,
               out: str = "avg") -> DataFrame:
    """Mean of ``value`` per key and window."""
    return (with_window_end(df, ts, size).groupBy(key, "window_end")
            .agg(F.avg(value).alias(out)))


def window_sum_count_avg(df: DataFrame, key: str, ts: str, value: str, size: str) -> DataFrame:
    """Sum, count and mean from one (sum, count) accumulator per key and window."""
    return (with_window_end(df, ts, size).groupBy(key, "window_end")
            .agg(F.sum(value).alias("sum_temp"), F.count(value).alias("n"))
            .withColumn("avg_temp", F.col("sum_temp") / F.col("n")))


def window_min_max(df: DataFrame, key: str, ts: str, value: str, size: str) -> DataFrame:
    return (with_window_end(df, ts, size).groupBy(key, "window_end")
            .agg(F.min(value).alias("min_temp"), F.max(value).alias("max_temp")))


def window_max(df: DataFrame, key: str, ts: str, value: str, size: str) -> DataFrame:
    return (with_window_end(df, ts, size).groupBy(key, "window_end")
            .agg(F.max(value).alias("max_temp")))


def window_extreme_row(df: DataFrame, key: str, ts: str, size: str, order: list[str],
                       carry: list[str], lowest: bool = True) -> DataFrame:
    """The whole row with the smallest (or greatest) ``order`` tuple per key and window.

    ``min(struct(order..., carry...))`` is a plain mergeable aggregate, so the
    row is found with partial aggregation instead of a sort per window.
    """
    packed = F.struct(*[F.col(c) for c in order + [c for c in carry if c not in order]])
    agg = F.min(packed) if lowest else F.max(packed)
    out = with_window_end(df, ts, size).groupBy(key, "window_end").agg(agg.alias("_row"))
    cols = list(dict.fromkeys(order + carry))
    return out.select(key, "window_end", *[F.col(f"_row.{c}").alias(c) for c in cols])
