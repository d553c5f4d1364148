"""Stored hourly summaries that answer questions about any range of hours.

A summary holds what can be merged: number, sum, extremes and a quantile sketch (KLL) of the
values. A panel over a month reads some hundred small rows per series instead of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_start, micros, utc_micros
from emberline.operators.dashboard import in_range
from emberline.operators.tables import UpsertTable

#: Size of the sketches: ranks are off by about 0.3 % of the values, and up to this many values are kept exactly.
SKETCH_SIZE = 1000


class HourlySummaries:
    """A table with one summary for each ``key`` and UTC hour of the values added so far.

    Values come in numbered batches. A batch replaces the summaries of the hours that it touches by
    merged ones, so late values count in their own hour. Adding the last batch again, as after a
    stop, changes nothing. Each value must come in one batch only, and null values don't count.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.table = UpsertTable(spark, path, [key, "hour"], ["revision"])

    def add(self, values: DataFrame, ts: str, value: str, revision: int) -> None:
        """Add ``values`` as batch ``revision``; numbers must rise from batch to batch."""
        new = (values.where(F.col(value).isNotNull()).groupBy(self.key, bucket_start(ts, "1h").alias("hour"))
               .agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.min(value).alias("low"),
                    F.max(value).alias("high"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch")))
        if self.table.batches():
            touched = new.select(self.key, "hour")
            stored = self.table.read(F.col("revision") < revision).drop("revision").join(touched, [self.key, "hour"], "left_semi")
            new = merged(new.unionByName(stored), self.key, "hour")
        self.table.upsert(new.withColumn("revision", F.lit(revision).cast("long")), f"{revision:012d}")

    def ranges(self, now: str, days: Sequence[int]) -> DataFrame:
        """One merged summary per key for each of the last ``days`` before ``now``, a full hour.

        The hours of a day are merged first, so a day's summary is built once for all ranges.
        """
        end, day = utc_micros(now), micros("1d")
        if end % micros("1h"):
            raise ValueError(f"{now} is not a full hour")
        hours = self.table.read(in_range("hour", end - max(days) * day, end, True, False))
        age = F.ceil((F.lit(end) - F.unix_micros("hour")) / F.lit(day)).cast("int")
        per_day = merged(hours.withColumn("age", age), self.key, "age")
        inside = F.filter(F.array(*map(F.lit, days)), lambda d: d >= F.col("age"))
        return merged(per_day.withColumn("days", F.explode(inside)), self.key, "days")


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """The summaries that share ``keys`` as one."""
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def quantile(share: float, sketch: str = "sketch"):
    """The value below which about a ``share`` of all values lies; always one of them."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(share))
