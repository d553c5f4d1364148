"""Interval membership: which rows fall inside any of their key's open intervals.

Overlapping intervals of a key are first merged into disjoint islands
(gaps and islands over the key's intervals in start order). Each island is then
listed under every epoch-aligned bucket it overlaps, so a row joins on
(key, bucket) and matches at most one island: a plain equi-join with a range
condition, with no duplicate matches to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.timecols import epoch_us, micros
from emberline.operators import ordered as O


def merge_intervals(intervals: DataFrame, key: str, start_us: str, end_us: str,
                    order_tiebreak: str, segment: str = "1d") -> DataFrame:
    """Disjoint covering islands ``(key, start_us, end_us)`` of possibly overlapping intervals."""
    df = intervals.select(key, start_us, end_us, order_tiebreak,
                          F.timestamp_micros(start_us).alias("_start_ts"))
    reach = O.prefix_max_before(df, [key], [start_us, order_tiebreak], "_start_ts", segment,
                                end_us, "_reach")
    flagged = reach.withColumn("_new", F.when(F.col("_reach").isNull()
                                              | (F.col(start_us) > F.col("_reach")), 1)
                               .otherwise(0))
    numbered = O.running_sum(flagged, [key], [start_us, order_tiebreak], "_start_ts", segment,
                             "_new", "_island")
    return (numbered.groupBy(key, "_island")
            .agg(F.min(start_us).alias(start_us), F.max(end_us).alias(end_us))
            .drop("_island"))


def rows_in_islands(rows: DataFrame, islands: DataFrame, key: str, ts: str, start_us: str,
                    end_us: str, bucket: str = "1h") -> DataFrame:
    """Rows whose ``ts`` lies in ``[start, end)`` of an island of the same key."""
    width = micros(bucket)
    listed = islands.select(key, start_us, end_us, F.explode(F.sequence(
        F.floor(F.col(start_us) / width).cast("long"),
        F.floor((F.col(end_us) - 1) / width).cast("long"))).alias("_b"))
    tagged = rows.withColumn("_b", F.floor(epoch_us(ts) / width).cast("long"))
    cond = ((tagged[key] == listed[key]) & (tagged["_b"] == listed["_b"])
            & (epoch_us(tagged[ts]) >= listed[start_us]) & (epoch_us(tagged[ts]) < listed[end_us]))
    return tagged.join(listed, cond, "left_semi").drop("_b")
