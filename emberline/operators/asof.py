"""As-of lookups: for each left row, the latest right row at or before its time.

Spark has no as-of join, and a range join would pair every left row with every
earlier right row. Instead both sides are cut into the same epoch-aligned time
segments per key:

* inside a segment, left and right rows are merged in time order (right rows
  first at equal times) and a running ``last(..., ignorenulls)`` picks the
  latest right row;
* for rows whose latest right row lies in an earlier segment, a carry-in is
  taken from the per-segment last right rows (one row per key and segment).

No pairs are formed, and a hot key is spread over its segments. Segments with more rows than a
budget are cut into one-second pieces, the same for both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import epoch_us
from emberline.operators.ordered import SEG, _join_carry, hot_segments, with_adaptive_segment

#: Segments above this many rows are cut into pieces of this width.
MAX_ROWS, PIECE = 2_000_000, "1s"


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, right_order: Sequence[str], payload: Sequence[str],
                width: str = "1h", name: str = "asof", max_rows: int = MAX_ROWS,
                counted: DataFrame | None = None, nulls: bool = True) -> DataFrame:
    """Add ``name``: struct of the right row's ``payload`` (plus ``_t``, its time in micros).

    The chosen right row has the same ``keys`` (null-safe), ``right_ts <= left_ts``
    and the greatest ``(right_ts, *right_order)``. Null when there is none. Segments with more
    than ``max_rows`` rows are found by counting ``counted``, such as the scan before costly steps
    (by default ``left``), and ``right``. Without ``nulls`` in the keys, rows are shuffled once less.
    """
    keys = list(keys)
    times = [(left if counted is None else counted, left_ts), (right, right_ts)]
    hot = reduce(DataFrame.unionByName, (hot_segments(rows, keys, ts, width, max_rows) for rows, ts in times)).distinct()
    segmented = lambda rows, ts: with_adaptive_segment(rows, keys, ts, width, PIECE, hot)
    packed = F.struct(epoch_us(right_ts).alias("_t"), *[F.col(c) for c in right_order],
                      *[F.col(c) for c in payload])
    r = segmented(right, right_ts).select(
        *keys, SEG, epoch_us(right_ts).alias("_ot"), F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_ro{i}") for i, c in enumerate(right_order)], packed.alias("_r"))
    lcols = left.columns
    l_tagged = segmented(left, left_ts).select("*", epoch_us(left_ts).alias("_ot"), F.lit(1).alias("_side"))

    seg_last = r.groupBy(*keys, SEG).agg(F.max("_r").alias("_last"))
    left_segs = l_tagged.select(*keys, SEG).distinct().withColumn("_last", F.lit(None).cast(
        seg_last.schema["_last"].dataType))
    frame = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1) \
        if keys else Window.orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    segs = (seg_last.unionByName(left_segs).groupBy(*keys, SEG).agg(F.max("_last").alias("_last"))
            .withColumn("_carry", F.last("_last", ignorenulls=True).over(frame)))
    carry = segs.select(*keys, SEG, "_carry")

    merged = l_tagged.unionByName(r, allowMissingColumns=True)
    order = ["_ot", "_side"] + [f"_ro{i}" for i in range(len(right_order))]
    within = Window.partitionBy(*keys, SEG).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    merged = merged.withColumn("_in", F.last("_r", ignorenulls=True).over(within))
    lefts = merged.filter(F.col("_side") == 1)
    lefts = _join_carry(lefts, carry, keys, nulls)
    return lefts.select(*lcols, F.coalesce("_in", "_carry").alias(name))
