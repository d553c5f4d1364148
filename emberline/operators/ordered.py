"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(ts)`` sends every row of a key to one task,
and a window with no partition sends the whole table to one task. Instead each
scan here cuts a key's ordered history into segments (epoch-aligned time buckets,
or ranges of an integer id), which must be monotone in the order:

1. aggregate each (key, segment) - a small table,
2. combine the aggregates of all *earlier* segments of the key with a window over
   that small table (the carry-in),
3. join the carry-in back on (key, segment) and finish with a window inside each
   segment, which is partitioned by (key, segment).

With ``split=(fine_width, max_rows)``, a (key, segment) holding more than
``max_rows`` rows is cut into sub-segments of ``fine_width`` (one extra count
pass), so a burst on a hot key is spread too.

The join and the in-segment window share one hash partitioning of the large
side, so a scan costs one shuffle of the rows plus shuffles of the small
segment table. When the segment table is small, adaptive execution turns the
join into a broadcast at run time; otherwise it stays a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from emberline.functions.timecols import bucket_index, micros

SEG = "_seg"


def with_segment(df: DataFrame, column: str, width: str | int) -> DataFrame:
    """Add the segment column: a time bucket index, or ``floor(value / width)`` for integers."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return df.withColumn(SEG, bucket_index(column, width))
    w = int(width)
    return df.withColumn(SEG, F.floor(F.col(column) / F.lit(w)).cast("long"))


def hot_segments(df: DataFrame, keys: Sequence[str], column: str, width: str,
                 max_rows: int) -> DataFrame:
    """The (key, segment of ``width``) pairs holding more than ``max_rows`` rows: one
    partial-aggregate pass, and a result as small as the number of hot segments."""
    coarse = bucket_index(column, width)
    return (df.groupBy(*keys, coarse.alias("_hc")).count().filter(F.col("count") > max_rows)
            .select(*keys, "_hc"))


def with_adaptive_segment(df: DataFrame, keys: Sequence[str], column: str, width: str,
                          fine_width: str, hot: DataFrame) -> DataFrame:
    """Segments of ``width``, where the ``hot`` ones are cut into sub-segments of ``fine_width``.

    Still monotone in time: ``coarse * ratio + fine offset``, with offset 0 outside
    the hot segments. ``hot`` is small, so it is broadcast.
    """
    ratio = micros(width) // micros(fine_width)
    right = hot.withColumn("_hot", F.lit(True))
    renamed = {k: f"_hk_{i}" for i, k in enumerate(keys)}
    tagged = df.withColumn("_coarse", bucket_index(column, width))
    cond = F.col("_coarse") == F.col("_hc")
    for k, alias in renamed.items():
        right = right.withColumnRenamed(k, alias)
        cond = cond & F.col(k).eqNullSafe(F.col(alias))
    joined = tagged.join(F.broadcast(right), cond, "left").drop("_hc", *renamed.values())
    offset = F.pmod(bucket_index(column, fine_width), F.lit(ratio))
    seg = F.col("_coarse") * F.lit(ratio) + F.when(F.col("_hot"), offset).otherwise(F.lit(0))
    return joined.withColumn(SEG, seg.cast("long")).drop("_coarse", "_hot")


def segmented(df: DataFrame, keys: Sequence[str], segment: str, width: str | int,
              split: tuple | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add the segment column, fixed-width or adaptive.

    ``split`` is ``(fine_width, max_rows)`` or ``(fine_width, max_rows, source)``: the
    rows of ``source`` (for example the scan before a deduplication, or before a
    filter) are counted to find the hot segments; any source gives a correct result,
    as long as one hot table is applied to all rows of the scan.
    """
    if split is None:
        return with_segment(df, segment, width)
    if hot is None:
        source = split[2] if len(split) > 2 and split[2] is not None else df
        hot = hot_segments(source, keys, segment, width, split[1])
    return with_adaptive_segment(df, keys, segment, width, split[0], hot)


def _segment_window(keys: Sequence[str]) -> Window:
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(SEG)


def _join_carry(df: DataFrame, carry: DataFrame, keys: Sequence[str], nulls: bool = True) -> DataFrame:
    """``carry`` joined on the keys and segment. Without ``nulls`` in the keys, rows that are dealt by
    them already stay where they are."""
    right = carry
    renamed = {k: f"_ck_{i}" for i, k in enumerate(keys)}
    for k, alias in renamed.items():
        right = right.withColumnRenamed(k, alias)
    right = right.withColumnRenamed(SEG, "_ck_seg")
    cond = F.col(SEG) == F.col("_ck_seg")
    for k, alias in renamed.items():
        cond = cond & (F.col(k).eqNullSafe(F.col(alias)) if nulls else F.col(k) == F.col(alias))
    joined = df.join(right, cond, "left")
    return joined.drop("_ck_seg", *renamed.values())


def carry_in(df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column],
             combine: dict[str, Callable[[Column], Column]], exclusive: bool = True,
             source: DataFrame | None = None, nulls: bool = True) -> DataFrame:
    """Join to every row the combination of its key's earlier segments' aggregates.

    ``aggregates`` maps a name to an aggregate expression per (key, segment);
    ``combine`` maps the same name to a window aggregate (``F.sum``, ``F.max``...)
    applied over the segments before the row's segment. Result columns are
    ``_carry_<name>``. ``source`` (same columns and segment column) may supply
    the segment aggregates instead of ``df`` - for example the rows before a
    deduplication, when the aggregate cannot be changed by exact copies.
    """
    seg_table = (df if source is None else source).groupBy(*keys, SEG).agg(
        *[e.alias(n) for n, e in aggregates.items()])
    frame = _segment_window(keys)
    frame = frame.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    carry = seg_table.select(*keys, SEG, *[fn(F.col(n)).over(frame).alias(f"_carry_{n}")
                                           for n, fn in combine.items()])
    return _join_carry(df, carry, keys, nulls)


def dealt(df: DataFrame, keys: Sequence[str], segment: str, width: str | int, ids: Sequence[str],
          split: tuple | None = None) -> DataFrame:
    """The rows of every (key, segment) together, in the only shuffle that later scans of them need.

    Keys are never null. Rows that are equal in ``ids`` are copies, of which one is kept; they share
    key and segment, so this needs no shuffle by ``ids``.
    """
    seg = segmented(df, keys, segment, width, split).repartition(*keys, SEG)
    return seg.dropDuplicates([*keys, SEG, *ids])


def previous_dealt_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                       name: str = "prev") -> DataFrame:
    """``previous_row`` of ``dealt`` rows, which stay so: their segment column is kept."""
    payload = F.struct(*[F.col(c) for c in columns])
    last = F.max(F.struct(*[F.col(c) for c in order], payload.alias("p")))
    carry = rows.groupBy(*keys, SEG).agg(last.alias("_last")).select(
        *keys, SEG, F.lag("_last.p").over(_segment_window(keys)).alias("_carry_p"))
    found = rows.withColumn(name, F.lag(payload).over(in_segment(keys, order)))
    found = _join_carry(found, carry, keys, nulls=False)
    return found.withColumn(name, F.coalesce(name, "_carry_p")).drop("_carry_p")


def in_segment(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(*keys, SEG).orderBy(*order)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                  width: str | int, name: str = "n",
                  split: tuple | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    seg = segmented(df, keys, segment, width, split)
    seg = carry_in(seg, keys, {"c": F.count(F.lit(1))}, {"c": F.sum})
    pos = F.row_number().over(in_segment(keys, order))
    return seg.withColumn(name, F.coalesce(F.col("_carry_c"), F.lit(0)) + pos) \
        .drop("_carry_c", SEG)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                width: str | int, value: str, name: str = "running_sum",
                split: tuple | None = None) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row."""
    seg = segmented(df, keys, segment, width, split)
    seg = carry_in(seg, keys, {"s": F.sum(value)}, {"s": F.sum})
    frame = in_segment(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    inner = F.sum(value).over(frame)
    carry = F.col("_carry_s")
    total = F.when(carry.isNull(), inner).when(inner.isNull(), carry).otherwise(carry + inner)
    return seg.withColumn(name, total).drop("_carry_s", SEG)


def running_max_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                       width: str | int, packed: Column, name: str,
                       split: tuple | None = None) -> DataFrame:
    """Running maximum of a struct (compared field by field) up to and including each row."""
    seg = segmented(df, keys, segment, width, split).withColumn("_packed", packed)
    seg = carry_in(seg, keys, {"m": F.max("_packed")}, {"m": F.max})
    frame = in_segment(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return (seg.withColumn(name, F.greatest(F.col("_carry_m"), F.max("_packed").over(frame)))
            .drop("_carry_m", "_packed", SEG))


def prefix_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                      width: str | int, value: str | Column, name: str,
                      copies: DataFrame | None = None,
                      split: tuple | None = None) -> DataFrame:
    """Greatest ``value`` over the key's rows strictly before each row (null for the first).

    ``copies`` may be the same rows before deduplication: a maximum does not
    change with exact copies, so the segment maxima are then taken from it with
    a map-side partial aggregate instead of a second deduplication.
    ``split=(fine_width, max_rows)`` cuts segments over ``max_rows`` rows into
    sub-segments of ``fine_width`` (see ``with_adaptive_segment``).
    """
    v = value if isinstance(value, Column) else F.col(value)
    hot = None
    if split is not None:
        counted = split[2] if len(split) > 2 and split[2] is not None else (
            df if copies is None else copies)
        hot = hot_segments(counted, keys, segment, width, split[1])
    seg = segmented(df, keys, segment, width, split, hot).withColumn("_v", v)
    source = None if copies is None else \
        segmented(copies, keys, segment, width, split, hot).withColumn("_v", v)
    seg = carry_in(seg, keys, {"m": F.max("_v")}, {"m": F.max}, source=source)
    frame = in_segment(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return (seg.withColumn(name, F.greatest(F.col("_carry_m"), F.max("_v").over(frame)))
            .drop("_carry_m", "_v", SEG))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                 width: str | int, columns: Sequence[str], name: str = "prev",
                 split: tuple | None = None) -> DataFrame:
    """Struct of ``columns`` from the key's preceding row in ``order`` (null for the first).

    The last row of each segment is ``max(struct(order..., columns...))``; the
    carry-in is that of the nearest earlier segment.
    """
    seg = segmented(df, keys, segment, width, split)
    payload = F.struct(*[F.col(c) for c in columns])
    last = F.max(F.struct(*[F.col(c) for c in order], payload.alias("p")))
    seg_table = seg.groupBy(*keys, SEG).agg(last.alias("_last"))
    carry = seg_table.select(*keys, SEG, F.lag(F.col("_last.p"), 1).over(_segment_window(keys))
                             .alias("_carry_p"))
    seg = _join_carry(seg, carry, keys)
    inner = F.lag(payload, 1).over(in_segment(keys, order))
    return seg.withColumn(name, F.coalesce(inner, F.col("_carry_p"))).drop("_carry_p", SEG)
