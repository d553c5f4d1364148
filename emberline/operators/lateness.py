"""Event-time progress replayed over the arrival order, and what it makes late.

The watermark of a row is the greatest event time among rows that arrived
before it, minus the allowed disorder (null before anything arrived). It is a
prefix maximum over the whole log in arrival order; ``prefix_max_before`` cuts
the log into arrival-time segments so no single task holds the whole log, and
only the per-segment maxima (one row per segment) pass through one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_end, epoch_us, micros
from emberline.operators.ordered import prefix_max_before

ARRIVAL_ORDER = ["arrival_ts", "reading_id"]
# Arrival-time segment of the replayed log handled by one in-segment window; a segment
# holding more than SEGMENT_ROWS rows (a burst of arrivals) is cut into one-second pieces.
ARRIVAL_SEGMENT = "1m"
FINE_SEGMENT = "1s"
SEGMENT_ROWS = 2_000_000


def with_watermark_column(df: DataFrame, delay: str, name: str = "watermark",
                          advances: Column | None = None, event: str = "event_ts",
                          order: list[str] = ARRIVAL_ORDER, arrival: str = "arrival_ts",
                          segment: str = ARRIVAL_SEGMENT,
                          copies: DataFrame | None = None,
                          max_segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add the replayed watermark: max event time of earlier arrivals minus ``delay``.

    ``advances`` limits which rows move event-time progress (a marker stream);
    all rows do by default. ``copies`` may give the same rows before
    deduplication, from which the per-segment maxima are then taken.
    """
    value = F.col(event) if advances is None else F.when(advances, F.col(event))
    out = prefix_max_before(df, [], order, arrival, segment, epoch_us(value), "_wm_us",
                            copies=copies, split=(FINE_SEGMENT, max_segment_rows))
    return (out.withColumn(name, F.timestamp_micros(F.col("_wm_us") - F.lit(micros(delay))))
            .drop("_wm_us"))


def late_flags(df: DataFrame, window: str, watermark: str = "watermark",
               event: str = "event_ts") -> DataFrame:
    """Row lateness (``event < watermark``) and window lateness (``watermark >= window end``)."""
    wm = F.col(watermark)
    end = bucket_end(event, window)
    return (df.withColumn("is_late", F.coalesce(F.col(event) < wm, F.lit(False)))
            .withColumn("late_for_window", F.coalesce(wm >= end, F.lit(False))))


def window_fate(df: DataFrame, size: str, lateness: str = "0s", watermark: str = "watermark",
                event: str = "event_ts") -> DataFrame:
    """Classify each row for its tumbling window: on_time, late_kept or dropped.

    A row is on time while its window is open (no watermark yet, or watermark
    below the window end), kept late within ``lateness`` after the end, and
    dropped after that.
    """
    end = bucket_end(event, size)
    wm_us = epoch_us(watermark)
    end_us = epoch_us(end)
    fate = (F.when(F.col(watermark).isNull() | (wm_us < end_us), "on_time")
            .when(wm_us < end_us + F.lit(micros(lateness)), "late_kept")
            .otherwise("dropped"))
    return df.withColumn("window_end", end).withColumn("fate", fate)


def lateness_counts(fated: DataFrame, key: str = "sensor_id",
                    order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Count at window close ('first'), then one 'update' per late-kept row with the running count.

    One window pass over each (key, window): the on-time count of the window
    and the arrival rank of each late-kept row, so no aggregate is joined back.
    """
    groups = Window.partitionBy(key, "window_end")
    on_time = F.col("fate") == "on_time"
    late = F.col("fate") == "late_kept"
    ranked = (fated.filter(on_time | late)
              .withColumn("_on_time", F.count(F.when(on_time, 1)).over(groups))
              .withColumn("_k", F.row_number().over(
                  groups.orderBy(F.when(on_time, 0).otherwise(1), *order))))
    base = F.col("_on_time")
    late_rank = F.col("_k") - base
    first_row = on_time & (F.col("_k") == 1)
    rows = ranked.filter(first_row | late)
    n = F.when(on_time, base).otherwise(base + late_rank)
    kind = F.when(on_time | ((base == 0) & (late_rank == 1)), "first").otherwise("update")
    reading = F.when(late, F.col("reading_id")).otherwise(F.lit(None).cast("long"))
    return rows.select(key, "window_end", n.cast("long").alias("n"), kind.alias("kind"),
                       reading.alias("reading_id"))
