"""Event-time timers per key, evaluated over a batch of ordered readings.

The rising-temperature rule: a rise arms a one-shot timer unless one is pending;
a fall, or a previous value that is absent or zero, cancels it; equal values
change nothing; a timer fires once event time passes its deadline.

Batch evaluation without a sequential pass over each key:

* a *stretch* starts at every cancelling row, and at every row more than
  ``duration`` after the one before it: no timer is pending there;
* inside a stretch, arms are chosen greedily (next arm = first rise after
  the last deadline) by a fold over the stretch's sorted rise times;
* only the last of them may still be pending when the stretch ends, and a
  cancelling row not later than its deadline cancels it.

The rows are shuffled once, by key and segment; after that only the rises and the
cancelling rows are, by stretch. The fold's group is one stretch: rises of one sensor
with no fall and no pause longer than ``duration`` in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import epoch_us, micros
from emberline.operators import ordered as O

#: Segments above this many rows are cut into pieces of this width.
PIECE, MAX_ROWS = "10s", 2_000_000


def rising_timer_firings(valid: DataFrame, key: str = "sensor_id", ts: str = "event_ts",
                         tiebreak: str = "reading_id", value: str = "temperature",
                         duration: str = "1s", segment: str = "1d") -> DataFrame:
    """One row per timer firing: key, armed_ts, fire_ts. Rows with the same ``tiebreak`` are copies."""
    dur = F.lit(micros(duration))
    order = [ts, tiebreak]
    rows = O.dealt(valid.select(key, ts, tiebreak, value), [key], ts, segment, [tiebreak], (PIECE, MAX_ROWS))
    rows = O.previous_dealt_row(rows, [key], order, [value, ts])
    prev, at = F.col("prev")[value], epoch_us(ts)
    cancel = prev.isNull() | (prev == 0.0) | (F.col(value) < prev)
    pause = F.col("prev").isNull() | (at - epoch_us(F.col("prev")[ts]) > dur)
    rows = rows.select(key, O.SEG, *order, at.alias("_t"), cancel.alias("_cancel"), pause.alias("_pause"),
                       (F.col(value) > prev).alias("_rise"),
                       F.when(cancel | pause, F.struct(at.alias("t"), F.col(tiebreak).alias("id"))).alias("_start"))
    rows = O.carry_in(rows, [key], {"start": F.max("_start")}, {"start": F.max}, nulls=False)
    before = F.greatest("_carry_start", F.max("_start").over(
        O.in_segment([key], order).rowsBetween(Window.unboundedPreceding, -1)))
    # a cancelling row starts a stretch, and ends the one before it
    stretch = F.when(F.col("_cancel"), before).otherwise(F.coalesce("_start", before))
    events = rows.withColumn("_stretch", stretch).where("CASE WHEN _cancel THEN NOT _pause ELSE _rise END")
    found = events.groupBy(key, "_stretch").agg(
        F.array_sort(F.collect_list(F.when(~F.col("_cancel"), F.col("_t")))).alias("_rises"),
        F.max(F.when(F.col("_cancel"), F.col("_t"))).alias("_end"))
    arms = F.aggregate("_rises", F.array().cast("array<long>"), lambda arms, t: F.when(
        (F.size(arms) == 0) | (t > F.element_at(arms, -1) + dur), F.concat(arms, F.array(t))).otherwise(arms))
    arms = found.select(key, "_end", F.explode(arms).alias("_arm"))
    return arms.where("_end IS NULL OR _end > _arm + " + str(micros(duration))).select(
        key, F.timestamp_micros("_arm").alias("armed_ts"), F.timestamp_micros(F.col("_arm") + dur).alias("fire_ts"))
