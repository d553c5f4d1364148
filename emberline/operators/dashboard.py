"""Dashboard-panel queries over a time series: filled buckets, gauges and alert rules.

Every panel is evaluated as of an explicit ``now``. Grids of empty buckets are
generated per series row with ``sequence`` + ``explode`` (bounded by the panel's
range), never by crossing two tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import epoch_us, micros, utc_micros


def matches_series(tag: str, pattern: str) -> Column:
    """True where a regular expression fits the whole tag, from the first to the last character."""
    return F.col(tag).rlike(rf"\A(?:{pattern})\z")


def filter_series(df: DataFrame, tag: str, pattern: str, ts: str, now: str,
                  last: str) -> DataFrame:
    """Rows of the series whose tag matches an anchored regular expression, with ``ts`` in
    ``(now - last, now]`` - a panel's series selector and time range."""
    end = utc_micros(now)
    return df.filter(matches_series(tag, pattern) & in_range(ts, end - micros(last), end, False, True))


def in_range(ts: str, start_us: int, end_us: int, closed_left: bool, closed_right: bool):
    """A time range on the column itself, which reaches the scan as a pushed filter."""
    t, start, end = F.col(ts), F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(end_us))
    left = t >= start if closed_left else t > start
    right = t <= end if closed_right else t < end
    return left & right


def _step_index(ts: str, origin_us: int, step_us: int, ceil: bool = False):
    """Index of the step holding ``ts``: floor((ts - origin) / step), or ceil with ``ceil``."""
    d = epoch_us(ts) - F.lit(origin_us)
    if ceil:
        d = d + F.lit(step_us - 1)
    return ((d - F.pmod(d, F.lit(step_us))) / F.lit(step_us)).cast("long")


def bucket_mean_filled(series: DataFrame, key: str, ts: str, value: str, now: str,
                       last: str = "1h", every: str = "5s") -> DataFrame:
    """Mean per key and bucket over ``[now - last, now)``; buckets without data are null."""
    now_us, span, step = utc_micros(now), micros(last), micros(every)
    start_us = now_us - span
    n = span // step
    recent = series.filter(in_range(ts, start_us, now_us, True, False))
    means = (recent.withColumn("_i", _step_index(ts, start_us, step))
             .groupBy(key, "_i").agg(F.avg(value).alias("mean_temp")))
    keys = recent.select(key).distinct()
    grid = keys.select(key, F.explode(F.sequence(F.lit(0).cast("long"),
                                                 F.lit(n - 1).cast("long"))).alias("_i"))
    return (grid.join(means, [key, "_i"], "left")
            .select(key, F.timestamp_micros(F.lit(start_us) + F.col("_i") * F.lit(step))
                    .alias("bucket"), "mean_temp"))


def sustained_avg_states(series: DataFrame, key: str, ts: str, value: str, now: str,
                         above: float, over: str = "5m", every: str = "1m",
                         span: str = "6h", hold_ticks: int = 6) -> DataFrame:
    """Alert-rule states per key and tick: ok, pending, alerting (held ``hold_ticks``) or no_data.

    Readings are summed per tick step ``(t - every, t]``; the trailing mean over
    ``over`` is a bounded window over the key's tick grid.
    """
    now_us, step = utc_micros(now), micros(every)
    start_us = now_us - micros(span)
    lookback = micros(over) // step
    n_ticks = micros(span) // step + 1
    candidates = series.filter(in_range(ts, start_us - micros(over), now_us, True, True))
    keys = candidates.select(key).distinct()
    steps = (candidates.filter(in_range(ts, start_us - micros(over), now_us, False, True))
             .withColumn("_k", _step_index(ts, start_us, step, ceil=True))
             .groupBy(key, "_k").agg(F.sum(value).alias("_s"), F.count(value).alias("_c")))
    grid = keys.select(key, F.explode(F.sequence(F.lit(-(lookback - 1)).cast("long"),
                                                 F.lit(n_ticks - 1).cast("long"))).alias("_k"))
    trailing = Window.partitionBy(key).orderBy("_k").rowsBetween(-(lookback - 1), 0)
    avg = (grid.join(steps, [key, "_k"], "left")
           .withColumn("_ws", F.sum("_s").over(trailing))
           .withColumn("_wc", F.sum("_c").over(trailing))
           .withColumn("avg_temp", F.when(F.col("_wc") > 0, F.col("_ws") / F.col("_wc")))
           .filter(F.col("_k") >= 0))
    held = Window.partitionBy(key).orderBy("_k").rowsBetween(-(hold_ticks - 1), 0)
    breach = F.col("avg_temp") > F.lit(above)
    staged = (avg.withColumn("_b", breach.cast("int"))
              .withColumn("_held", F.sum(F.coalesce(F.col("_b"), F.lit(0))).over(held))
              .withColumn("_seen", F.count(F.lit(1)).over(held)))
    state = (F.when(F.col("avg_temp").isNull(), "no_data")
             .when(~breach, "ok")
             .when((F.col("_held") == hold_ticks) & (F.col("_seen") == hold_ticks), "alerting")
             .otherwise("pending"))
    return staged.select(key, F.timestamp_micros(F.lit(start_us) + F.col("_k") * F.lit(step))
                         .alias("tick"), "avg_temp", state.alias("state"))
