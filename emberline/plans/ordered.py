"""Jobs that depend on the order of each sensor's (or source instance's) readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.timecols import epoch_us, micros
from emberline.operators import ordered as O
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.sources import read_table
from emberline.streams.corrected import Input, Rule, run_to_end

EVENT_ORDER = ["event_ts", "reading_id"]
ARRIVAL_ORDER = ["arrival_ts", "reading_id"]
# Readings as a stream; of the earlier ones, each sensor's last still matters.
VALID_READINGS = Input("sensor_readings", "event_ts", "sensor_id IS NOT NULL AND temperature <> -999.0",
                       ("sensor_id",), ("event_ts", "reading_id"))
# Segment widths: one hour of a sensor's history per in-segment window group; source
# instances are few and each holds a large share of all rows, so they get finer segments.
SENSOR_SEGMENT = "1h"
SHARD_SEGMENT = "10m"
# A sensor-hour or instance-segment above this many rows is cut into one-second pieces.
SPLIT_WIDTH, SPLIT_ROWS = "1s", 2_000_000
# Looking for previous readings, segments have to be long enough to hold many readings each.
LONG_SEGMENT, LONG_SPLIT_WIDTH = "1d", "10s"


def _split(raw: DataFrame) -> tuple:
    """Adaptive segments whose hotness is counted on the raw scan (a map-side count)."""
    return (SPLIT_WIDTH, SPLIT_ROWS, raw)


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_readings(read_table(spark, base_dir, "sensor_readings"))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the running sum of temperature in event-time order."""
    df = _valid(spark, base_dir).select("reading_id", "sensor_id", "event_ts", "temperature")
    out = O.running_sum(df, ["sensor_id"], EVENT_ORDER, "event_ts", SENSOR_SEGMENT,
                        "temperature", "running_sum", split=_split(_raw(spark, base_dir)))
    return out.select("reading_id", "sensor_id", "event_ts", "temperature", "running_sum")


def running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the highest temperature so far and the earliest time it was reached."""
    df = _valid(spark, base_dir).select("reading_id", "sensor_id", "event_ts", "temperature")
    packed = F.struct(F.col("temperature").alias("t"), (-epoch_us("event_ts")).alias("neg_us"))
    out = O.running_max_struct(df, ["sensor_id"], EVENT_ORDER, "event_ts", SENSOR_SEGMENT,
                               packed, "_max", split=_split(_raw(spark, base_dir)))
    return out.select("reading_id", "sensor_id", "event_ts",
                      F.col("_max.t").alias("max_temp"),
                      F.timestamp_micros(-F.col("_max.neg_us")).alias("max_ts"))


def spike_candidates(valid: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Valid readings, each once, with the previous reading of the same sensor (event-time order).

    ``valid`` may hold copies. ``raw`` (the scan the readings came from) is counted to find busy days of sensors."""
    df = valid.select("reading_id", "sensor_id", "event_ts", "temperature")
    rows = O.dealt(df, ["sensor_id"], "event_ts", LONG_SEGMENT, ["reading_id"], (LONG_SPLIT_WIDTH, SPLIT_ROWS, raw))
    return O.previous_dealt_row(rows, ["sensor_id"], EVENT_ORDER, ["temperature", "event_ts"]).drop(O.SEG)


def _ratio_exceeds(ratio) -> F.Column:
    prev = F.col("prev.temperature")
    return prev.isNotNull() & (prev > 0) & (F.try_divide(F.col("temperature"), prev) > ratio)


def spike_alerts(spark: SparkSession, base_dir: str, ratio: float = 1.1) -> DataFrame:
    """Readings more than ``ratio`` times the sensor's previous reading."""
    df = spike_candidates(valid_readings(_raw(spark, base_dir), dedupe=False), _raw(spark, base_dir))
    return (df.filter(_ratio_exceeds(F.lit(ratio)))
            .select("sensor_id", "reading_id", "event_ts", "temperature",
                    F.col("prev.temperature").alias("previous")))


def sensor_incidents(spark: SparkSession, base_dir: str, quiet: str = "5m", cold: float = 32.0, hot: float = 100.0,
                     ratio: float = 1.1) -> DataFrame:
    """Per sensor, incidents: runs of freezing, overheating and spike alerts without a pause longer than ``quiet``."""
    marks = {"freezing": F.col("temperature") < cold, "hot": F.col("temperature") > hot, "spike": _ratio_exceeds(F.lit(ratio))}
    alerts = (spike_candidates(valid_readings(_raw(spark, base_dir), dedupe=False), _raw(spark, base_dir))
              .select("sensor_id", "reading_id", "event_ts", "temperature", *(F.coalesce(m, F.lit(False)).alias(n) for n, m in marks.items()))
              .where("freezing OR hot OR spike"))
    alerts = storage.materialize(alerts)
    split = _split(alerts)
    alerts = O.previous_row(alerts, ["sensor_id"], EVENT_ORDER, "event_ts", SENSOR_SEGMENT, ["event_ts"], "before", split=split)
    pause = epoch_us("event_ts") - epoch_us("before.event_ts")
    alerts = alerts.withColumn("starts", F.when(pause <= micros(quiet), 0).otherwise(1))
    numbered = O.running_sum(alerts, ["sensor_id"], EVENT_ORDER, "event_ts", SENSOR_SEGMENT, "starts", "incident", split=split)
    return numbered.groupBy("sensor_id", "incident").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count("*").alias("n_alerts"),
        *(F.count_if(n).alias(f"n_{n}") for n in marks), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp")).drop("incident")


def spike_alerts_ttl(valid: DataFrame, ratio: float = 1.1, ttl: str = "1h",
                     raw: DataFrame | None = None) -> DataFrame:
    """Spike alerts where a sensor's state expires after ``ttl`` of event time without readings."""
    df = spike_candidates(valid, raw)
    fresh = (epoch_us("event_ts") - epoch_us("prev.event_ts")) < F.lit(micros(ttl))
    return (df.filter(_ratio_exceeds(F.lit(ratio)) & fresh)
            .select("sensor_id", "reading_id", "event_ts", "temperature",
                    F.col("prev.temperature").alias("previous")))


def spike_alerts_ttl_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings into a table of spike alerts (ratio 1.1), where a sensor's last reading is
    forgotten after an hour of event time. Late readings correct the alerts after them."""
    rule = Rule((VALID_READINGS,), lambda readings: spike_alerts_ttl(valid_readings(readings, dedupe=False), raw=readings),
                ("reading_id",), "event_ts")
    return run_to_end(spark, rule, base_dir, out_dir or storage.new_run_dir(spark, "spike_alerts_ttl_stream")).select(
        "sensor_id", "reading_id", "event_ts", "temperature", "previous")


def high_temp_count_by_shard(spark: SparkSession, base_dir: str, above: float = 30.0) -> DataFrame:
    """Per source instance, running count of readings above ``above`` in arrival order."""
    df = (_valid(spark, base_dir).filter(F.col("temperature") > above)
          .select("source_task", "reading_id", "arrival_ts"))
    out = O.running_count(df, ["source_task"], ARRIVAL_ORDER, "arrival_ts", SHARD_SEGMENT, "n",
                          split=_split(_raw(spark, base_dir)))
    return out.select("source_task", "reading_id", "n")


def high_temp_count_by_key(spark: SparkSession, base_dir: str, above: float = 60.0) -> DataFrame:
    """Running counts of readings above ``above``, per sensor and per source instance."""
    df = (_valid(spark, base_dir).filter(F.col("temperature") > above)
          .select("reading_id", "sensor_id", "source_task", "arrival_ts"))
    raw = _raw(spark, base_dir)
    by_key = O.running_count(df, ["sensor_id"], ARRIVAL_ORDER, "arrival_ts", SENSOR_SEGMENT,
                             "key_n", split=_split(raw))
    by_both = O.running_count(by_key, ["source_task"], ARRIVAL_ORDER, "arrival_ts", SHARD_SEGMENT,
                              "shard_n", split=_split(raw))
    return by_both.select("reading_id", "sensor_id", "source_task", "key_n", "shard_n")


def cyclic_counter(df: DataFrame, order: str, start: int = 1, step: int = 1, maximum: int = 10,
                   name: str = "seq", segment_rows: int = 1 << 20) -> DataFrame:
    """A counter over the whole table in ``order`` that wraps after ``maximum``.

    The global rank is built from per-segment counts (segments are ranges of the
    integer ``order`` column), so no single task sees the whole table.
    """
    ranked = O.running_count(df, [], [order], order, segment_rows, "_r")
    period = (maximum - start) // step + 1
    value = F.lit(start) + F.pmod(F.col("_r") - 1, F.lit(period)) * F.lit(step)
    return ranked.withColumn(name, value.cast("int")).drop("_r")


def cyclic_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number db_readings rows 1..10, wrapping, in reading_id order."""
    df = read_table(spark, base_dir, "db_readings").select("reading_id")
    return cyclic_counter(df, "reading_id").select("reading_id", "seq")


def parity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke-alert feed: number samples 1..10 as sensor ids, keep rows with an odd draw.

    The draw is a deterministic hash of the sample, standing in for the random
    integer of the original feed; ``abs(draw % 2) = 1`` keeps the odd ones and
    the counter value is emitted as text.
    """
    samples = distinct_readings(read_table(spark, base_dir, "smoke_samples"), "sample_id")
    numbered = cyclic_counter(samples.select("sample_id", "ts"), "sample_id", name="_n")
    draw = F.xxhash64("sample_id", "ts")
    return (numbered.withColumn("draw", draw)
            .filter(F.abs(F.col("draw") % 2) == 1)
            .select("sample_id", "ts", F.col("_n").cast("string").alias("sensor_id"), "draw"))


def sensor_outage_gaps(spark: SparkSession, base_dir: str, longer_than: str = "1h") -> DataFrame:
    """Per sensor, silent periods longer than ``longer_than`` between consecutive readings."""
    times = _valid_times(spark, base_dir)
    out = O.previous_row(times, ["sensor_id"], ["event_ts"], "event_ts", "1d",
                         ["event_ts"], "prev", split=_split(_raw(spark, base_dir)))
    gap_us = epoch_us("event_ts") - epoch_us("prev.event_ts")
    return (out.filter(F.col("prev").isNotNull() & (gap_us > micros(longer_than)))
            .select("sensor_id", F.col("prev.event_ts").alias("gap_start"),
                    F.col("event_ts").alias("gap_end"),
                    F.floor(gap_us / F.lit(1_000_000)).cast("long").alias("gap_seconds")))


def _valid_times(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = valid_readings(read_table(spark, base_dir, "sensor_readings"), dedupe=False)
    return raw.select("sensor_id", "event_ts").distinct()


def pressure_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pressure update, the sensor's previous pressure and the change from it."""
    df = (read_table(spark, base_dir, "pressure_updates").filter(F.col("sensor_num").isNotNull())
          .select("update_id", "sensor_num", "updated_ts", "pressure"))
    out = O.previous_row(df, ["sensor_num"], ["updated_ts", "update_id"], "updated_ts", "1d",
                         ["pressure"], "prev")
    previous = F.col("prev.pressure")
    return out.select("update_id", "sensor_num", "updated_ts", "pressure",
                      previous.alias("previous"),
                      (F.col("pressure") - previous).cast("decimal(16,5)").alias("delta"))
