"""Two-input alert streams with keyed state: rules that change over time, and an unkeyed
control stream.

Both inputs are mapped to one event shape ``(key, ts, kind, id, value, label, sensor_id)``
where ``kind`` 0 is a control event (a rule or a smoke sample) and 1 a reading,
unioned, and grouped by key into ``transformWithStateInPandas``. Each key's
events are buffered in list state and released in ``(ts, kind, id)`` order once
the watermark has passed them, so a control event at the same instant applies
before a reading, and the alerts equal the batch jobs' for all events within
the watermark delay.

* Threshold alerts are keyed by sensor: the state is the previous temperature
  and the rule in force.
* Fire-risk alerts use the smoke stream, which applies to every sensor: each
  smoke sample is copied to a fixed number of shards, readings are keyed by a
  hash of their sensor into the same shards, and the state per shard is the
  latest smoke level. The copy factor is a parameter, not a function of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from emberline.functions.readings import is_valid_reading, smoke_level
from emberline.sources import read_table_stream

EVENT = "key string, ts timestamp, kind int, id long, value double, label string, sensor_id string"
_BUFFER = "ts long, kind int, id long, value double, label string, sensor_id string"


class OrderedReleaseProcessor(StatefulProcessor):
    """Buffers a key's events and applies them in (ts, kind, id) order behind the watermark."""

    output_columns: list[str] = []

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _BUFFER)
        self.init_state(handle)

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        raise NotImplementedError

    def apply(self, key: str, event: tuple) -> tuple | list | None:
        raise NotImplementedError

    def finish(self, key: str, watermark_us: int) -> tuple[list, int | None]:
        """After releasing: outputs due at the watermark and the next own deadline (micros)."""
        return [], None

    def _release(self, key: str, watermark_ms: int) -> pd.DataFrame:
        pending = sorted(self.buffer.get(), key=lambda e: (e[0], e[1], e[2])) \
            if self.buffer.exists() else []
        limit_us = watermark_ms * 1000
        out = []
        for event in (e for e in pending if e[0] <= limit_us):
            got = self.apply(key, event)
            if isinstance(got, list):
                out.extend(got)
            elif got is not None:
                out.append(got)
        due, deadline = self.finish(key, limit_us)
        out.extend(due)
        rest = [e for e in pending if e[0] > limit_us]
        self.buffer.clear()
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        wake = [t for t in ([rest[0][0]] if rest else []) + ([deadline] if deadline else [])]
        if rest:
            self.buffer.put(rest)
        if wake:
            self.handle.registerTimer(min(wake) // 1000 + 1)
        return pd.DataFrame(out, columns=self.output_columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            ts = chunk["ts"].astype("datetime64[us]").astype("int64")
            self.buffer.appendList(list(zip(ts.tolist(), chunk["kind"].tolist(),
                                            chunk["id"].tolist(), chunk["value"].tolist(),
                                            chunk["label"].tolist(),
                                            chunk["sensor_id"].tolist())))
        yield self._release(key[0], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._release(key[0], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


class ThresholdProcessor(OrderedReleaseProcessor):
    output_columns = ["sensor_id", "reading_id", "event_ts", "temperature", "previous",
                      "threshold"]

    def __init__(self, default: float = 4.0):
        self.default = default

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "t double")
        self.rule = handle.getValueState("rule", "threshold double")

    def apply(self, key, event):
        ts, kind, rid, value, _, sensor = event
        if kind == 0:
            self.rule.update((value,))
            return None
        threshold = self.rule.get()[0] if self.rule.exists() else self.default
        prev = self.last.get()[0] if self.last.exists() else None
        self.last.update((value,))
        if prev is not None and prev > 0 and value / prev > threshold:
            return (sensor, rid, pd.Timestamp(ts, unit="us"), value, prev, threshold)
        return None


class FireRiskProcessor(OrderedReleaseProcessor):
    output_columns = ["sensor_id", "reading_id", "event_ts", "temperature", "smoke_level",
                      "message"]

    def __init__(self, level: str = "Low"):
        self.level = level

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.smoke = handle.getValueState("smoke", "level string")

    def apply(self, key, event):
        ts, kind, rid, value, label, sensor = event
        if kind == 0:
            self.smoke.update((label,))
            return None
        current = self.smoke.get()[0] if self.smoke.exists() else "Low"
        if current == self.level:
            return (sensor, rid, pd.Timestamp(ts, unit="us"), value, current, "Risk of fire!")
        return None


class GateProcessor(OrderedReleaseProcessor):
    """Forward a reading while a switch of its sensor is open: the greatest end among
    switches opened at or before the reading lies after it."""

    output_columns = ["reading_id", "sensor_id", "event_ts", "temperature"]

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.open_until = handle.getValueState("open_until", "end_us long")

    def apply(self, key, event):
        ts, kind, rid, value, _, sensor = event
        until = self.open_until.get()[0] if self.open_until.exists() else None
        if kind == 0:
            end = ts + int(value)
            if until is None or end > until:
                self.open_until.update((end,))
            return None
        if until is not None and ts < until:
            return (rid, sensor, pd.Timestamp(ts, unit="us"), value)
        return None


class RisingTimerProcessor(OrderedReleaseProcessor):
    """A rise arms a one-shot event-time timer unless one is pending; a fall, or a previous
    value that is absent or zero, cancels it; the timer fires once event time passes it."""

    output_columns = ["sensor_id", "armed_ts", "fire_ts", "message"]

    def __init__(self, duration_us: int = 1_000_000):
        self.duration_us = duration_us

    def init_state(self, handle: StatefulProcessorHandle) -> None:
        self.prev = handle.getValueState("prev", "t double")
        self.timer = handle.getValueState("timer", "armed_us long")

    def _fire(self, key, armed_us):
        return (key, pd.Timestamp(armed_us, unit="us"),
                pd.Timestamp(armed_us + self.duration_us, unit="us"),
                f"Temperature of sensor {key} monotonically increased for 1 second")

    def apply(self, key, event):
        ts, _, _, value, _, _ = event
        out = []
        armed = self.timer.get()[0] if self.timer.exists() else None
        if armed is not None and armed + self.duration_us < ts:
            out.append(self._fire(key, armed))
            self.timer.clear()
            armed = None
        prev = self.prev.get()[0] if self.prev.exists() else None
        if prev is None or prev == 0.0 or value < prev:
            self.timer.clear()
        elif value > prev and armed is None:
            self.timer.update((ts,))
        self.prev.update((value,))
        return out

    def finish(self, key, watermark_us):
        armed = self.timer.get()[0] if self.timer.exists() else None
        if armed is None:
            return [], None
        if armed + self.duration_us < watermark_us:
            self.timer.clear()
            return [self._fire(key, armed)], None
        return [], armed + self.duration_us


def _readings_events(readings: DataFrame, key: F.Column, delay: str,
                     keep: F.Column | None = None) -> DataFrame:
    """Readings as events. Event time is declared before ``keep`` filters rows, so every
    reading of the stream advances the watermark, not only the kept ones."""
    valid = readings.withWatermark("event_ts", delay).filter(is_valid_reading())
    if keep is not None:
        valid = valid.filter(keep)
    valid = valid.dropDuplicatesWithinWatermark(["reading_id"])
    return valid.select(key.alias("key"), F.col("event_ts").alias("ts"), F.lit(1).alias("kind"),
                        F.col("reading_id").alias("id"), F.col("temperature").alias("value"),
                        F.lit(None).cast("string").alias("label"), "sensor_id")


def threshold_alert_events(readings: DataFrame, rules: DataFrame, delay: str) -> DataFrame:
    rule_events = rules.withWatermark("effective_ts", delay).select(
        F.col("sensor_id").alias("key"), F.col("effective_ts").alias("ts"), F.lit(0).alias("kind"),
        F.col("rule_id").alias("id"), F.col("threshold").alias("value"),
        F.lit(None).cast("string").alias("label"), "sensor_id")
    return _readings_events(readings, F.col("sensor_id"), delay).unionByName(rule_events)


def fire_risk_events(readings: DataFrame, smoke: DataFrame, delay: str, shards: int,
                     above: float = 100.0) -> DataFrame:
    shard = F.pmod(F.hash("sensor_id"), F.lit(shards)).cast("string")
    # The optimizer moves filters (and each part of a conjunction) that do not mention the
    # event-time column below the watermark. One CASE predicate on event_ts (never null)
    # stays above it, so cool readings still advance event time.
    hot_only = F.coalesce(F.when(F.col("event_ts").isNotNull(), F.col("temperature") > above),
                          F.lit(False))
    hot = _readings_events(readings, shard, delay, hot_only)
    # Exact copies of a sample set the same level at the same instant, so they need no removal.
    samples = smoke.filter(F.col("smoke_value").isNotNull()).withWatermark("ts", delay)
    every_shard = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: i.cast("string"))
    copies = samples.select(F.explode(every_shard).alias("key"), "ts", F.lit(0).alias("kind"),
                            F.col("sample_id").alias("id"), F.lit(None).cast("double").alias("value"),
                            smoke_level("smoke_value").alias("label"),
                            F.lit(None).cast("string").alias("sensor_id"))
    return hot.unionByName(copies)


def gated_events(readings: DataFrame, switches: DataFrame, delay: str) -> DataFrame:
    opens = (switches.withWatermark("ts", delay).filter(F.col("duration_ms") > 0).select(
        F.col("sensor_id").alias("key"), "ts", F.lit(0).alias("kind"), F.col("switch_id").alias("id"),
        (F.col("duration_ms") * 1000).cast("double").alias("value"),
        F.lit(None).cast("string").alias("label"), "sensor_id"))
    rows = (readings.withWatermark("event_ts", delay).filter(F.col("sensor_id").isNotNull())
            .dropDuplicatesWithinWatermark(["reading_id"])
            .select(F.col("sensor_id").alias("key"), F.col("event_ts").alias("ts"),
                    F.lit(1).alias("kind"), F.col("reading_id").alias("id"),
                    F.col("temperature").alias("value"), F.lit(None).cast("string").alias("label"),
                    "sensor_id"))
    return rows.unionByName(opens)


GATED_SCHEMA = "reading_id long, sensor_id string, event_ts timestamp, temperature double"
RISING_SCHEMA = "sensor_id string, armed_ts timestamp, fire_ts timestamp, message string"
THRESHOLD_SCHEMA = ("sensor_id string, reading_id long, event_ts timestamp, temperature double, "
                    "previous double, threshold double")
FIRE_SCHEMA = ("sensor_id string, reading_id long, event_ts timestamp, temperature double, "
               "smoke_level string, message string")


def _run(spark: SparkSession, events: DataFrame, processor, schema: str, out_dir: str,
         checkpoint: str):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    alerts = events.groupBy("key").transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append",
        timeMode="EventTime")
    return (alerts.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def start_threshold_alert_stream(spark: SparkSession, readings_dir: str, rules_dir: str,
                                 out_dir: str, checkpoint: str, delay: str = "5 seconds",
                                 max_files_per_trigger: int | None = None):
    """Threshold alerts from a readings stream and a rules stream, appended to a Parquet table."""
    readings = read_table_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)
    rules = read_table_stream(spark, rules_dir, "threshold_rules")
    return _run(spark, threshold_alert_events(readings, rules, delay), ThresholdProcessor(),
                THRESHOLD_SCHEMA, out_dir, checkpoint)


def start_fire_risk_alert_stream(spark: SparkSession, readings_dir: str, smoke_dir: str,
                                 out_dir: str, checkpoint: str, delay: str = "5 seconds",
                                 shards: int = 16, level: str = "Low",
                                 max_files_per_trigger: int | None = None):
    """Fire-risk alerts from a readings stream and the unkeyed smoke stream."""
    readings = read_table_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)
    smoke = read_table_stream(spark, smoke_dir, "smoke_samples")
    return _run(spark, fire_risk_events(readings, smoke, delay, shards), FireRiskProcessor(level),
                FIRE_SCHEMA, out_dir, checkpoint)


def start_gated_forwarding_stream(spark: SparkSession, readings_dir: str, switches_dir: str,
                                  out_dir: str, checkpoint: str, delay: str = "5 seconds",
                                  max_files_per_trigger: int | None = None):
    """Readings forwarded while a filter switch of their sensor is open, from two streams."""
    readings = read_table_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)
    switches = read_table_stream(spark, switches_dir, "filter_switches")
    return _run(spark, gated_events(readings, switches, delay), GateProcessor(), GATED_SCHEMA,
                out_dir, checkpoint)


def start_rising_temperature_stream(spark: SparkSession, readings_dir: str, out_dir: str,
                                    checkpoint: str, delay: str = "5 seconds",
                                    duration_us: int = 1_000_000,
                                    max_files_per_trigger: int | None = None):
    """Rising-temperature timer alerts per sensor with event-time timers."""
    readings = read_table_stream(spark, readings_dir, "sensor_readings", max_files_per_trigger)
    events = _readings_events(readings, F.col("sensor_id"), delay)
    return _run(spark, events, RisingTimerProcessor(duration_us), RISING_SCHEMA, out_dir,
                checkpoint)
