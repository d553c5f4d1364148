"""Jobs that look up other tables: registry enrichment, as-of lookups, gating."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.readings import smoke_level
from emberline.functions.timecols import epoch_us, micros, utc_micros
from emberline.operators.asof import asof_latest
from emberline.operators.dashboard import in_range
from emberline.operators.intervals import merge_intervals, rows_in_islands
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.operators.timers import rising_timer_firings
from emberline.plans.dashboards import NOW
from emberline.plans.ordered import VALID_READINGS, spike_candidates
from emberline.sources import read_table
from emberline.streams.corrected import Input, Rule, run_to_end

FIRE_MESSAGE = "Risk of fire!"
DEFAULT_THRESHOLD = 4.0
HOT = 100.0


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def smoke_levels(samples: DataFrame) -> DataFrame:
    """Smoke samples once per id with their level; samples without a value are ignored."""
    s = distinct_readings(samples.filter(F.col("smoke_value").isNotNull()), "sample_id")
    return s.select("sample_id", "ts", smoke_level("smoke_value").alias("level"))


def fire_risk_alerts(valid: DataFrame, samples: DataFrame, level: str = "Low",
                     above: float = HOT, segment: str = "10m") -> DataFrame:
    """Hot readings while the fleet-wide latest smoke level (default Low) equals ``level``.

    The smoke stream is not keyed: its latest sample as of each reading's event
    time applies to every sensor, so the as-of lookup runs on time segments only.
    """
    hot = valid.filter(F.col("temperature") > above).select(
        "sensor_id", "reading_id", "event_ts", "temperature")
    looked = asof_latest(hot, smoke_levels(samples), [], "event_ts", "ts", ["sample_id"],
                         ["level"], segment, "_smoke")
    current = F.coalesce(F.col("_smoke.level"), F.lit("Low"))
    return (looked.withColumn("smoke_level", current).filter(F.col("smoke_level") == level)
            .select("sensor_id", "reading_id", "event_ts", "temperature", "smoke_level",
                    F.lit(FIRE_MESSAGE).alias("message")))


def fire_risk_alert_stream(spark: SparkSession, base_dir: str, level: str = "Low",
                           out_dir: str | None = None) -> DataFrame:
    """Stream readings and smoke samples into a table of fire-risk alerts: hot readings while smoke is
    ``level``. A sample that arrives late corrects the alerts after it."""
    smoke = Input("smoke_samples", "ts", "smoke_value IS NOT NULL", (), ("ts", "sample_id"))
    hot = replace(VALID_READINGS, keep=f"{VALID_READINGS.keep} AND temperature > {HOT}")
    rule = Rule((hot, smoke), lambda readings, samples: fire_risk_alerts(valid_readings(readings), samples, level),
                ("reading_id",), "event_ts")
    return run_to_end(spark, rule, base_dir, out_dir or storage.new_run_dir(spark, "fire_risk_alert_stream")).select(
        "sensor_id", "reading_id", "event_ts", "temperature", "smoke_level", "message")


def fire_alert_counts(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """Per sensor, fire-risk alerts (smoke Low) with event time in the last 24 hours."""
    end = utc_micros(now)
    recent = valid_readings(_readings(spark, base_dir).filter(
        in_range("event_ts", end - micros("24h"), end, False, True)))
    smoke = read_table(spark, base_dir, "smoke_samples").filter(F.col("ts") <= F.timestamp_micros(F.lit(end)))
    alerts = fire_risk_alerts(recent, smoke, "Low")
    return alerts.groupBy("sensor_id").agg(F.count("*").alias("total"))


def sensor_rule_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the threshold rules in force over time as intervals, to audit alert decisions.

    Of rules that take effect together the one with the greatest id holds. The last interval of
    a sensor is open; the threshold before the first is the default.
    """
    rules = (read_table(spark, base_dir, "threshold_rules").groupBy("sensor_id", "effective_ts")
             .agg(F.max(F.struct("rule_id", "threshold")).alias("_r")))
    order = Window.partitionBy("sensor_id").orderBy("effective_ts")
    return rules.select(
        "sensor_id", "_r.rule_id", "_r.threshold", F.col("effective_ts").alias("valid_from"),
        F.lead("effective_ts").over(order).alias("valid_to"),
        F.lag("_r.threshold", 1, DEFAULT_THRESHOLD).over(order).alias("previous_threshold"))


def threshold_alerts(valid: DataFrame, rules: DataFrame, default: float = DEFAULT_THRESHOLD,
                     segment: str = "1h", raw: DataFrame | None = None) -> DataFrame:
    """Rise-ratio alerts against each sensor's rule in force at the reading's event time.

    Only rises above the lowest threshold of all rules can be alerts; the rule in force is looked up for these.
    """
    lowest = rules.agg(F.least(F.min("threshold"), F.lit(default)).alias("_lowest"))
    rises = (spike_candidates(valid, raw).withColumn("previous", F.col("prev.temperature")).where("previous > 0")
             .withColumn("_ratio", F.try_divide("temperature", "previous"))
             .join(F.broadcast(lowest), F.col("_ratio") > F.col("_lowest")).drop("prev", "_ratio", "_lowest"))
    looked = asof_latest(rises, rules, ["sensor_id"], "event_ts", "effective_ts",
                         ["rule_id"], ["threshold"], segment, "_rule", counted=raw, nulls=False)
    threshold = F.coalesce(F.col("_rule.threshold"), F.lit(default))
    return (looked.withColumn("threshold", threshold)
            .filter(F.try_divide("temperature", "previous") > F.col("threshold"))
            .select("sensor_id", "reading_id", "event_ts", "temperature", "previous", "threshold"))


def threshold_alert_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings and rules into a table of alerts: rises over the previous reading by more than
    the ratio in force. Late readings and rules correct the alerts after them."""
    rules = Input("threshold_rules", "effective_ts", "sensor_id IS NOT NULL", ("sensor_id",), ("effective_ts", "rule_id"))
    rule = Rule((VALID_READINGS, rules), lambda readings, rules: threshold_alerts(valid_readings(readings, dedupe=False), rules, raw=readings),
                ("reading_id",), "event_ts")
    return run_to_end(spark, rule, base_dir, out_dir or storage.new_run_dir(spark, "threshold_alert_stream")).select(
        "sensor_id", "reading_id", "event_ts", "temperature", "previous", "threshold")


def _with_sensor_registry(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    registry = sensors.select("sensor_id", "model", "managed_by",
                              F.col("sensor_num").cast("double").alias("_num"))
    return readings.join(registry, "sensor_id", "left")


def readings_pressure_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading with its sensor's pressure as of the reading's event time."""
    readings = valid_readings(_readings(spark, base_dir)).select(
        "reading_id", "sensor_id", "event_ts", "temperature")
    sensors = read_table(spark, base_dir, "sensors")
    tagged = _with_sensor_registry(readings, sensors)
    arrived = _with_sensor_registry(valid_readings(_readings(spark, base_dir), dedupe=False), sensors)
    updates = read_table(spark, base_dir, "pressure_updates").filter(
        F.col("sensor_num").isNotNull()).withColumnRenamed("sensor_num", "_num")
    looked = asof_latest(tagged, updates, ["_num"], "event_ts", "updated_ts", ["update_id"],
                         ["pressure", "updated_ts"], "1d", "_p", counted=arrived)
    return looked.select("reading_id", "sensor_id", "event_ts", "temperature",
                         F.col("_p.pressure").alias("pressure"),
                         F.col("_p.updated_ts").alias("pressure_ts"))


def current_pressure(updates: DataFrame) -> DataFrame:
    """Latest pressure per sensor number by (updated_ts, update_id); a null pressure counts."""
    last = F.max(F.struct("updated_ts", "update_id", "pressure")).alias("_last")
    return (updates.filter(F.col("sensor_num").isNotNull()).groupBy("sensor_num").agg(last)
            .select(F.col("sensor_num").alias("_num"), F.col("_last.pressure").alias("pressure")))


def enrich_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with its sensor's model, manager and current pressure."""
    readings = distinct_readings(_readings(spark, base_dir).filter(F.col("sensor_id").isNotNull()))
    tagged = _with_sensor_registry(readings.select("reading_id", "sensor_id", "event_ts",
                                                   "temperature"),
                                   read_table(spark, base_dir, "sensors"))
    pressure = current_pressure(read_table(spark, base_dir, "pressure_updates"))
    return (tagged.join(pressure, "_num", "left")
            .select("reading_id", "sensor_id", "event_ts", "temperature", "model", "managed_by",
                    "pressure"))


def gated_readings(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings whose sensor has a switch open at the reading's event time."""
    spans = (switches.filter(F.col("duration_ms") > 0)
             .select("sensor_id", "switch_id", epoch_us("ts").alias("_s"),
                     (epoch_us("ts") + F.col("duration_ms") * 1000).alias("_e")))
    islands = merge_intervals(spans, "sensor_id", "_s", "_e", "switch_id")
    rows = distinct_readings(readings.filter(F.col("sensor_id").isNotNull()))
    return rows_in_islands(rows, islands, "sensor_id", "event_ts", "_s", "_e")


def gated_forwarding_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings and switches into a table of the readings whose sensor has a switch open."""
    readings = Input("sensor_readings", "event_ts", "sensor_id IS NOT NULL", ("sensor_id",), ("event_ts", "reading_id"))
    switches = Input("filter_switches", "ts", "duration_ms > 0", ("sensor_id",), ("unix_micros(ts) + duration_ms * 1000",))
    rule = Rule((readings, switches), lambda readings, switches: gated_readings(readings, switches).select(
        "reading_id", "sensor_id", "event_ts", "temperature"), ("reading_id",), "event_ts")
    return run_to_end(spark, rule, base_dir, out_dir or storage.new_run_dir(spark, "gated_forwarding_stream")).select(
        "reading_id", "sensor_id", "event_ts", "temperature")


def rising_alerts(valid: DataFrame, duration: str = "1s") -> DataFrame:
    """Per sensor, alerts when temperature kept rising for ``duration`` after a rise armed a timer.
    ``valid`` may hold copies of readings."""
    fired = rising_timer_firings(valid, duration=duration)
    message = F.concat(F.lit("Temperature of sensor "), F.col("sensor_id"),
                       F.lit(" monotonically increased for 1 second"))
    return fired.select("sensor_id", "armed_ts", "fire_ts", message.alias("message"))


def rising_temperature_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings into a table of alerts: temperature kept rising for one second after a rise armed a timer.

    Timers still pending when the input ends fire; readings that arrive later take such alerts back if they
    cancel the timer. A timer depends on the rises before it without a pause of a second; the day before
    the earliest new reading is looked at for them.
    """
    rule = Rule((VALID_READINGS,), lambda readings: rising_alerts(valid_readings(readings, dedupe=False)),
                ("sensor_id", "armed_ts"), "armed_ts", reach=dt.timedelta(seconds=1), days_before=1)
    return run_to_end(spark, rule, base_dir, out_dir or storage.new_run_dir(spark, "rising_temperature_alerts")).select(
        "sensor_id", "armed_ts", "fire_ts", "message")
