"""Jobs that compare tables with each other, and readings with their own past."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_index, utc_hour_of_day
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.sources import read_table


def clean_id(sensor_id: str) -> Column:
    """A sensor id as the registry writes it: no spaces around it, A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(sensor_id), letters, letters.lower())


def sensor_registry_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor that any table names, whether it is registered and what refers to it.

    Finds unregistered, silent and misspelt sensors. Each table is counted by itself, so only
    one row per sensor and table is brought together.
    """
    table = lambda name: read_table(spark, base_dir, name)
    named = lambda name: table(name).where("sensor_id IS NOT NULL").withColumn("sensor", clean_id("sensor_id"))
    number = F.col("sensor_num").try_cast("decimal(38,0)")
    numbered = table("pressure_updates").where(F.rint("sensor_num") == F.col("sensor_num")).where(number.isNotNull()).withColumn(
        "sensor", F.concat(F.lit("sensor_"), number.cast("string")))
    rows = F.count("*")
    counts = [
        named("sensors").groupBy("sensor").agg(F.lit(True).alias("registered")),
        distinct_readings(named("sensor_readings")).groupBy("sensor").agg(
            rows.alias("n_readings"), F.count_if(F.col("sensor_id") != F.col("sensor")).alias("n_misspelt"),
            F.max("event_ts").alias("last_event_ts")),
        named("threshold_rules").groupBy("sensor").agg(rows.alias("n_rules")),
        named("filter_switches").groupBy("sensor").agg(rows.alias("n_switches")),
        numbered.groupBy("sensor").agg(rows.alias("n_pressure_updates"))]
    total = lambda name: F.coalesce(F.max(name), F.lit(0)).alias(name)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("sensor").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"), total("n_readings"), total("n_misspelt"),
        F.max("last_event_ts").alias("last_event_ts"), total("n_rules"), total("n_switches"), total("n_pressure_updates"))


def behind_feed(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Readings that ``table`` lacks or that don't hold their latest change, and how many changes are pending."""
    stored = table.select("reading_id", F.struct("reading_timestamp", "reading_value", "reading_description").alias("stored"))
    waiting = F.col("stored").isNull() | (F.col("update_ts") > F.col("stored.reading_timestamp"))
    latest = (distinct_readings(changes, "update_id").join(stored, "reading_id", "left").groupBy("reading_id").agg(
        F.max(F.struct("update_ts", "update_id", "reading_value", "reading_description")).alias("change"),
        F.first("stored").alias("stored"), F.count_if(waiting).alias("n_pending")))
    missing = F.col("stored").isNull()
    differs = lambda name: F.when(~missing, ~F.col(f"stored.{name}").eqNullSafe(F.col(f"change.{name}")))
    status = F.when(missing, "missing").when(F.col("n_pending") > 0, "behind").otherwise("overwritten")
    return latest.select(
        "reading_id", status.alias("status"), "change.update_id", "change.update_ts", differs("reading_value").alias("value_differs"),
        differs("reading_description").alias("description_differs"), "n_pending").where(
        "status = 'missing' OR value_differs OR description_differs")


def change_feed_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that db_readings has caught up with its change feed; lists the readings that have not."""
    return behind_feed(read_table(spark, base_dir, "db_readings"), read_table(spark, base_dir, "reading_updates"))


def unusual_readings(spark: SparkSession, base_dir: str, days: int = 7, at_least: int = 10, spreads: float = 3.0) -> DataFrame:
    """Readings far from what their sensor showed at that hour of day on the ``days`` days before.

    Each hour is summed up once, and up to ``days`` such sums make a baseline. They are merged around
    the common mean, which keeps small spreads exact.
    """
    hour = ["sensor_id", "hour", "day"]
    valid = valid_readings(read_table(spark, base_dir, "sensor_readings")).select(
        "sensor_id", "reading_id", "event_ts", "temperature", utc_hour_of_day("event_ts").alias("hour"),
        bucket_index("event_ts", "1d").alias("day"))
    n, mean = F.count("*"), F.avg("temperature")
    hours = valid.groupBy(*hour).agg(
        F.struct(n.alias("n"), mean.alias("mean"), (F.var_pop("temperature") * n).alias("squares")).alias("sums"),
        F.min("temperature").alias("low"), F.max("temperature").alias("high"))
    before = Window.partitionBy("sensor_id", "hour").orderBy("day").rangeBetween(-days, -1)
    total = lambda of: F.aggregate("parts", F.lit(0.0), lambda sum_, part: sum_ + of(part))
    baselines = (hours.select(*hour, F.collect_list("sums").over(before).alias("parts"), F.min("low").over(before).alias("low"),
                              F.max("high").over(before).alias("high"))
                 .withColumn("n_baseline", total(lambda p: p["n"]).cast("long"))
                 .where((F.col("n_baseline") >= at_least) & (F.col("low") < F.col("high")))
                 .withColumn("expected", total(lambda p: p["n"] * p["mean"]) / F.col("n_baseline"))
                 .withColumn("spread", F.sqrt(total(lambda p: p["squares"] + p["n"] * F.pow(p["mean"] - F.col("expected"), F.lit(2)))
                                              / (F.col("n_baseline") - 1))))
    return (valid.join(baselines.select(*hour, "expected", "spread", "n_baseline"), hour)
            .where(F.abs(F.col("temperature") - F.col("expected")) > spreads * F.col("spread"))
            .select("sensor_id", "reading_id", "event_ts", "temperature", "expected", "spread", "n_baseline"))
