"""Stateless jobs over readings: filters, routes, tokens, unions and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.readings import shortest_double_text, smoke_level, to_celsius
from emberline.functions.timecols import utc_day
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.operators.routing import with_route
from emberline.sources import read_table

# The three city feeds and their Celsius offsets.
CITY_OFFSETS = [("paris", 0.0), ("tokyo", -10.0), ("rio", 10.0)]


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


def filter_sensor(spark: SparkSession, base_dir: str, sensor: str = "sensor_9") -> DataFrame:
    """All valid readings of one sensor; the id must match exactly."""
    df = _readings(spark, base_dir).filter(F.col("sensor_id") == sensor)
    return valid_readings(df).select("reading_id", "sensor_id", "event_ts", "temperature")


def id_tokens(df: DataFrame, column: str = "sensor_id", sep: str = "_",
              drop: tuple[str, ...] = ("sensor",)) -> DataFrame:
    """One row per piece of ``column`` split at ``sep``; empty and dropped pieces removed."""
    pieces = df.select("*", F.posexplode(F.split(F.col(column), sep, -1)).alias("pos", "token"))
    keep = (F.col("token") != "")
    if drop:
        keep = keep & ~F.col("token").isin(*drop)
    return pieces.filter(keep)


def split_id_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each reading's sensor id, without 'sensor' and empty pieces."""
    df = distinct_readings(_readings(spark, base_dir).filter(F.col("sensor_id").isNotNull()))
    return id_tokens(df.select("reading_id", "sensor_id")).select(
        "reading_id", F.col("pos").cast("int").alias("pos"), "token")


def threshold_routes(df: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Route 'low' below the threshold, 'high' at or above it."""
    return with_route(df, [(F.col("temperature") < threshold, "low")], "high")


def split_by_threshold(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every valid reading to the output of its route by the 100 F threshold.

    The outputs are the folders ``route=low`` and ``route=high`` of the table ``readings``.
    """
    out_dir = out_dir or storage.new_run_dir(spark, "split_by_threshold")
    routed = threshold_routes(valid_readings(_readings(spark, base_dir)))
    return storage.write_back(routed.select("reading_id", "sensor_id", "event_ts", "temperature", "route"),
                              f"{out_dir}/readings", "route")


def freezing_alarm_outputs(valid: DataFrame, below: float = 32.0) -> dict[str, DataFrame]:
    """Main and side outputs of the freezing-alarm step; the main output stays empty."""
    alarms = (valid.filter(F.col("temperature") < below)
              .withColumn("message", F.concat(F.lit("detected a freezing temperature of "),
                                              shortest_double_text("temperature"),
                                              F.lit(" from sensor "), F.col("sensor_id"))))
    return {"main": valid.limit(0), "alarms": alarms}


def freezing_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of valid readings below 32 F, with a message naming value and sensor."""
    side = freezing_alarm_outputs(valid_readings(_readings(spark, base_dir)))["alarms"]
    return side.select("sensor_id", "reading_id", "event_ts", "temperature", "message")


def city_feeds(valid: DataFrame, cities=CITY_OFFSETS) -> DataFrame:
    """Bag union of city feeds from one scan: each feed prefixes the id and offsets Celsius."""
    cases = F.array(*[F.struct(F.lit(c).alias("city"), F.lit(float(o)).alias("offset"))
                      for c, o in cities])
    fed = valid.select("reading_id", "sensor_id", "event_ts", "temperature",
                       F.explode(cases).alias("feed"))
    return fed.select("reading_id", F.col("feed.city").alias("city"),
                      F.concat(F.col("feed.city"), F.lit("_"), F.col("sensor_id")).alias("sensor_id"),
                      "event_ts",
                      (to_celsius("temperature") + F.col("feed.offset")).alias("celsius"))


def union_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three city feeds built from the valid readings."""
    return city_feeds(valid_readings(_readings(spark, base_dir)))


def ranked_top(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit(n)`` is planned as a per-partition top-n and a merge of
    those, so only ``n`` rows per partition move.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def take_ordered(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The hottest valid readings, ranked."""
    df = valid_readings(_readings(spark, base_dir))
    top = ranked_top(df.select("reading_id", "sensor_id", "event_ts", "temperature"),
                     [F.col("temperature").desc(), F.col("reading_id").asc()], n)
    return top.select("rank", "reading_id", "sensor_id", "event_ts", "temperature")


def top_sensors_by_volume(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The sensors with the most valid readings."""
    counts = valid_readings(_readings(spark, base_dir)).groupBy("sensor_id").agg(
        F.count("*").alias("n"))
    top = ranked_top(counts, [F.col("n").desc(), F.col("sensor_id").asc()], n)
    return top.select("rank", "sensor_id", "n")


def connect_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and smoke samples, each mapped by its own function into one tagged stream."""
    readings = distinct_readings(_readings(spark, base_dir).filter(F.col("sensor_id").isNotNull()))
    smoke = distinct_readings(read_table(spark, base_dir, "smoke_samples"), "sample_id")
    a = readings.select(F.lit("reading").alias("source"), F.col("reading_id").alias("event_id"),
                        F.col("event_ts").alias("ts"), F.col("sensor_id").alias("subject"),
                        F.col("temperature").alias("value"))
    b = smoke.select(F.lit("smoke").alias("source"), F.col("sample_id").alias("event_id"),
                     "ts", F.col("detector").alias("subject"), F.col("smoke_value").alias("value"))
    return a.unionByName(b)


def smoke_level_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smoke samples per UTC day and level."""
    smoke = distinct_readings(read_table(spark, base_dir, "smoke_samples")
                              .filter(F.col("smoke_value").isNotNull()), "sample_id")
    return (smoke.select(utc_day("ts").alias("day"), smoke_level("smoke_value").alias("level"))
            .groupBy("day", "level").agg(F.count("*").alias("n")))
