"""Dashboard panels and fleet reports over the reading log.

Panels are evaluated at a fixed ``now`` (the end of the recorded span).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.readings import SENSOR_ERROR
from emberline.functions.timecols import (bucket_end, bucket_start, epoch_us, micros,
                                          seconds_between, utc_day, utc_hour_of_day, utc_micros)
from emberline.operators import dashboard as D
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.operators.summaries import HourlySummaries, quantile
from emberline.sources import read_table, table_path
from emberline.streams.points import DashboardPoints
from emberline.streams.serving import SensorServingTables

NOW = "2025-03-31 00:00:00"


def _valid(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    return valid_readings(read_table(spark, base_dir, "sensor_readings"), dedupe=dedupe)


def _recent(spark: SparkSession, base_dir: str, now: str, last: str | int, dedupe: bool = True) -> DataFrame:
    """Valid readings of ``[now - last, now]``. The range is applied before the deduplication,
    so only that part of the log is read and shuffled."""
    end = utc_micros(now)
    log = read_table(spark, base_dir, "sensor_readings")
    return valid_readings(log.filter(D.in_range("event_ts", end - micros(last), end, True, True)), dedupe=dedupe)


def bucket_mean_filled(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """Per sensor, mean temperature in 5-second buckets over the last hour, gaps as null."""
    return D.bucket_mean_filled(_recent(spark, base_dir, now, "1h"), "sensor_id", "event_ts", "temperature",
                                now, "1h", "5s")


def selected_series_panel(spark: SparkSession, base_dir: str, now: str = NOW,
                          selector: str = "sensor_(1|2)") -> DataFrame:
    """For the sensors that a user picks, mean temperature per second of the last six hours,
    gaps as null. ``selector`` must fit the whole sensor id."""
    chosen = _recent(spark, base_dir, now, "6h").filter(D.matches_series("sensor_id", selector))
    return D.bucket_mean_filled(chosen, "sensor_id", "event_ts", "temperature", now, "6h", "1s")


def late_arrival_profile(spark: SparkSession, base_dir: str, late: str = "5s") -> DataFrame:
    """Per source instance and hour, how long readings took to arrive, to size watermark delays.

    Readings are counted by delay first, so the running counts that give the percentiles pass
    over distinct delays instead of readings.
    """
    delay = epoch_us("arrival_ts") - epoch_us("event_ts")
    group = ["source_task", "bucket"]
    counts = (distinct_readings(read_table(spark, base_dir, "sensor_readings"))
              .groupBy("source_task", bucket_start("event_ts", "1h").alias("bucket"), delay.alias("_us"))
              .agg(F.count("*").alias("_c")))
    own = Window.partitionBy(*group)
    ranked = (counts.withColumn("_upto", F.sum("_c").over(own.orderBy("_us")))
              .withColumn("_n", F.sum("_c").over(own)))
    share = lambda p: F.min(F.when(F.col("_upto") * 100 >= F.col("_n") * p, F.col("_us"))) / 1e6
    return ranked.groupBy(*group).agg(
        F.sum("_c").alias("n"), F.sum(F.when(F.col("_us") > micros(late), F.col("_c")).otherwise(0)).alias("n_late"),
        (F.min("_us") / 1e6).alias("min_delay"), *(share(p).alias(f"p{p}_delay") for p in (50, 95, 99)),
        (F.max("_us") / 1e6).alias("max_delay"))


def trailing_max(spark: SparkSession, base_dir: str, now: str = NOW,
                 critical: float = 100.0) -> DataFrame:
    """Per sensor, highest temperature in (now - 1h, now], flagged critical at the threshold."""
    end = utc_micros(now)
    recent = _recent(spark, base_dir, now, "1h", dedupe=False).filter(
        D.in_range("event_ts", end - micros("1h"), end, False, True))
    return (recent.groupBy("sensor_id").agg(F.max("temperature").alias("max_temp"))
            .withColumn("is_critical", F.col("max_temp") >= critical))


def sensor_summary(spark: SparkSession, base_dir: str, now: str = NOW) -> DataFrame:
    """Per sensor over the last day: mean, median, min, max and discrete 95th percentile.

    The exact percentiles keep one count per distinct value and merge partially,
    so a sensor with many readings does not need them all in one buffer.
    """
    end = utc_micros(now)
    recent = _recent(spark, base_dir, now, "1d").filter(
        D.in_range("event_ts", end - micros("1d"), end, False, True))
    return recent.groupBy("sensor_id").agg(
        F.avg("temperature").alias("mean_temp"),
        F.median("temperature").alias("median_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY temperature)").alias("p95_temp"))


def sensor_range_summary(spark: SparkSession, base_dir: str, now: str = NOW, days: tuple[int, ...] = (1, 7, 28),
                         out_dir: str | None = None) -> DataFrame:
    """Per sensor and range of days before ``now``: number, mean, extremes, approximate median and 95th
    percentile of the temperatures, from the table ``hours`` of hourly summaries alone.

    Readings that arrived after their hour was over are added to its summary afterwards. Copies
    of a reading arrive at the same recorded time, so they meet in one batch and count once.
    """
    hours = HourlySummaries(spark, f"{out_dir or storage.new_run_dir(spark, 'sensor_range_summary')}/hours", "sensor_id")
    late = F.col("arrival_ts") >= bucket_end("event_ts", "1h")
    for revision, part in enumerate((~late, late)):
        hours.add(valid_readings(read_table(spark, base_dir, "sensor_readings").where(part)), "event_ts", "temperature", revision)
    return hours.ranges(now, days).select(
        "sensor_id", "days", "n", (F.col("total") / F.col("n")).alias("mean_temp"), F.col("low").alias("min_temp"),
        F.col("high").alias("max_temp"), quantile(0.5).alias("median_temp"), quantile(0.95).alias("p95_temp"))


def bucket_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median pressure per sensor number and UTC hour."""
    p = read_table(spark, base_dir, "pressure_updates").filter(
        F.col("sensor_num").isNotNull() & F.col("pressure").isNotNull())
    return (p.withColumn("bucket", bucket_start("updated_ts", "1h"))
            .groupBy("sensor_num", "bucket")
            .agg(F.median(F.col("pressure").cast("double")).alias("median_pressure"),
                 F.count("*").alias("n")))


def heat_grid(spark: SparkSession, base_dir: str, every: str = "1h", band: float = 5.0) -> DataFrame:
    """Count of valid readings per hour and temperature band (all sensors)."""
    df = _valid(spark, base_dir)
    return (df.select(bucket_start("event_ts", every).alias("bucket"),
                      (F.floor(F.col("temperature") / band) * band).cast("double").alias("band"))
            .groupBy("bucket", "band").agg(F.count("*").alias("n")))


def series_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: min, max, mean and the latest temperature with its time."""
    latest = F.max(F.struct("event_ts", "reading_id", "temperature"))
    out = _valid(spark, base_dir).groupBy("sensor_id").agg(
        F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"), latest.alias("_last"))
    return out.select("sensor_id", "min_temp", "max_temp", "avg_temp",
                      F.col("_last.temperature").alias("current_temp"),
                      F.col("_last.event_ts").alias("current_ts"))


def _serving(spark: SparkSession, base_dir: str, out_dir: str) -> SensorServingTables:
    """Serving tables below ``out_dir`` after all readings so far; a later call goes on from there."""
    tables = SensorServingTables(spark, table_path(base_dir, "sensor_readings"), out_dir)
    tables.seed_sensors(read_table(spark, base_dir, "sensors"))
    tables.start(f"{out_dir}/checkpoint").awaitTermination()
    return tables


def latest_reading(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings into a serving table: per sensor, the one with the greatest
    (event_ts, reading_id)."""
    tables = _serving(spark, base_dir, out_dir or storage.new_run_dir(spark, "latest_reading"))
    return tables.latest_reading.read().select("sensor_id", "reading_id", "event_ts", "temperature")


def latest_window_max_serving(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings into a serving table: every sensor's latest 10-second window maximum."""
    tables = _serving(spark, base_dir, out_dir or storage.new_run_dir(spark, "latest_window_max"))
    return tables.latest_window_max.read().select("sensor_id", "window_end", "max_temperature")


def dashboard_point_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings, smoke samples and pressure updates into the dashboard's table of points: one
    value per measurement, sensor and time."""
    out_dir = out_dir or storage.new_run_dir(spark, "dashboard_point_feed")
    feed = DashboardPoints(spark, base_dir, out_dir)
    feed.start(f"{out_dir}/checkpoint").awaitTermination()
    return feed.points()


def sensor_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC hour of day, mean temperature and count."""
    df = _valid(spark, base_dir)
    return (df.withColumn("hour_of_day", utc_hour_of_day("event_ts"))
            .groupBy("sensor_id", "hour_of_day")
            .agg(F.avg("temperature").alias("mean_temp"), F.count("*").alias("n")))


def sustained_avg_alert(spark: SparkSession, base_dir: str, now: str = NOW,
                        above: float = 90.0) -> DataFrame:
    """Per sensor and minute tick of the last 6 hours: trailing 5-minute mean and alert state."""
    return D.sustained_avg_states(_recent(spark, base_dir, now, micros("6h") + micros("5m")), "sensor_id", "event_ts", "temperature",
                                  now, above, over="5m", every="1m", span="6h", hold_ticks=6)


def approx_sensor_percentiles(spark: SparkSession, base_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Per sensor, exact count and approximate median and 95th percentile (rank error 1/accuracy)."""
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    out = _valid(spark, base_dir).groupBy("sensor_id").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_sensors_hourly(spark: SparkSession, base_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active sensors per UTC hour (a HyperLogLog++ sketch per hour)."""
    df = _valid(spark, base_dir, dedupe=False)
    return (df.withColumn("bucket", bucket_start("event_ts", "1h")).groupBy("bucket")
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("n_sensors")))


def sensor_health_daily(spark: SparkSession, base_dir: str, late_after: str = "5s") -> DataFrame:
    """Daily data-quality counts per sensor (null sensor ids form their own group).

    Copies share every column, so grouping by the whole reading collapses them
    while counting deliveries; the daily report then merges partial counts.
    """
    raw = read_table(spark, base_dir, "sensor_readings")
    per_reading = (raw.withColumn("day", utc_day("event_ts"))
                   .groupBy("sensor_id", "day", "reading_id", "event_ts", "arrival_ts", "temperature")
                   .agg(F.count("*").alias("_copies")))
    delay_us = epoch_us("arrival_ts") - epoch_us("event_ts")
    return per_reading.groupBy("sensor_id", "day").agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_readings"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("n_null_temp"),
        F.count(F.when(F.col("temperature") == SENSOR_ERROR, 1)).alias("n_error_temp"),
        F.count(F.when(delay_us > micros(late_after), 1)).alias("n_late"),
        F.max(seconds_between("arrival_ts", "event_ts")).alias("max_delay_seconds"))
