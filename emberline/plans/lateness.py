"""Late-data jobs: replayed watermarks, late flags, window corrections, early firings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.readings import to_celsius
from emberline.functions.timecols import bucket_end, bucket_start, epoch_us, micros
from emberline.operators import lateness as L
from emberline.operators.readings import distinct_readings, valid_readings
from emberline.operators.tables import UpsertTable
from emberline.sources import read_table, table_path
from emberline.streams.late_readings import LatenessCounts, LateReadings
from emberline.streams.window_average import CelsiusWindowStream


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensor_readings")


_WM_COLUMNS = ["reading_id", "sensor_id", "event_ts", "arrival_ts"]


def late_readings(readings: DataFrame, delay: str = "5s", window: str = "10s") -> DataFrame:
    """Every reading with its replayed watermark and both late flags."""
    df = distinct_readings(readings).select(*_WM_COLUMNS)
    return L.late_flags(L.with_watermark_column(df, delay, copies=readings.select(*_WM_COLUMNS)),
                        window)


def late_outputs(flagged: DataFrame) -> dict[str, DataFrame]:
    """Main output (readings on time) and side output (late readings), nothing dropped."""
    late = F.col("is_late")
    return {"main": flagged.filter(~late), "late": flagged.filter(late)}


def write_late_outputs(flagged: DataFrame, path: str) -> None:
    """Write both outputs in one job, as folders ``late=false`` and ``late=true``."""
    flagged.withColumn("late", F.col("is_late")).write.mode("overwrite").partitionBy(
        "late").parquet(path)


def late_readings_side_output(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings on time and late ones (5 s disorder, 10 s windows) into outputs of their own; return both.

    The outputs are the folders ``late=false`` and ``late=true`` of the table ``readings``.
    """
    stream = LateReadings(spark, table_path(base_dir, "sensor_readings"),
                          out_dir or storage.new_run_dir(spark, "late_readings_side_output"))
    stream.start().awaitTermination()
    return stream.readings().drop("late", "batch")


def marker_watermark(spark: SparkSession, base_dir: str, marker: str = "sensor_1",
                     delay: str = "60s") -> DataFrame:
    """Lateness audit where only the marker sensor's readings advance event time."""
    raw = _readings(spark, base_dir).select(*_WM_COLUMNS)
    out = L.with_watermark_column(distinct_readings(raw), delay,
                                  advances=F.col("sensor_id") == marker, copies=raw)
    return out.select("reading_id", "sensor_id", "event_ts", "watermark",
                      F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False))
                      .alias("is_late"))


def allowed_lateness_counts_stream(spark: SparkSession, base_dir: str, size: str = "10s", delay: str = "5s",
                                   lateness: str = "5s", out_dir: str | None = None) -> DataFrame:
    """Stream the readings into a table of counts: per sensor and window the count at close, then an
    updated count for each late reading within ``lateness``."""
    stream = LatenessCounts(spark, table_path(base_dir, "sensor_readings"),
                            out_dir or storage.new_run_dir(spark, "allowed_lateness_counts_stream"), delay, size, lateness=lateness)
    stream.start().awaitTermination()
    return stream.counts()


def _celsius_fates(spark: SparkSession, base_dir: str, size: str, delay: str) -> DataFrame:
    raw = valid_readings(_readings(spark, base_dir), dedupe=False).select(
        *_WM_COLUMNS, to_celsius("temperature").alias("celsius"))
    return L.window_fate(L.with_watermark_column(distinct_readings(raw), delay, copies=raw), size)


def celsius_window_avg_stream(spark: SparkSession, base_dir: str, size: str = "5s",
                              delay: str = "5s", out_dir: str | None = None) -> DataFrame:
    """Stream the readings into a table of window means: per sensor and 5-second window, the mean
    Celsius of the readings that arrived before their window closed. Windows still open when the
    input ends are written too."""
    job = CelsiusWindowStream(spark, table_path(base_dir, "sensor_readings"),
                              out_dir or storage.new_run_dir(spark, "celsius_window_avg_stream"), size, delay)
    job.start(f"{job.out_dir}/checkpoint").awaitTermination()
    job.flush()
    return job.results().select("sensor_id", "window_end", "avg_celsius")


def window_avg_corrections(spark: SparkSession, base_dir: str, size: str = "5s",
                           delay: str = "5s", out_dir: str | None = None) -> DataFrame:
    """Correct the windows whose emitted mean missed dropped late readings: emitted vs full mean.

    The table ``window_means`` first gets the means as emitted, then the corrected ones as
    upserts. Its corrected rows are returned.
    """
    out_dir = out_dir or storage.new_run_dir(spark, "window_avg_corrections")
    fated = _celsius_fates(spark, base_dir, size, delay)
    kept = F.col("fate") == "on_time"
    out = fated.groupBy("sensor_id", "window_end").agg(
        F.avg(F.when(kept, F.col("celsius"))).alias("emitted_avg"),
        F.avg("celsius").alias("full_avg"),
        F.count(F.when(~kept, 1)).alias("n_dropped"))
    windows = storage.write_back(out, f"{out_dir}/windows")
    means = UpsertTable(spark, f"{out_dir}/window_means", ["sensor_id", "window_end"], ["revision"])
    emitted = windows.filter(F.col("emitted_avg").isNotNull())
    means.upsert(emitted.withColumn("revision", F.lit(0)).withColumn("avg_celsius", F.col("emitted_avg")), "0")
    late = windows.filter(F.col("n_dropped") > 0)
    means.upsert(late.withColumn("revision", F.lit(1)).withColumn("avg_celsius", F.col("full_avg")), "1")
    return means.read().filter(F.col("revision") == 1).select(*out.columns)


def early_window_results(spark: SparkSession, base_dir: str, size: str = "10s",
                         every: str = "1s") -> DataFrame:
    """Cumulative count and mean at each whole second of a window, then the final result.

    Readings are shuffled once, by sensor and window. Copies of a reading share both, so they are
    dropped there, and so are all later steps done: sums per second, their cumulative sums, and
    the results, which repeat every second until the next one with readings.
    """
    step = F.lit(micros(every))
    window = ["sensor_id", "window_end"]
    readings = (valid_readings(_readings(spark, base_dir), dedupe=False)
                .select("sensor_id", bucket_end("event_ts", size).alias("window_end"), "reading_id",
                        (epoch_us(bucket_start("event_ts", every)) + step).alias("_f"), "temperature")
                .repartition(*window).dropDuplicates([*window, "reading_id"]))
    per_step = readings.groupBy(*window, "_f").agg(F.count("*").alias("_c"), F.sum("temperature").alias("_s"))
    in_order = Window.partitionBy(*window).orderBy("_f")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("_f").over(in_order) - step, epoch_us("window_end"))
    out = per_step.select(*window, F.sum("_c").over(so_far).alias("n"), F.sum("_s").over(so_far).alias("_sum"),
                          "_f", until.alias("_until")).withColumn("_f", F.explode(F.sequence("_f", "_until", step)))
    return out.select(*window, F.timestamp_micros("_f").alias("fire_ts"), F.col("n").cast("long").alias("n"),
                      (F.col("_sum") / F.col("n")).alias("avg_temp"),
                      (F.col("_f") == epoch_us("window_end")).alias("is_final"))
