"""Stream job: points for a dashboard's time-series store, from three raw streams.

A point is keyed by measurement, sensor and time, and a later version of it replaces the older
one. Temperatures and pressures are points as they come. The number of smoke alerts at a point
follows from the hot readings there and from the latest smoke sample before them, and either may
arrive late. So hot readings and samples are kept in a log, and each micro-batch counts those
points anew whose readings or whose sample it brought. A count that falls to zero takes its point back.

Only events from the batch's earliest time on are looked at, with the one sample before them, so a
batch costs what its lateness spans, not the whole history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.readings import SENSOR_ERROR
from emberline.operators.asof import asof_latest
from emberline.operators.tables import UpsertTable
from emberline.sources import read_table_stream, table_path

TEMPERATURE, SMOKE, PRESSURE = "temperature_readings", "smoke_alerts", "sensor_pressure"
EVENT = "kind string, id long, sensor string, ts timestamp, value double"
HOT, LOW_SMOKE = 100.0, 3.0
#: The table of points is compacted when it has more batches than this.
MAX_BATCHES = 20


def events(kind: str, rows: DataFrame, key: str, sensor: Column, ts: str, value: Column) -> DataFrame:
    return rows.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), sensor.alias("sensor"),
                       F.col(ts).alias("ts"), value.cast("double").alias("value"))


def reading_events(readings: DataFrame) -> DataFrame:
    """Readings with a value, of sensors named ``sensor_<digits>``; the digits are kept."""
    number = F.regexp_extract("sensor_id", r"^sensor_([0-9]+)\z", 1)
    rows = readings.where(F.col("temperature").isNotNull() & (F.col("temperature") != SENSOR_ERROR) & (number != ""))
    return events(TEMPERATURE, rows, "reading_id", number, "event_ts", F.col("temperature"))


def sample_events(samples: DataFrame) -> DataFrame:
    return events(SMOKE, samples.where("smoke_value IS NOT NULL"), "sample_id", F.lit(None).cast("string"), "ts", F.col("smoke_value"))


def pressure_events(updates: DataFrame) -> DataFrame:
    """Updates with a pressure, of sensors whose number is whole and not negative."""
    number = F.abs("sensor_num")  # no minus before zero
    rows = updates.where("pressure IS NOT NULL AND sensor_num >= 0 AND sensor_num % 1 = 0")
    return events(PRESSURE, rows, "update_id", F.format_string("%.0f", number), "updated_ts", F.col("pressure"))


@dataclass
class DashboardPoints:
    """Feeds the table ``out_dir/points`` from the raw tables in ``source_dir``."""

    spark: SparkSession
    source_dir: str
    out_dir: str

    def __post_init__(self) -> None:
        # revisions are ids of readings and updates, or the numbers of micro-batches that count alerts
        self.table = UpsertTable(self.spark, f"{self.out_dir}/points", ["measurement", "sensor", "ts"], ["revision"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        points = batch.where(F.col("kind") != SMOKE).select(
            F.col("kind").alias("measurement"), "sensor", "ts", F.col("id").alias("revision"), "value")
        kept = batch.where((F.col("kind") == SMOKE) | (F.col("kind") == TEMPERATURE) & (F.col("value") > HOT))
        log = f"{self.out_dir}/alert_events"
        kept.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{log}/part={batch_id:012d}")
        first = self.spark.read.parquet(f"{log}/part={batch_id:012d}").agg(F.min("ts")).first()[0]
        if first is not None:
            points = points.unionByName(self._alert_counts(self.spark.read.parquet(log).drop("part"), first, batch_id))
        self.table.upsert(points, f"{batch_id:012d}")
        self.table.compact(over=MAX_BATCHES)

    def _alert_counts(self, log: DataFrame, first, batch_id: int) -> DataFrame:
        """Counts of alerts at all points from ``first`` on that the batch may have changed."""
        recent = (log.where((F.col("ts") >= F.lit(first)) & (F.col("batch") <= batch_id))
                  .groupBy("kind", "id", "sensor", "ts", "value").agg(F.min("batch").alias("since"), F.max("batch").alias("batch")))
        samples = recent.where(F.col("kind") == SMOKE).select("id", "ts", "value", "batch")
        before = self._sample_before(log, first)
        if before is not None:
            samples = samples.unionByName(self.spark.createDataFrame([before], "id long, ts timestamp, value double, batch long"))
        hot = recent.where(F.col("kind") == TEMPERATURE).select("sensor", "ts", "since", "batch")
        seen = asof_latest(hot, samples, [], "ts", "ts", ["id"], ["value", "batch"], "10m", "sample")
        new = (F.col("batch") == batch_id) | F.coalesce(F.col("sample.batch") == batch_id, F.lit(False))
        counts = seen.groupBy("sensor", "ts").agg(
            F.count_if(F.coalesce(F.col("sample.value") <= LOW_SMOKE, F.lit(True))).alias("n"),
            F.max(new).alias("new"), F.min("since").alias("since"))
        changed = F.col("new") & ((F.col("n") > 0) | (F.col("since") < batch_id))
        return counts.where(changed).select(F.lit(SMOKE).alias("measurement"), "sensor", "ts",
                                            F.lit(batch_id).cast("long").alias("revision"), F.col("n").cast("double").alias("value"))

    def _sample_before(self, log: DataFrame, first):
        """The latest smoke sample before a time: usually of the same day, else looked for in the whole log."""
        older = log.where((F.col("kind") == SMOKE) & (F.col("ts") < F.lit(first)))
        for rows in (older.where(F.col("ts") >= F.lit(first) - F.expr("INTERVAL 1 DAY")), older):
            found = rows.agg(F.max(F.struct("ts", "id", "value")).alias("x")).first()["x"]
            if found is not None:
                return found["id"], found["ts"], found["value"], -1
        return None

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None):
        """Take in all rows that have arrived since the last start with this ``checkpoint``."""
        read = lambda name: read_table_stream(self.spark, table_path(self.source_dir, name), name, max_files_per_trigger)
        arriving = (reading_events(read("sensor_readings")).unionByName(sample_events(read("smoke_samples")))
                    .unionByName(pressure_events(read("pressure_updates"))))
        return (arriving.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def points(self) -> DataFrame:
        """All current points."""
        return self.table.read().where((F.col("measurement") != SMOKE) | (F.col("value") > 0)).select(
            "measurement", "sensor", "ts", "value")
