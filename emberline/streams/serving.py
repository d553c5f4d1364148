"""Stream jobs that keep per-sensor serving tables current while readings arrive.

Each micro-batch reduces its readings to one candidate row per sensor and
upserts it into a merge-on-read table whose resolution order makes the result
independent of batching:

* latest reading: order (event_ts, reading_id) - the greatest wins, so a late
  arrival only replaces the row if it is newer by event time;
* latest window maximum: order (window_end, max_temperature) - the latest
  window wins, and within the same window the greater maximum, which is the
  maximum over all batches that touched it.

The tables can be read at any time (``read()``), also while the query runs.
Batch folders are named by micro-batch id, so a replayed batch overwrites its
own contribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.readings import is_valid_reading
from emberline.functions.timecols import bucket_end
from emberline.operators.tables import UpsertTable
from emberline.sources import read_table_stream


@dataclass
class SensorServingTables:
    spark: SparkSession
    source_dir: str
    out_dir: str
    window: str = "10s"

    @property
    def latest_reading(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.out_dir}/latest_reading", ["sensor_id"],
                           ["event_ts", "reading_id"])

    @property
    def latest_window_max(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.out_dir}/latest_window_max", ["sensor_id"],
                           ["window_end", "max_temperature"])

    def seed_sensors(self, sensors: DataFrame) -> None:
        """Registered sensors read 0.0 with no window until a reading arrives."""
        rows = sensors.select("sensor_id", F.lit(None).cast("timestamp").alias("window_end"),
                              F.lit(0.0).alias("max_temperature"))
        self.latest_window_max.upsert(rows, "registry")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(is_valid_reading())
        last = F.max(F.struct("event_ts", "reading_id", "temperature")).alias("_l")
        self.latest_reading.upsert(
            valid.groupBy("sensor_id").agg(last).select(
                "sensor_id", "_l.event_ts", "_l.reading_id", "_l.temperature"),
            f"{batch_id:012d}")
        window = F.max(F.struct(bucket_end("event_ts", self.window).alias("window_end"),
                                F.col("temperature").alias("t"))).alias("_w")
        self.latest_window_max.upsert(
            valid.groupBy("sensor_id").agg(window).select(
                "sensor_id", "_w.window_end", F.col("_w.t").alias("max_temperature")),
            f"{batch_id:012d}")

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None):
        stream = read_table_stream(self.spark, self.source_dir, "sensor_readings",
                                   max_files_per_trigger)
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
