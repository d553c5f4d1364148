"""Stream job: load the at-least-once reading log into a readings table and a quarantine.

Every micro-batch is validated and upserted by ``reading_id`` into a
merge-on-read table under a folder named by the batch id, and its invalid
readings are written to the quarantine under the same id. A replayed batch
overwrites its own folders, and a reading delivered again in a later batch
resolves to the same single row, so re-runs and redeliveries leave the same
tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.readings import distinct_readings
from emberline.operators.tables import UpsertTable
from emberline.plans.tables import reading_status
from emberline.sources import SCHEMAS, read_table_stream


@dataclass
class ReadingIngestStream:
    spark: SparkSession
    source_dir: str
    out_dir: str

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.out_dir}/readings", ["reading_id"], ["arrival_ts"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = distinct_readings(batch).withColumn("status", reading_status())
        self.table.upsert(checked, f"{batch_id:012d}")
        (checked.filter(F.col("status") != "ok").write.mode("overwrite")
         .parquet(f"{self.out_dir}/quarantine/batch={batch_id:012d}"))

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None):
        stream = read_table_stream(self.spark, self.source_dir, "sensor_readings",
                                   max_files_per_trigger)
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def readings(self) -> DataFrame:
        return self.table.read().select(*SCHEMAS["sensor_readings"].names, "status")

    def quarantine(self) -> DataFrame:
        return (self.spark.read.parquet(f"{self.out_dir}/quarantine").drop("batch")
                .dropDuplicates(["reading_id"]))
