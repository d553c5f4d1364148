"""Stream job: per-sensor mean Celsius of 5-second event-time windows, late readings dropped.

The stream is the reading log in arrival order. Each micro-batch continues the
replayed watermark of the batches before it (greatest event time of earlier
arrivals minus the allowed disorder), so which readings are dropped does not
depend on where the stream is cut into batches. Open windows are kept as a
small state table (sum and count per sensor and window), with the ids of their
readings, so that a reading delivered again in a later batch counts once; a window is appended
to the results when the watermark reaches its end, and no later reading can
reopen it.

Writes are keyed by micro-batch id: a replayed batch after a failure or
restart overwrites its own result and state folders, so nothing is counted
twice, and the checkpoint of the query resumes after the last
committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline import storage
from emberline.functions.readings import is_valid_reading, to_celsius
from emberline.functions.timecols import bucket_end, epoch_us, micros
from emberline.operators.ordered import prefix_max_before
from emberline.sources import read_table_stream

STATE_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("sum_c", T.DoubleType()), T.StructField("n", T.LongType())])

SEEN_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("window_end", T.TimestampType())])


@dataclass
class CelsiusWindowStream:
    spark: SparkSession
    source_dir: str
    out_dir: str
    size: str = "5s"
    delay: str = "5s"

    @property
    def results_dir(self) -> str:
        return f"{self.out_dir}/results"

    def _state_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/state/batch={batch_id:012d}"

    def _progress_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/progress/batch={batch_id:012d}"

    def _seen_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/seen/batch={batch_id:012d}"

    def _committed_batches(self, below: int) -> list[int]:
        ids = []
        for name in storage.list_children(self.spark, f"{self.out_dir}/state"):
            if name.startswith("batch="):
                batch_id = int(name.split("=", 1)[1])
                if batch_id < below and storage.exists(
                        self.spark, f"{self._state_dir(batch_id)}/_SUCCESS"):
                    ids.append(batch_id)
        return sorted(ids)

    def _previous_state(self, batch_id: int):
        done = self._committed_batches(batch_id)
        if not done:
            return (self.spark.createDataFrame([], STATE_SCHEMA),
                    self.spark.createDataFrame([], SEEN_SCHEMA), None)
        progress = self.spark.read.json(self._progress_dir(done[-1])).first()
        return (self.spark.read.parquet(self._state_dir(done[-1])),
                self.spark.read.parquet(self._seen_dir(done[-1])), progress["max_event_us"])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        state, counted, carry = self._previous_state(batch_id)
        rows = (batch.filter(is_valid_reading()).dropDuplicates(["reading_id"])
                .select("reading_id", "sensor_id", "event_ts", "arrival_ts",
                        to_celsius("temperature").alias("celsius")))
        rows = prefix_max_before(rows, [], ["arrival_ts", "reading_id"], "arrival_ts", "1m",
                                 epoch_us("event_ts"), "_max_before")
        seen = F.greatest(F.col("_max_before"), F.lit(carry).cast("long"))
        wm_us = seen - F.lit(micros(self.delay))
        end = bucket_end("event_ts", self.size)
        kept = rows.filter(seen.isNull() | (wm_us < epoch_us(end))).join(
            counted.select("reading_id"), "reading_id", "left_anti")
        kept = storage.materialize(kept.select("reading_id", "sensor_id", end.alias("window_end"), "celsius"))
        partial = (kept.groupBy("sensor_id", "window_end")
                   .agg(F.sum("celsius").alias("sum_c"), F.count("*").alias("n")))
        merged = (state.unionByName(partial).groupBy("sensor_id", "window_end")
                  .agg(F.sum("sum_c").alias("sum_c"), F.sum("n").alias("n")))
        batch_max = rows.agg(F.max(epoch_us("event_ts"))).first()[0]
        new_max = max(v for v in (carry, batch_max) if v is not None) \
            if (carry is not None or batch_max is not None) else None
        merged = storage.materialize(merged)
        if new_max is not None:
            closing = epoch_us("window_end") <= F.lit(new_max - micros(self.delay))
        else:
            closing = F.lit(False)
        (merged.filter(closing).select("sensor_id", "window_end",
                                       (F.col("sum_c") / F.col("n")).alias("avg_celsius"))
         .write.mode("overwrite").parquet(f"{self.results_dir}/batch={batch_id:012d}"))
        spark.createDataFrame([(new_max,)], "max_event_us long").coalesce(1) \
            .write.mode("overwrite").json(self._progress_dir(batch_id))
        (counted.unionByName(kept.select("reading_id", "window_end")).filter(~closing)
         .write.mode("overwrite").parquet(self._seen_dir(batch_id)))
        merged.filter(~closing).write.mode("overwrite").parquet(self._state_dir(batch_id))

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None,
              available_now: bool = True):
        stream = read_table_stream(self.spark, self.source_dir, "sensor_readings",
                                   max_files_per_trigger)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def flush(self) -> None:
        """End of input: emit every window still open (the final watermark passes them all)."""
        state, _, _ = self._previous_state(1 << 40)
        (state.select("sensor_id", "window_end", (F.col("sum_c") / F.col("n")).alias("avg_celsius"))
         .write.mode("overwrite").parquet(f"{self.results_dir}/batch=final"))

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.results_dir).drop("batch")
