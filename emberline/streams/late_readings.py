"""Streams that keep late readings: a side output for them, and window counts that they update.

Spark's own event-time operators drop late rows before any other code sees them. These streams
replay the watermark instead: a reading is judged by the greatest event time among the readings
that arrived before it. That value is carried from one micro-batch to the next, so the outcome
doesn't depend on where the stream is cut into batches.

Everything is written by micro-batch. A batch that is run again after a stop replaces its own
files, and the small file of its progress comes last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline import storage
from emberline.functions.timecols import epoch_us, micros
from emberline.operators import lateness as L
from emberline.operators.readings import distinct_readings
from emberline.sources import read_table_stream

READING = "reading_id long, sensor_id string, event_ts timestamp, arrival_ts timestamp"
FLAGGED = f"{READING}, watermark timestamp, is_late boolean, late_for_window boolean"
OPEN = "sensor_id string, window_end timestamp, n long, emitted boolean"
COUNTS = "sensor_id string, window_end timestamp, n long, kind string, reading_id long"


@dataclass
class LateReadings:
    """Stores every reading of the log at ``source`` once, late ones apart from the others.

    The table ``out_dir/readings`` has the folders ``late=false`` and ``late=true``. Only readings
    where ``keep`` holds count, also for the watermark, which allows ``delay`` of disorder.
    """

    spark: SparkSession
    source: str
    out_dir: str
    delay: str = "5s"
    window: str = "10s"
    keep: str = "true"

    def _folder(self, table: str, batch_id: int | str) -> str:
        return f"{self.out_dir}/{table}/batch={batch_id}"

    def _last(self, below: int | None = None) -> int | None:
        """The last finished batch, before ``below`` if given."""
        done = [int(n.split("=")[1]) for n in storage.list_children(self.spark, f"{self.out_dir}/progress")
                if storage.exists(self.spark, f"{self.out_dir}/progress/{n}/_SUCCESS")]
        return max((b for b in done if below is None or b < below), default=None)

    def _progress(self, batch_id: int | None) -> int | None:
        """The greatest event time that had arrived by the end of a batch."""
        return None if batch_id is None else self.spark.read.json(self._folder("progress", batch_id)).first()["event_us"]

    def readings(self) -> DataFrame:
        """All readings so far with their watermark and what they are late for."""
        path = f"{self.out_dir}/readings"
        if not storage.list_children(self.spark, path):
            return self.spark.createDataFrame([], f"{FLAGGED}, late boolean, batch long")
        return self.spark.read.schema(f"{FLAGGED}, late boolean, batch long").parquet(path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(self.keep).select("reading_id", "sensor_id", "event_ts", "arrival_ts")
        span = arrived.agg(F.min(epoch_us("arrival_ts")).alias("first"), F.max(epoch_us("event_ts")).alias("event_us")).first()
        if span["first"] is None:
            return
        before = self._last(batch_id)
        event_us = self._progress(before)
        # A copy arrived at the same recorded time as its reading, so older files are skipped here.
        known = self.readings().where((F.col("batch") < batch_id) & (F.col("arrival_ts") >= F.timestamp_micros(F.lit(span["first"]))))
        rows = distinct_readings(arrived).join(known.select("reading_id"), "reading_id", "left_anti")
        rows = L.with_watermark_column(rows, self.delay, copies=arrived)
        if event_us is not None:
            rows = rows.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(event_us - micros(self.delay)))))
        flagged = L.late_flags(rows, self.window).withColumn("late", F.col("is_late")).withColumn("batch", F.lit(batch_id).cast("long"))
        (flagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("late", "batch")
         .parquet(f"{self.out_dir}/readings"))
        event_us = max(span["event_us"], span["event_us"] if event_us is None else event_us)
        self.update(self.readings().where(F.col("batch") == batch_id), batch_id, before, event_us - micros(self.delay))
        self.spark.createDataFrame([(event_us,)], "event_us long").coalesce(1).write.mode("overwrite").json(
            self._folder("progress", batch_id))

    def update(self, new: DataFrame, batch_id: int, before: int | None, watermark_us: int) -> None:
        """What else to do with the ``new`` readings of a batch, given the batch before it and the
        watermark after it."""

    def start(self, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Take in all readings that have arrived since the last start with this ``out_dir``."""
        arriving = read_table_stream(self.spark, self.source, "sensor_readings", max_files_per_trigger)
        return (arriving.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True).start())


@dataclass
class LatenessCounts(LateReadings):
    """Counts the readings of each sensor and window, and corrects the count for ``lateness`` longer.

    A window is reported when the watermark reaches its end, then again for each late reading
    until ``lateness`` has passed. Windows still open or correctable are the state: one row each.
    """

    keep: str = "sensor_id IS NOT NULL"
    lateness: str = "5s"

    def _open(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], OPEN)
        return self.spark.read.schema(OPEN).parquet(self._folder("open", batch_id))

    def update(self, new: DataFrame, batch_id: int, before: int | None, watermark_us: int) -> None:
        window = ["sensor_id", "window_end"]
        fated = L.window_fate(new, self.window, self.lateness).where("fate <> 'dropped'")
        is_late = F.col("fate") == "late_kept"
        counted = fated.groupBy(*window).agg(F.count(F.when(~is_late, 1)).alias("on_time"), F.count(F.when(is_late, 1)).alias("late"))
        counted = counted.unionByName(self._open(before), allowMissingColumns=True).groupBy(*window).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("on_time"), F.lit(0)).alias("on_time"),
            F.coalesce(F.sum("late"), F.lit(0)).alias("late"), F.coalesce(F.max("emitted"), F.lit(False)).alias("emitted"))
        # All readings on time arrive before the first late one, so they make up the first count.
        counted = counted.withColumn("base", F.col("n") + F.col("on_time"))
        closed = epoch_us("window_end") <= watermark_us
        first = counted.where(closed & ~F.col("emitted") & (F.col("base") > 0)).select(
            *window, F.col("base").alias("n"), F.lit("first").alias("kind"), F.lit(None).cast("long").alias("reading_id"))
        rank = F.row_number().over(Window.partitionBy(*window).orderBy(*L.ARRIVAL_ORDER))
        late = fated.where(is_late).select(*window, "reading_id", rank.alias("rank")).join(counted.select(*window, "base"), window)
        updates = late.select(*window, (F.col("base") + F.col("rank")).alias("n"),
                              F.when(F.col("base") + F.col("rank") == 1, "first").otherwise("update").alias("kind"), "reading_id")
        first.unionByName(updates).write.mode("overwrite").parquet(self._folder("counts", batch_id))
        counted.where(epoch_us("window_end") + micros(self.lateness) > watermark_us).select(
            *window, (F.col("base") + F.col("late")).alias("n"), (F.col("emitted") | closed).alias("emitted")).write.mode(
            "overwrite").parquet(self._folder("open", batch_id))

    def counts(self) -> DataFrame:
        """All counts reported so far, and those of windows still open as if the input ended here."""
        pending = self._open(self._last()).where(~F.col("emitted")).select(
            "sensor_id", "window_end", "n", F.lit("first").alias("kind"), F.lit(None).cast("long").alias("reading_id"))
        if self._last() is None:
            return pending
        return self.spark.read.schema(COUNTS).parquet(f"{self.out_dir}/counts").select(*pending.columns).unionByName(pending)
