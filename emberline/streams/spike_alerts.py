"""Stream job: spike alerts per sensor with state that expires after an hour of event time.

Keyed state per sensor, processed with ``transformWithStateInPandas`` in
event-time mode:

* incoming readings are buffered in list state and released in
  (event time, reading id) order once the watermark has passed them, so the
  alerts equal those of the batch job for every reading that is not later than
  the watermark delay;
* the last released reading is value state; a reading compares with it only if
  it is less than ``ttl`` of event time older, and an event-time timer clears
  it ``ttl`` after the last reading, so idle sensors hold no state;
* alerts are appended to the output table by the file sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from emberline.functions.readings import is_valid_reading
from emberline.functions.timecols import micros
from emberline.sources import read_table_stream

ALERT_SCHEMA = ("sensor_id string, reading_id long, event_ts timestamp, temperature double, "
                "previous double")
_ROW = "ts long, id long, t double"


class SpikeTtlProcessor(StatefulProcessor):
    """Per-sensor spike detection over readings released in event-time order."""

    def __init__(self, ratio: float = 1.1, ttl_us: int = 3_600_000_000):
        self.ratio, self.ttl_us = ratio, ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", _ROW)
        self.last = handle.getValueState("last", "ts long, t double")

    def _release(self, key, watermark_ms: int) -> pd.DataFrame:
        pending = sorted(self.buffer.get()) if self.buffer.exists() else []
        limit_us = watermark_ms * 1000
        ready = [r for r in pending if r[0] <= limit_us]
        rest = [r for r in pending if r[0] > limit_us]
        last = self.last.get() if self.last.exists() else None
        alerts = []
        for ts, rid, t in ready:
            if last is not None and ts - last[0] < self.ttl_us and last[1] > 0 \
                    and t / last[1] > self.ratio:
                alerts.append((key[0], rid, pd.Timestamp(ts, unit="us"), t, last[1]))
            last = (ts, t)
        self.buffer.clear()
        if rest:
            self.buffer.put(rest)
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        if rest:
            self.handle.registerTimer(rest[0][0] // 1000 + 1)
        if last is not None:
            self.last.update(last)
            self.handle.registerTimer((last[0] + self.ttl_us) // 1000 + 1)
        return pd.DataFrame(alerts, columns=["sensor_id", "reading_id", "event_ts", "temperature",
                                             "previous"])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            ts = chunk["event_ts"].astype("datetime64[us]").astype("int64")
            self.buffer.appendList(list(zip(ts.tolist(), chunk["reading_id"].tolist(),
                                            chunk["temperature"].tolist())))
        yield self._release(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        out = self._release(key, watermark)
        if self.last.exists() and not (self.buffer.exists()):
            ts, _ = self.last.get()
            if watermark * 1000 >= ts + self.ttl_us:
                self.last.clear()
        yield out

    def close(self) -> None:
        pass


def spike_alert_stream(readings: DataFrame, delay: str = "5 seconds", ratio: float = 1.1,
                       ttl: str = "1h") -> DataFrame:
    """The alert stream of a reading stream (valid readings, duplicates within the delay dropped)."""
    valid = (readings.filter(is_valid_reading())
             .select("reading_id", "sensor_id", "event_ts", "temperature")
             .withWatermark("event_ts", delay)
             .dropDuplicatesWithinWatermark(["reading_id"]))
    return valid.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=SpikeTtlProcessor(ratio, micros(ttl)), outputStructType=ALERT_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def start_spike_alert_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                             delay: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Run the job over a folder of reading files, appending alerts to a Parquet table."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    stream = read_table_stream(spark, source_dir, "sensor_readings", max_files_per_trigger)
    alerts = spike_alert_stream(stream, delay)
    return (alerts.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def alerts_flush_row(spark: SparkSession, template: DataFrame) -> DataFrame:
    """A reading far past the end of the data, which moves the watermark past every reading."""
    return template.limit(1).select(
        F.lit(-1).cast("long").alias("reading_id"), F.lit("~flush").alias("sensor_id"),
        F.lit("2200-01-01 00:00:00").cast("timestamp").alias("event_ts"),
        F.lit("2200-01-01 00:00:00").cast("timestamp").alias("arrival_ts"),
        F.lit(0.0).alias("temperature"), F.lit(None).cast("string").alias("location"),
        F.lit(0).alias("source_task"))
