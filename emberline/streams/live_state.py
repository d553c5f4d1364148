"""The latest reading of every sensor as the state of a stream, read from its checkpoint.

No serving table is written: the state that the stream keeps for itself answers the question, also
while it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.readings import is_valid_reading


def keep_latest(readings: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
    """Start a stream that knows each sensor's last reading by event time; ``trigger`` is as in ``writeStream``."""
    last = F.max(F.struct("event_ts", "reading_id", "temperature")).alias("last")
    return (readings.where(is_valid_reading()).groupBy("sensor_id").agg(last).writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_of(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The last reading of every sensor after the stream's last finished micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.sensor_id", F.col("value")[state.schema["value"].dataType.names[0]].alias("last")).select(
        "sensor_id", "last.reading_id", "last.event_ts", "last.temperature")
