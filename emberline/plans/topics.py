"""Jobs over topic logs: replay, resume, delivery reports and keyed publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import storage
from emberline.operators import topics as TP
from emberline.operators.readings import distinct_readings
from emberline.sources import read_table

LOG_COLUMNS = ["topic", "partition", "offset", "msg_key", "value", "log_ts"]
# Committed offsets (next record to read) of the post topics' consumer group.
COMMITTED_POST_OFFSETS = {("posts", 0): 20, ("posts", 1): 20, ("posts", 2): 20, ("posts", 3): 20,
                          ("post_deletes", 0): 2}


def topic_replay(spark: SparkSession, base_dir: str, topic: str = "posts", partition: int = 0,
                 start_offset: int = 15, n: int = 5) -> DataFrame:
    """The first ``n`` records of one topic partition from ``start_offset``."""
    log = read_table(spark, base_dir, "post_log")
    return TP.replay(log, topic, partition, start_offset, n).select(*LOG_COLUMNS)


def consume(log: DataFrame, committed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the records after the committed offsets to ``path``; then work out the new offsets.

    The offsets, one a topic partition, count only what is written. So a run that stops before
    they are saved is repeated, and one that starts from them reads nothing twice.
    """
    records = storage.write_back(TP.after_committed(log, committed).select(*LOG_COLUMNS), path)
    return records, TP.next_committed(records, committed)


def topic_resume(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the post-topic records after the committed offsets into the table ``records``, then
    commit the new offsets in the table ``offsets``."""
    out_dir = out_dir or storage.new_run_dir(spark, "topic_resume")
    records, committed = consume(read_table(spark, base_dir, "post_log"),
                                 TP.committed_offsets(spark, COMMITTED_POST_OFFSETS), f"{out_dir}/records")
    committed.write.parquet(f"{out_dir}/offsets")
    return records


def topic_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition of both logs: count, first and last offset, last append time."""
    cols = ["topic", "partition", "offset", "log_ts"]
    logs = read_table(spark, base_dir, "post_log").select(*cols).unionByName(
        read_table(spark, base_dir, "customer_frames").select(*cols))
    return TP.partition_report(logs)


def readings_as_records(readings: DataFrame, partitions: int = 4) -> DataFrame:
    """Readings keyed by sensor id, partitioned by the producer hash, offsets in arrival order."""
    df = distinct_readings(readings.filter(F.col("sensor_id").isNotNull()))
    keyed = TP.keyed_partitions(df.withColumn("msg_key", F.col("sensor_id")), "msg_key", partitions)
    return TP.assign_offsets(keyed, ["arrival_ts", "reading_id"], "arrival_ts")


def topic_write_partitioned(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the readings to the log ``readings``, keyed by sensor id, a folder for each of its
    four partitions."""
    out_dir = out_dir or storage.new_run_dir(spark, "topic_write_partitioned")
    records = readings_as_records(read_table(spark, base_dir, "sensor_readings"))
    return storage.write_back(
        records.select("reading_id", "msg_key", F.col("partition").cast("int").alias("partition"), "offset"),
        f"{out_dir}/readings", "partition")
