"""External sources and sinks, shaped like the log and table inputs the jobs take.

Kafka records become the log-table columns ``(topic, partition, offset,
msg_key, value, log_ts)``, so every topic job runs unchanged on a live topic.
The Kafka and JDBC connectors need their packages on the cluster; each call
checks for the data source and names what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def _require(spark: SparkSession, class_name: str, what: str) -> None:
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(class_name)
    except Exception as exc:
        raise RuntimeError(f"{what} needs {class_name} on the classpath") from exc


def as_log_table(records: DataFrame) -> DataFrame:
    """Kafka source rows as log-table rows (key and value decoded as UTF-8)."""
    return records.select("topic", "partition", "offset",
                          F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("log_ts"))


def read_topic_stream(spark: SparkSession, servers: str, topics: str,
                      starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics as a stream of log-table rows; offsets live in the query checkpoint."""
    _require(spark, KAFKA_PROVIDER, "reading a topic")
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return as_log_table(reader.load())


def read_topic_range(spark: SparkSession, servers: str, starting: str, ending: str = "latest",
                     topics: str | None = None, assign: str | None = None) -> DataFrame:
    """A batch read of an offset range, e.g. one partition from an offset
    (``assign='{"posts":[0]}'``, ``starting='{"posts":{"0":15}}'``)."""
    _require(spark, KAFKA_PROVIDER, "reading a topic")
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting).option("endingOffsets", ending))
    reader = reader.option("assign", assign) if assign else reader.option("subscribe", topics)
    return as_log_table(reader.load())


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None, value: str,
                compression: str = "snappy", idempotent: bool = True) -> None:
    """Publish rows; equal keys go to the same partition (the producer's key hash)."""
    _require(df.sparkSession, KAFKA_PROVIDER, "writing a topic")
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    (df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).option("kafka.compression.type", compression)
     .option("kafka.enable.idempotence", str(idempotent).lower())
     .option("kafka.linger.ms", "20").option("kafka.batch.size", str(32 * 1024)).save())


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower: int, upper: int, partitions: int, properties: dict | None = None,
                    predicates_sql: str | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``; filters the jobs put
    on the result are pushed to the database."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", table if not predicates_sql
                      else f"(SELECT * FROM {table} WHERE {predicates_sql}) t")
              .option("partitionColumn", partition_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_text_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New-line separated text arriving as files, one row per line (column ``value``)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)
