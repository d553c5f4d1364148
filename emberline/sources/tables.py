"""Raw input tables of the sensor-monitoring and topic-replication workload.

Every reader declares its schema, so a job never depends on inference and a
stream can be started over the same files. Parquet scans get column pruning and
filter pushdown from Catalyst; nothing here materializes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "sensor_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_ts", _TS),
        T.StructField("arrival_ts", _TS),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("source_task", T.IntegerType()),
    ]),
    "smoke_samples": T.StructType([
        T.StructField("sample_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("arrival_ts", _TS),
        T.StructField("smoke_value", T.DoubleType()),
        T.StructField("detector", T.StringType()),
    ]),
    "sensors": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_num", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("managed_by", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("installed_ts", _TS),
    ]),
    "threshold_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("effective_ts", _TS),
        T.StructField("threshold", T.DoubleType()),
    ]),
    "filter_switches": T.StructType([
        T.StructField("switch_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", _TS),
        T.StructField("duration_ms", T.LongType()),
    ]),
    "pressure_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("sensor_num", T.DoubleType()),
        T.StructField("pressure", T.DecimalType(15, 5)),
        T.StructField("updated_ts", _TS),
    ]),
    "post_log": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_ts", _TS),
    ]),
    "customer_frames": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("log_ts", _TS),
    ]),
    "db_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("reading_guid", T.StringType()),
        T.StructField("reading_timestamp", _TS),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("reading_description", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
    ]),
    "reading_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("reading_description", T.StringType()),
        T.StructField("update_ts", _TS),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of parquet files shaped like a raw table: those of a folder, or a single one."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):  # a stream takes a single file only as a pattern, here of that name alone
        path = f"{path[:-1]}[t]"
    return reader.parquet(path)
