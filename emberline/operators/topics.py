"""Topic logs as tables: (topic, partition, offset, key, value, append time).

Reading a topic from an offset, resuming after committed offsets, reporting
per-partition delivery, and writing records keyed into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.murmur2 import partition_udf
from emberline.operators import ordered as O


def replay(log: DataFrame, topic: str, partition: int, start_offset: int, n: int) -> DataFrame:
    """The first ``n`` records of one partition at or after ``start_offset``."""
    part = log.filter((F.col("topic") == topic) & (F.col("partition") == partition)
                      & (F.col("offset") >= start_offset))
    return part.orderBy("offset").limit(n)


def committed_offsets(spark: SparkSession, committed: dict[tuple[str, int], int]) -> DataFrame:
    """Committed offsets (the next offset to read) as a table, one row per topic partition."""
    rows = [(t, int(p), int(o)) for (t, p), o in committed.items()]
    return spark.createDataFrame(rows, "topic string, partition int, next_offset long")


def after_committed(log: DataFrame, committed: DataFrame) -> DataFrame:
    """Records at or after their partition's committed offset; uncommitted partitions from 0.

    The committed table has one row per topic partition, a size bounded by the
    topic layout, so the planner broadcasts it.
    """
    joined = log.join(F.broadcast(committed), ["topic", "partition"], "left")
    return (joined.filter(F.col("offset") >= F.coalesce("next_offset", F.lit(0)))
            .drop("next_offset"))


def next_committed(consumed: DataFrame, previous: DataFrame) -> DataFrame:
    """Offsets to commit after ``consumed`` was written: last consumed + 1, else the old one."""
    latest = consumed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("_next"))
    return (previous.join(latest, ["topic", "partition"], "full")
            .select("topic", "partition",
                    F.greatest(F.coalesce("_next", F.lit(0)),
                               F.coalesce("next_offset", F.lit(0))).alias("next_offset")))


def partition_report(log: DataFrame) -> DataFrame:
    """Per topic partition: record count, first and last offset, last append time."""
    return log.groupBy("topic", "partition").agg(
        F.count("*").alias("n"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("log_ts").alias("last_log_ts"))


def keyed_partitions(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Add ``partition`` from the murmur2 hash of ``key``; computed once per distinct key."""
    keys = df.select(key).distinct().filter(F.col(key).isNotNull())
    mapped = keys.withColumn("partition", partition_udf(partitions)(F.col(key)))
    return df.join(mapped, key, "left")


def assign_offsets(df: DataFrame, order: list[str], segment: str, width: str = "10m",
                   max_rows: int = 2_000_000) -> DataFrame:
    """Zero-based offset of each record within its partition, in ``order``.

    A partition holds a large share of the records by construction, so the
    position is a segmented running count, not one window per partition. Segments with more than
    ``max_rows`` records are cut into one-second pieces.
    """
    ranked = O.running_count(df, ["partition"], order, segment, width, "_pos", split=("1s", max_rows))
    return ranked.withColumn("offset", (F.col("_pos") - 1).cast("long")).drop("_pos")


def write_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write a log table partitioned by ``partition`` (each partition its own folder)."""
    records.write.mode(mode).partitionBy("partition").parquet(path)


def unpack_record_batches(batches: DataFrame, body: str = "body", value_format: str = "json",
                          batch_key: str = "batch_id") -> DataFrame:
    """Expand REST-style batches ``{"records": [{"key", "value", "partition"}, ...]}``.

    One row per record: batch id, position, key, partition (null when not
    given) and the value as text. ``value_format`` says how values are carried:
    'json' (any embedded JSON, returned as JSON text), 'binary' (base64 of the
    bytes, returned decoded as UTF-8) or 'tagged' (JSON with union values
    tagged by type, e.g. ``{"string": "x"}``, returned as the untagged text).
    """
    v = F.try_parse_json(F.col(body))
    records = F.try_variant_get(v, "$.records", "array<variant>")
    exploded = batches.select(batch_key, F.posexplode(records).alias("pos", "_r"))
    r = F.col("_r")
    if value_format == "json":
        value = F.to_json(F.variant_get(r, "$.value", "variant"))
    elif value_format == "binary":
        value = F.decode(F.unbase64(F.try_variant_get(r, "$.value", "string")), "UTF-8")
    elif value_format == "tagged":
        value = F.coalesce(*[F.try_variant_get(r, f"$.value.{t}", "string")
                             for t in ("string", "bytes", "long", "int", "double", "boolean")],
                           F.to_json(F.variant_get(r, "$.value", "variant")))
    else:
        raise ValueError(f"unknown value format {value_format!r}")
    return exploded.select(batch_key, F.col("pos").cast("int"),
                           F.try_variant_get(r, "$.key", "string").alias("key"),
                           F.try_variant_get(r, "$.partition", "int").alias("partition"),
                           value.alias("value"))
