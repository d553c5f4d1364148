"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.storage import new_run_dir

MAX_ID = 2**63 - 1


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def documents_of(docs: DataFrame, *more: str) -> DataFrame:
    """The id and text of every row, a null text as the empty one; other columns are not read."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def run_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder, for files that this run writes.

    Spark removes them when its JVM ends, as results may still read them until then.
    """
    return f"{new_run_dir(spark, name)}/files"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    One job computes the rows, which ``checkpoint()`` would compute twice.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A row's own id or, without one, a number from its text, larger than ids in use.
ROW_ID = "coalesce(CAST(doc_id AS long), 9223372036854775807 - (xxhash64(coalesce(text, '')) & 4611686018427387903))"


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with an id in every row, so that decisions can name the rows without one."""
    return docs.withColumn("doc_id", F.expr(ROW_ID))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id in ``identified(docs)`` is not in ``rejected``, with all columns as they are.

    Rows that share an id stay or go together.
    """
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(),
                     F.expr(ROW_ID) == F.col("_rejected"), "left_anti")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(
            zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
