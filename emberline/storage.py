"""Where jobs keep tables, cursors and checkpoints, and the file operations they need.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session. When a session names none, the folder
``<spark.sql.warehouse.dir>/_emberline_state`` (the session's shared table
location) is set as its checkpoint folder. Each run takes a fresh sub-folder, so
everything a job removes is something it made itself in the same run.
File operations go through the Hadoop FileSystem of the path, so they work on
any store Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_emberline_state"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return str(root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder.

    It is removed when the session's JVM ends, as results may be read from it until then. Jobs
    whose outputs are to stay take a folder for them.
    """
    path = f"{checkpoint_root(spark)}/emberline/{job}/{uuid.uuid4().hex}"
    fs, p = _fs(spark, path)
    fs.mkdirs(p)
    fs.deleteOnExit(p)  # knows only folders that exist
    return path


def write_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the stored rows.

    Each value of the ``partition_by`` columns gets its own folder.
    """
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str, owner_root: str) -> None:
    """Delete ``path`` recursively; only paths inside a folder this run created are allowed."""
    if not path.startswith(owner_root.rstrip("/") + "/"):
        raise ValueError(f"refusing to delete {path}: not inside {owner_root}")
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def rename_own(spark: SparkSession, src: str, dst: str, owner_root: str) -> None:
    for path in (src, dst):
        if not path.startswith(owner_root.rstrip("/") + "/"):
            raise ValueError(f"refusing to move {path}: not inside {owner_root}")
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not move {src} to {dst}")


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small new text file that readers see whole or not at all."""
    fs, target = _fs(spark, path)
    _, staged = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staged)
    out.write(bytearray("".join(f"{x}\n" for x in lines).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(staged, target):
        raise RuntimeError(f"{path} exists already or could not be written")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    For intermediates read by several branches of a plan: the branches read the
    checkpoint instead of recomputing the lineage, and a lost executor costs a
    re-read rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
