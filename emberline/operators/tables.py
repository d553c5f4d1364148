"""Table maintenance on plain files: cursors, merge-on-read upserts, batch ledgers, retention.

* **Cursors** are rows appended to a small table; the current cursor is the
  one with the highest sequence number, so saving is an append that either
  happens completely or not at all, and it is written only after the data.
* **Upsert tables** keep every applied change batch as its own folder and
  resolve "last write wins" when read (greatest order tuple per key). Applying
  the same changes again, in any batching or order, reads the same table, and
  nothing already written is rewritten. ``compact`` folds the batches into one
  and switches to it in one step.
* **Batch ledgers** record committed batch ids; a retried delivery of a
  committed batch is skipped.
* **Retention** removes whole expired day partitions and rewrites only the
  partition that straddles the cut-off.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions.timecols import epoch_us, utc_day, utc_micros


def timestamp_cursor_filter(ts: str, after_us: int, until_us: int | None = None) -> Column:
    """Rows after the cursor, up to the bound; compares the column itself, so scans can skip files."""
    cond = F.col(ts) > F.timestamp_micros(F.lit(after_us))
    if until_us is not None:
        cond = cond & (F.col(ts) <= F.timestamp_micros(F.lit(until_us)))
    return cond


def timestamp_id_cursor_filter(ts: str, key: str, after_us: int, after_id: int) -> Column:
    """Rows strictly after the (timestamp, id) cursor: ts > t, or ts = t and id > i."""
    after = F.timestamp_micros(F.lit(after_us))
    return (F.col(ts) >= after) & ((F.col(ts) > after) | (F.col(key) > F.lit(after_id)))


class CursorStore:
    """Saved cursors of an incremental job: an append-only table of (seq, cursor fields)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def load(self) -> dict | None:
        if not storage.exists(self.spark, self.path):
            return None
        rows = (self.spark.read.parquet(self.path).orderBy(F.col("seq").desc()).limit(1).collect())
        return rows[0].asDict() if rows else None

    def save(self, cursor: dict) -> None:
        prev = self.load()
        seq = (prev["seq"] + 1) if prev else 0
        row = {"seq": seq, **cursor}
        self.spark.createDataFrame([row]).coalesce(1).write.mode("append").parquet(self.path)


@dataclass
class UpsertTable:
    """A keyed table resolved on read: the change with the greatest ``order`` per key wins.

    Changes lie in folders ``batch=<id>``. A file ``merged/<number>`` names a folder that holds
    the current rows of other batches, and those batches, which are not read any more. The file
    with the greatest number counts. It appears as a whole, so a compaction stopped at any point
    has either happened or not. One process at a time may write or compact a table.
    """

    spark: SparkSession
    path: str
    keys: list[str]
    order: list[str]
    _made: set[str] = field(default_factory=set, repr=False)

    def _merged(self) -> tuple[int, str | None, set[str]]:
        """The last compaction: its number, its folder, and the batches that are part of it."""
        numbers = [int(n) for n in storage.list_children(self.spark, f"{self.path}/merged") if n.isdigit()]
        if not numbers:
            return 0, None, set()
        lines = [r.value for r in self.spark.read.text(f"{self.path}/merged/{max(numbers):08d}").collect()]
        return max(numbers), lines[0], set(lines[1:])

    def batches(self) -> list[str]:
        """The folders that make up the table."""
        _, merged, inside = self._merged()
        return sorted(n for n in storage.list_children(self.spark, self.path) if n.startswith("batch=")
                      and n not in inside and (n == merged or not n.startswith("batch=merged-")))

    def create_if_missing(self, schema) -> None:
        if not storage.exists(self.spark, self.path):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                f"{self.path}/batch=base")

    def upsert(self, changes: DataFrame, batch_id: str) -> None:
        """Apply one batch of changes; re-applying the same ``batch_id`` replaces it.

        Once compacted, a batch is not replaced any more: the changes then count as new ones.
        """
        number, _, inside = self._merged()
        name = f"batch={batch_id}"
        if name in inside:
            name = f"{name}.{number}"
        self._write(self._latest(changes), name)

    def upsert_batches(self, changes: DataFrame, batch_id: Column) -> None:
        """Apply changes as one batch for each value of ``batch_id``, all written by one job."""
        if self.batches():
            raise ValueError(f"{self.path} has batches already")
        self._latest(changes.withColumn("batch", batch_id), "batch").write.partitionBy("batch").mode("append").parquet(self.path)
        self._made.update(self.batches())

    def _write(self, rows: DataFrame, name: str) -> None:
        path = f"{self.path}/{name}"
        if not storage.exists(self.spark, path):
            self._made.add(name)
        rows.write.mode("overwrite").parquet(path)

    def _latest(self, df: DataFrame, *more_keys: str) -> DataFrame:
        keys = [*self.keys, *more_keys]
        cols = [c for c in df.columns if c not in keys]
        packed = F.max(F.struct(*[F.col(c) for c in self.order],
                                *[F.col(c) for c in cols if c not in self.order])).alias("_w")
        out = df.groupBy(*keys).agg(packed)
        return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])

    def read(self, changes: Column | None = None) -> DataFrame:
        """Current rows: one per key, last write wins; of those ``changes`` alone, if given."""
        rows = self._rows(self.batches())
        return self._latest(rows if changes is None else rows.where(changes))

    def _rows(self, batches: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(
            *[f"{self.path}/{b}" for b in batches]).drop("batch")

    def compact(self, over: int = 1) -> bool:
        """Merge all batches into one if there are more than ``over``; returns whether it did.

        Reads give the same rows before, during and after it. Merged batches are removed if this
        object wrote them; others stay as unread folders. Rows read earlier but not yet used
        must be used before, as their files may go.
        """
        old = self.batches()
        if len(old) <= over:
            return False
        number, _, inside = self._merged()
        merged = f"batch=merged-{uuid.uuid4().hex}"
        self._write(self._latest(self._rows(old)), merged)
        left = inside.intersection(storage.list_children(self.spark, self.path))
        storage.write_lines(self.spark, f"{self.path}/merged/{number + 1:08d}", [merged, *sorted(left.union(old))])
        for name in sorted(self._made.intersection(left.union(old))):
            storage.remove_own(self.spark, f"{self.path}/{name}", self.path)
            self._made.discard(name)
        return True


class BatchLedger:
    """Which batch ids of an append-only target are committed.

    The ledger is read once when first consulted (so a restarted job sees every
    earlier commit) and kept current in memory as this process commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known: set[str] | None = None

    def committed(self) -> set[str]:
        if self._known is None:
            self._known = set()
            if storage.exists(self.spark, self.path):
                self._known = {r.batch_id for r in self.spark.read.parquet(self.path)
                               .select("batch_id").distinct().collect()}
        return set(self._known)

    def commit(self, batch_id: str) -> None:
        self.commit_all([batch_id])

    def commit_all(self, batch_ids: list[str]) -> None:
        if not batch_ids:
            return
        self.spark.createDataFrame([(b,) for b in batch_ids], "batch_id string").coalesce(1) \
            .write.mode("append").parquet(self.path)
        self.committed()
        self._known.update(batch_ids)


def append_once(batch: DataFrame, batch_id: str, target: str, ledger: BatchLedger,
                key: str | None = None, compression: str = "snappy") -> bool:
    """Append a batch unless its id is committed; returns whether it was written.

    The batch is written to its own folder (overwriting a partial earlier
    attempt) and committed in the ledger afterwards, so a failure between the
    two only causes a rewrite of the same folder on retry.
    """
    if batch_id in ledger.committed():
        return False
    rows = batch.dropDuplicates([key]) if key else batch
    rows.write.mode("overwrite").option("compression", compression).parquet(
        f"{target}/batch_id={batch_id}")
    ledger.commit(batch_id)
    return True


def append_batches_once(delivery: DataFrame, batch_col: str, target: str, ledger: BatchLedger,
                        key: str | None = None, compression: str = "snappy") -> list[str]:
    """Append every batch of a delivery whose id is not committed yet, in one job.

    ``delivery`` holds rows of any number of batches, tagged by ``batch_col``.
    Committed batches are dropped, rows are deduplicated by ``key`` within
    their batch, and the remaining batches are written with dynamic partition
    overwrite, so a retried delivery rewrites only its own partitions. The ids
    are committed afterwards; the list of ids written is returned.
    """
    done = ledger.committed()
    fresh = delivery.filter(~F.col(batch_col).isin(*done)) if done else delivery
    rows = fresh.dropDuplicates([batch_col, key]) if key else fresh
    ids = sorted(r[0] for r in rows.select(batch_col).distinct().collect())
    if not ids:
        return []
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", compression).partitionBy(batch_col).parquet(target))
    ledger.commit_all(ids)
    return ids


@dataclass
class DayPartitionedTable:
    """A table this run created, partitioned by the UTC day of a timestamp column."""

    spark: SparkSession
    path: str
    ts: str
    owner_root: str

    @classmethod
    def create(cls, spark: SparkSession, df: DataFrame, ts: str, owner_root: str,
               name: str = "table") -> "DayPartitionedTable":
        path = f"{owner_root}/{name}"
        df.withColumn("day", utc_day(ts)).write.mode("overwrite").partitionBy("day").parquet(path)
        return cls(spark, path, ts, owner_root)

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path).drop("day")

    def apply_retention(self, now: str, keep_us: int) -> None:
        """Delete rows with ``ts <= now - keep`` from the stored table."""
        cutoff_us = utc_micros(now) - keep_us
        day_us = 86_400_000_000
        for name in storage.list_children(self.spark, self.path):
            if not name.startswith("day="):
                continue
            day = name.split("=", 1)[1]
            start_us = utc_micros(f"{day} 00:00:00")
            part = f"{self.path}/{name}"
            if start_us + day_us - 1 <= cutoff_us:
                storage.remove_own(self.spark, part, self.owner_root)
            elif start_us <= cutoff_us:
                staged = f"{self.owner_root}/_staging_{day}"
                kept = self.spark.read.parquet(part).filter(epoch_us(self.ts) > F.lit(cutoff_us))
                kept.write.mode("overwrite").parquet(staged)
                storage.remove_own(self.spark, part, self.owner_root)
                storage.rename_own(self.spark, staged, part, self.owner_root)
