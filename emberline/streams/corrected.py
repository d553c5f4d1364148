"""Streams whose results are corrected when rows arrive late.

A result depends on the order of events, not on that of their arrival. So each micro-batch adds its
rows to a log and computes the results anew from its earliest event on, with the same operators
that a batch job uses. New and changed results are upserted into a table, and those that no
longer hold are taken back. How the input is cut into batches, late and repeated rows, and stops and
restarts change nothing.

What happened before the earliest event matters only through a few rows, such as a sensor's last
reading. A summary of every day keeps them, so a batch reads the log from the day of its
earliest event on, and one row per key and day before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.timecols import utc_day
from emberline.operators.tables import UpsertTable
from emberline.sources import SCHEMAS, read_table_stream, table_path

#: The table of results is compacted when it has more batches than this.
MAX_BATCHES = 20


@dataclass(frozen=True)
class Input:
    """A raw table that arrives as a stream. Only rows where ``keep`` holds count. Of the rows before
    some time, the one that still matters is the greatest by ``order`` for each value of ``keys``."""

    table: str
    ts: str
    keep: str
    keys: tuple[str, ...]
    order: tuple[str, ...]


@dataclass(frozen=True)
class Rule:
    """How results follow from the rows of all ``inputs``: ``compute`` takes a DataFrame for each.

    A result is known by ``keys``. Those with ``ts`` from ``reach`` before an event on may change with
    it. ``compute`` sees all rows from ``days_before`` the day of the earliest event on.
    """

    inputs: tuple[Input, ...]
    compute: Callable[..., DataFrame]
    keys: tuple[str, ...]
    ts: str
    reach: dt.timedelta = dt.timedelta(0)
    days_before: int = 0


@dataclass
class CorrectedStream:
    """Keeps the table ``out_dir/results`` in line with the raw tables in ``source_dir``."""

    spark: SparkSession
    rule: Rule
    source_dir: str
    out_dir: str

    def __post_init__(self) -> None:
        self.table = UpsertTable(self.spark, f"{self.out_dir}/results", [self.rule.ts, *(k for k in self.rule.keys if k != self.rule.ts)],
                                 ["revision"])

    def _log(self, source: Input, part: int | None = None) -> str:
        return f"{self.out_dir}/log/{source.table}" + ("" if part is None else f"/part={part:012d}")

    def _days(self, source: Input, part: int | None = None) -> str:
        return f"{self.out_dir}/days/{source.table}" + ("" if part is None else f"/part={part:012d}")

    def _keep(self, source: Input, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch to the log and to the summary of days; returns its earliest time."""
        rows = batch.where(F.col("_table") == source.table).select(*SCHEMAS[source.table].names)
        rows.write.mode("overwrite").parquet(self._log(source, batch_id))
        rows = self.spark.read.schema(rows.schema).parquet(self._log(source, batch_id))
        last = F.max(F.struct(*(F.expr(o).alias(f"o{i}") for i, o in enumerate(source.order)), F.struct(*rows.columns).alias("row")))
        rows.groupBy(*source.keys, utc_day(source.ts).alias("day")).agg(last.alias("last")).select("day", "last").write.mode(
            "overwrite").parquet(self._days(source, batch_id))
        return rows.agg(F.min(source.ts).alias("first"))

    def _since(self, source: Input, day: dt.date) -> DataFrame:
        """The rows from a day on, and of those before it the ones that still matter."""
        schema = SCHEMAS[source.table]
        later = self.spark.read.schema(schema).parquet(self._log(source)).select(*schema.names).where(
            F.col(source.ts) >= F.timestamp_seconds(F.lit(day.toordinal() - dt.date(1970, 1, 1).toordinal()) * 86_400))
        keys = [F.col(f"last.row.{k}") for k in source.keys]
        before = (self.spark.read.parquet(self._days(source)).where(F.col("day") < F.lit(day))
                  .groupBy(*keys).agg(F.max("last").alias("last")).select("last.row.*"))
        return later.unionByName(before)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rule = self.rule
        firsts = reduce(DataFrame.unionByName, [self._keep(source, batch, batch_id) for source in rule.inputs])
        found = firsts.agg(F.min("first").alias("first"), utc_day(F.min("first")).alias("day")).first()
        if found["first"] is None:
            return
        day = found["day"] - dt.timedelta(days=rule.days_before)
        since = F.col(rule.ts) >= F.lit(found["first"]) - F.lit(rule.reach)
        now = rule.compute(*(self._since(source, day) for source in rule.inputs)).where(since)
        rest = [c for c in now.columns if c not in self.table.keys]
        both = now.select(*self.table.keys, F.struct(*rest).alias("now"), F.lit(None).cast(now.select(F.struct(*rest)).schema[0].dataType).alias("old"))
        if self.table.batches():
            old = self.table.read(F.col("revision") < batch_id).where(since & F.col("holds"))
            both = both.unionByName(old.select(*self.table.keys, F.struct(*rest).alias("old")), allowMissingColumns=True)
        compared = both.groupBy(*self.table.keys).agg(F.max("now").alias("now"), F.max("old").alias("old"))
        changed = compared.where(~F.col("now").eqNullSafe(F.col("old"))).select(
            *self.table.keys, F.coalesce("now", "old").alias("row"), F.col("now").isNotNull().alias("holds"))
        self.table.upsert(changed.select(*self.table.keys, F.lit(batch_id).cast("long").alias("revision"), "holds", "row.*"),
                          f"{batch_id:012d}")
        self.table.compact(over=MAX_BATCHES)

    def start(self, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Take in all rows that have arrived since the last start with this ``out_dir``."""
        streams = [read_table_stream(self.spark, table_path(self.source_dir, i.table), i.table, max_files_per_trigger)
                   .where(i.keep).withColumn("_table", F.lit(i.table)) for i in self.rule.inputs]
        arriving = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
        return (arriving.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", f"{self.out_dir}/checkpoint").trigger(availableNow=True).start())

    def results(self) -> DataFrame:
        """All results that hold now."""
        if not self.table.batches():  # nothing has arrived yet
            nothing = (self.spark.createDataFrame([], SCHEMAS[i.table]) for i in self.rule.inputs)
            return self.rule.compute(*nothing)
        return self.table.read().where("holds").drop("revision", "holds")


def run_to_end(spark: SparkSession, rule: Rule, source_dir: str, out_dir: str) -> DataFrame:
    """Run a stream over all that has arrived and return its results."""
    stream = CorrectedStream(spark, rule, source_dir, out_dir)
    stream.start().awaitTermination()
    return stream.results()
