"""Stream job: how often each word occurs in text lines, kept current while they arrive.

The stream's own state holds the totals, so they continue where a stopped query left off. Each
micro-batch hands over the words whose totals changed, and these are upserted into a table that
can be read at any time. A repeated micro-batch gives the same totals again, which changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.tables import UpsertTable
from emberline.sources.connectors import read_text_lines_stream

#: Words lie between runs of these: ASCII white space and nothing else.
BLANKS = r"[ \t\n\r\f\x0B]+"
#: The table is compacted when it has more batches than this.
MAX_BATCHES = 20


def words_of(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word of each line, with case and punctuation as they are."""
    return lines.select(F.explode(F.split(column, BLANKS)).alias("word")).where("word <> ''")


@dataclass
class WordTotals:
    """Totals of the text files that arrive in ``source_dir``, in the table ``out_dir/totals``."""

    spark: SparkSession
    source_dir: str
    out_dir: str

    def __post_init__(self) -> None:
        # totals never fall, so the greatest is the latest
        self.table = UpsertTable(self.spark, f"{self.out_dir}/totals", ["word"], ["n"])

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        self.table.upsert(changed, f"{batch_id:012d}")
        self.table.compact(over=MAX_BATCHES)

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None):
        """Count all lines that have arrived since the last start with this ``checkpoint``."""
        lines = read_text_lines_stream(self.spark, self.source_dir, max_files_per_trigger)
        totals = words_of(lines).groupBy("word").agg(F.count("*").alias("n"))
        return (totals.writeStream.outputMode("update").foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
