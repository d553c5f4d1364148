"""How five document filters overlap: what each removes, alone and after the others.

The filters, by letter: ``A`` few words, ``B`` few distinct words, ``C`` many capitals, ``D`` a
symbol of markup or code, ``E`` a text that a document with a smaller id has as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: UTF-8 bytes that continue a character: all others begin one.
CONTINUING = bytes(range(0x80, 0xC0))
#: Hashes of repeated texts are broadcast up to this number (about 100 MB), and joined beyond it.
BROADCAST_HASHES = 2_000_000
#: Copies of one text are compared in pieces of about so many rows.
PIECE_ROWS = 200


def failed_filters(text: bytes) -> int:
    """The filters ``A`` to ``D`` that a UTF-8 text fails, as bits in that order."""
    words = text.split()  # bytes split at ASCII white space alone
    return ((len(words) < 100)
            | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * len(text.translate(None, CONTINUING))) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        fails = pa.array(map(failed_filters, batch["text"].to_pylist()), pa.int32())
        yield pa.record_batch({"doc_id": batch["doc_id"], "part": batch["part"], "hash": batch["hash"], "fails": fails})


def later_copies(texts: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``texts`` for which a row with the same text and a smaller ``doc_id`` exists.

    Only texts whose hash occurs twice or more take part in the semi-join on hash, text and id.
    One row stands for each text there, that of its smallest id, and the copies of a text are
    spread over pieces, each with a copy of that row.
    """
    repeated = stored(judged.groupBy("hash").count().where("count > 1").selectExpr(
        "hash", f"CAST(ceil(count / {PIECE_ROWS}) AS int) AS pieces"), "hashes")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    copies = texts.join(repeated, "hash")
    first = copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.max("pieces").alias("pieces"))
    first = first.select("hash", "text", "first", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    spread = copies.withColumn("piece", F.expr("CAST(pmod(xxhash64(doc_id), pieces) AS int)"))
    same = [spread[c] == first[c] for c in ("hash", "piece", "text")]
    return spread.join(first, [*same, F.col("first") < F.col("doc_id")], "left_semi")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Apply the filters in all 120 orders and report each step, for every value of ``part``.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``filter`` and counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter, but were removed
    before), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed,
    and labelled so), and ``shapley``, what the filter removes in all orders together.

    A null text counts as empty, and a null ``part`` as the empty string. Each repeated row counts.
    A row with a null id is no copy of others, nor they of it. A document is good or toxic if any
    of its labels says so. Without documents there are no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
                        ).withColumn("hash", F.xxhash64("text"))
    judged = stored(texts.withColumn("text", F.col("text").cast("binary"))
                    .mapInArrow(judge, "doc_id long, part string, hash long, fails int"), "fails")
    copies = later_copies(texts, judged).select("doc_id", "part", "hash", F.lit(1 << 4).alias("fails"), F.lit(0).alias("n"))
    each = (judged.withColumn("n", F.lit(1)).unionByName(copies)
            .groupBy("doc_id", "part", "hash").agg(F.expr("bit_or(fails)").alias("fails"), F.sum("n").alias("n")))
    says = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        says("quality").alias("good"), says("toxic").alias("toxic"))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    letters = F.concat(*(F.when(F.col("fails").bitwiseAND(1 << i) != 0, x).otherwise("") for i, x in enumerate(FILTERS)))
    combined = each.join(marks, "doc_id", "left").groupBy("part", letters.alias("fails")).agg(
        F.sum("n").alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))

    steps = (combined.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("gone", F.expr("translate(fails, left(filter_order, step - 1), '') <> fails"))
             .withColumn("fail", F.expr("contains(fails, filter)")))
    removed = F.col("fail") & ~F.col("gone")
    total = lambda which, of="n": F.coalesce(F.sum(F.when(which, F.col(of))), F.lit(0)).cast("long")
    # a filter comes first among the m that a document fails in one of m orders
    first_of_all = F.lit(factorial(len(FILTERS))) / F.char_length("fails") * F.col("n")
    return steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~F.col("fail") & ~F.col("gone")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fail") & F.col("gone")).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        F.coalesce(F.sum(F.when(F.col("fail"), first_of_all)), F.lit(0)).cast("long").alias("shapley"))
