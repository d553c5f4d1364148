"""Benchmark passages in training documents, found by spaced seeds and verified word by word.

A seed is the hash of five words at fixed offsets in a window of eight; the words between may
differ. Documents are hashed at every second word, benchmark items at every word. With these
masks, any overlap of 13 words with up to two substitutions shares a seed, wherever it begins;
so does any of nine words without one. Shorter items are hashed whole, and so are all stretches of
their lengths in documents. Scripts without spaces count each character as a word.
Everything runs as Spark SQL functions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents_of, stored

MASKS = ((0, 1, 4, 6, 7), (0, 1, 5, 6, 7))
SPAN = 8
OVERLAP = 13
MOST_SUBSTITUTED = 2
#: Items of fewer words are common phrases and not searched.
SHORTEST_ITEM = 3
#: A benchmark of up to so many seeds (16 bytes each) is sent to every executor; the seeds of a
#: larger one are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000

#: Words end at what is no letter or digit, and on both sides of each Han, kana or Thai character.
UNSPACED = r"\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}"
WORDS = rf"array_remove(split(lower(text), '[^\\p{{L}}\\p{{N}}]+|(?=[{UNSPACED}])|(?<=[{UNSPACED}])'), '')"


def _seeds(step: int) -> str:
    """SQL for the seeds of the array ``words``: an array of (position, hash)."""
    each = ", ".join("struct(i AS at, xxhash64({}, {}) AS seed)".format(
        k, ", ".join(f"get(words, i + {p})" for p in mask)) for k, mask in enumerate(MASKS))
    return (f"CASE WHEN size(words) >= {SPAN} THEN flatten(transform("
            f"sequence(0, size(words) - {SPAN}, {step}), i -> array({each}))) ELSE array() END")


def _stretches(n: int) -> str:
    """SQL for the hashes of all ``n`` words in a row of the array ``words``, like ``_seeds``."""
    return (f"CASE WHEN size(words) >= {n} THEN transform(sequence(0, size(words) - {n}), "
            f"i -> struct(i AS at, xxhash64(slice(words, i + 1, {n})) AS seed)) ELSE array() END")


#: Of all windows of ``span`` words in the aligned words, the most equal ones and where.
BEST_WINDOW = """array_max(transform(sequence(0, size(equal) - span), k -> struct(
    aggregate(slice(equal, k + 1, span), 0, (n, e) -> n + e) AS n, -k AS k)))"""


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the documents that hold a passage of a benchmark item.

    A leak is an alignment in which 13 consecutive words of an item are in the document with at
    most two of them substituted, or a whole item of 3 to 12 words with none substituted; case,
    punctuation and white space don't count. Returns a row
    for each document and item: ``doc_id``, ``item_id``, ``start`` (the word of the document at
    which its best such window begins) and ``n_equal`` (equal words in it).

    Null and empty texts, and items under 3 words, match nothing. Rows with a null id are not
    reported, as nothing could name them. Repeated rows and ids are reported once.
    """
    items = stored(benchmark.selectExpr("CAST(item_id AS long) AS item_id", f"{WORDS} AS words")
                   .where(f"item_id IS NOT NULL AND size(words) >= {SHORTEST_ITEM}"), "items")
    short = [r["n"] for r in items.where(f"size(words) <= {SPAN}").select(F.size("words").alias("n")).distinct().collect()]
    own = F.expr(f"CASE WHEN size(words) <= {SPAN} THEN array(struct(0 AS at, xxhash64(words) AS seed)) ELSE {_seeds(1)} END")
    seeds = stored(items.select("item_id", F.explode(own).alias("s")).select(
        "item_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at")), "seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)

    words = documents_of(docs).where("doc_id IS NOT NULL").selectExpr("doc_id", f"{WORDS} AS words")
    hits = words.select("doc_id", F.explode(F.expr(f"concat({', '.join([_seeds(2), *map(_stretches, short)])})")).alias("s")).select(
        "doc_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("at")).join(seeds, "seed")
    lines = stored(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(),
                   "alignments")
    aligned = (lines.join(words, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
               .selectExpr("doc_id", "item_id", "greatest(shift, 0) AS first", f"least(size(item), {OVERLAP}) AS span", """
                   CASE WHEN least(shift + size(item), size(words)) > greatest(shift, 0) THEN
                   transform(sequence(greatest(shift, 0), least(shift + size(item), size(words)) - 1),
                             i -> CAST(get(words, i) = get(item, i - shift) AS int)) END AS equal""")
               .where("size(equal) >= span"))
    best = aligned.select("doc_id", "item_id", "first", "span", F.expr(BEST_WINDOW).alias("best")).where(
        f"best.n >= span - IF(span = {OVERLAP}, {MOST_SUBSTITUTED}, 0)").select(
        "doc_id", "item_id", F.struct(F.col("best.n").alias("n_equal"),
                                      (F.col("best.k") - F.col("first")).alias("before")).alias("best"))
    return (best.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.n_equal"))
