"""Toxic passages as maximal-scoring segments of token log-odds."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents_of, held_out, slices, stored

PRIOR = 3.0
STEP_COST = 1.0
#: Words seen in fewer texts back off to their first letters.
COMMON = 20
STEM = 4
MARKS = ".,;:!?\"'()[]#*$%&|<>"
SEGMENT = "array<struct<start:int,stop:int,score:double>>"


def tokens(text: str) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w.strip(MARKS) for w in text.lower().split()]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, stop, score) of a sequence, in linear time.

    Only positive scores open a segment, so the scan steps from one run of them to the next.
    Each segment on the stack keeps the running sums at its ends; a new one joins those before
    it as long as that makes a higher sum.
    """
    positive = scores > 0
    edges = np.flatnonzero(np.diff(positive, prepend=False, append=False)).tolist()
    if not edges:
        return []
    sums = np.append(0.0, np.cumsum(scores))
    stack: list[tuple[int, int, float, float, int]] = []
    for start, stop in zip(edges[::2], edges[1::2]):
        low, high = float(sums[start]), float(sums[stop])
        while True:
            at = len(stack) - 1
            while at >= 0 and stack[at][2] >= low:
                at = stack[at][4]
            if at < 0 or stack[at][3] >= high:
                break
            start, low = stack[at][0], stack[at][2]
            del stack[at:]
        stack.append((start, stop, low, high, at))
    return [(a, b, high - low) for a, b, low, high, _ in stack]


def log_odds(texts: DataFrame) -> dict[str, float]:
    """How much likelier a toxic text (``toxic`` 1) holds each token than another one does.

    Tokens are the words of ``COMMON`` or more texts, and the stems of all words, as rare forms
    say little by themselves. A Dirichlet prior of ``PRIOR`` texts of each kind holds rare tokens
    near zero. Stems (marked by a dash) that stay below the cost of a step can't open a segment;
    they are left out, and so are the words that would say no more than such a stem.
    """
    own = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(MARKS)))
    both = F.array_union(own, F.transform(own, lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("-"))))
    n_toxic, n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    share = n_toxic / max(n - n_toxic, 1)
    odds = F.log((F.col("toxic") + PRIOR) / (F.col("clean") * share + PRIOR))
    counts = stored(texts.select("toxic", F.explode(both).alias("token")).groupBy("token")
                    .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
                    .select("token", (F.col("toxic") + F.col("clean")).alias("n"), odds.alias("odds")), "odds")
    stems = counts.where(F.col("token").endswith("-") & (F.length("token") > 1) & (F.col("odds") > STEP_COST))
    words = counts.where(~F.col("token").endswith("-") & (F.col("n") >= COMMON) & (F.col("token") != ""))
    near = words.join(stems.select(F.col("token").alias("stem")),
                      F.concat(F.left("token", F.lit(STEM)), F.lit("-")) == F.col("stem"), "left")
    kept = near.where((F.col("odds") > STEP_COST) | F.col("stem").isNotNull())
    return {r["token"]: r["odds"] for r in stems.select("token", "odds").union(kept.select("token", "odds")).collect()}


def segments(docs: DataFrame, odds: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens`` and all maximal ``segments`` (token positions and score) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(odds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
        for batch in slices(batches):
            sizes, found = [], []
            for text in batch["text"].to_pylist():
                own = tokens(text)
                scores = np.fromiter((get(w) or get(w[:STEM] + "-", 0.0) for w in own), float, len(own)) - STEP_COST
                sizes.append(len(own))
                found.append([dict(zip(("start", "stop", "score"), x)) for x in maximal_segments(scores)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": pa.array(sizes, pa.int32()),
                                   "segments": pa.array(found, kind)})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_tokens int, segments {SEGMENT}")


def surprise(found: DataFrame, rate: float) -> DataFrame:
    """Adds ``surprise``: how far the segments exceed what a text of this length has by chance.

    Among n random tokens, n * ``rate`` * exp(-s) segments with a score over s are expected. So
    each counts by its score less log(n * rate), and all that are above zero add up.
    """
    return found.withColumn("chance", F.log(rate * (1 + F.col("n_tokens")))).withColumn("surprise", F.expr(
        "aggregate(segments, 0D, (s, x) -> s + greatest(x.score - chance, 0D))"))


def fit_tail(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Location and scale of an extreme-value distribution, so that its value at the cut is 1/2.

    The cut is the one between clean and toxic texts with the fewest errors, in the middle of
    its gap. Without toxic texts it lies above everything seen.
    """
    order = np.argsort(values, kind="stable")
    x, y = values[order], toxic[order]
    if not y.any():
        return float(x[-1] if x.size else 0.0) + 1.0, 1.0
    errors = np.append(0, np.cumsum(y)) + np.append(np.cumsum((1 - y)[::-1])[::-1], 0)
    edges = np.append(True, np.append(x[1:] > x[:-1], True))
    at = int(np.flatnonzero(edges)[np.argmin(errors[edges])])
    low, high = x[max(at - 1, 0)], x[min(at, x.size - 1)]
    cut = max((low + high) / 2, 1e-6)
    clean = x[y == 0]
    scale = max(float(clean.std() * 6 ** 0.5 / np.pi) if clean.size else 0.0, 0.5)
    return float(cut + scale * log(log(2))), scale


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 40_000) -> DataFrame:
    """Score every document's text for toxicity as ``labels.toxic`` (1 toxic, 0 not) marks it.

    Learns token log-odds and the calibration from at most ``sample`` labelled documents, drawn
    by a hash of their id and never from the held-out fifth. Returns ``doc_id``, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``segments``, the passages that
    are toxic beyond chance, by word positions.

    Null and empty texts have no segments and the lowest score. Null labels are not learned
    from; without toxic examples nothing is toxic. A null id is not held out.
    """
    texts = documents_of(docs)
    drawn = (labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    known = texts.join(F.broadcast(drawn), "doc_id")  # at most ``sample`` pairs of numbers
    odds = log_odds(known)
    seen = stored(segments(known, odds).join(F.broadcast(drawn), "doc_id"), "segments")
    clean = seen.where("toxic = 0").agg(F.sum(F.size("segments")), F.sum("n_tokens")).first()
    rate = ((clean[0] or 0) + 1) / ((clean[1] or 0) + 1)
    rows = surprise(seen, rate).select("surprise", "toxic").collect()
    place, scale = fit_tail(np.array([r["surprise"] for r in rows], float),
                            np.array([r["toxic"] for r in rows], int))
    score = F.exp(-F.exp(-(F.col("surprise") - place) / scale))
    return surprise(segments(texts, odds), rate).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.expr("filter(segments, x -> x.score > chance)").alias("segments"))
