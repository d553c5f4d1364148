"""A quality score learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import held_out, stored
from .textstats import text_stats

#: What the score weighs; 0 where a text has no words.
FEATURES = {
    "symbols": "least(n_symbols / n_words, 1)",
    "shouts": "least(n_shouts / n_words, 1)",
    "capitals": "n_upper / word_chars",
    "repeats": "n_repeat_words / n_words",
    "lines": "n_dup_lines / n_lines",
    "long_words": "greatest(word_chars / n_words - 6, 0)",
    "short_words": "greatest(4 - word_chars / n_words, 0)",
    "few_words": "1 / (1 + n_words)",
}
CUT = 0.3
#: Texts of the more frequent kind in a group, and the fewest of the other kind that they are compared with.
GROUP, PARTNERS = 500, 20


def grouped(known: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Deal all labelled texts to groups of good and bad ones, which are compared in pairs.

    Every text is in a group. Texts of a rare kind are in several, so that no group lacks them. Few
    texts form one group, where every good one meets every bad one.
    """
    groups = -(-max(n_good, n_bad) // GROUP)
    copies = {kind: min(groups, -(-PARTNERS * groups // n)) if n < PARTNERS * groups else 1
              for kind, n in ((1, n_good), (0, n_bad))}
    turn = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = known.withColumn("turn", turn).withColumn(
        "group", (F.pmod(F.xxhash64("doc_id"), F.lit(groups)) + F.col("turn")) % groups)
    texts = lambda kind: F.flatten(F.sort_array(F.collect_list(F.when(F.col("quality") == kind, F.array(*FEATURES)))))
    return dealt.groupBy("group").agg(texts(1).alias("good"), texts(0).alias("bad")).select("good", "bad")


def total(groups: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all groups of an array computed from the features of their good and bad texts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [of(*(np.array(x.as_py()).reshape(-1, len(FEATURES)) for x in pair))
                 for batch in batches for pair in zip(batch["good"], batch["bad"])]
        if found:
            yield pa.record_batch({"x": pa.array([np.sum(found, 0).tolist()], pa.list_(pa.float64()))})

    return np.sum([r["x"] for r in groups.mapInArrow(add, "x array<double>").collect()], 0)


def fit(groups: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Weights that rank good texts above bad ones.

    Minimises the logistic loss of the feature differences of all pairs by Newton steps.
    """
    k = len(FEATURES)
    weights = np.zeros(k)
    for _ in range(25):
        def slopes(good: np.ndarray, bad: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            good, bad = good / scale, bad / scale
            p = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -500, 500)))
            w = p * (1 - p)
            mixed = good.T @ w @ bad
            curvature = (good.T * w.sum(1)) @ good + (bad.T * w.sum(0)) @ bad - mixed - mixed.T
            return np.concatenate([[p.size], p.sum(1) @ good - p.sum(0) @ bad, curvature.ravel()])

        pairs, *sums = total(groups, slopes)
        gradient = np.array(sums[:k]) / pairs - 1e-3 * weights
        step = np.linalg.solve(np.reshape(sums[k:], (k, k)) / pairs + 1e-3 * np.eye(k), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights / scale


def margin_of(weights: np.ndarray, cut: float = 0.0) -> Column:
    """How far a text's weighted features lie above the cut."""
    return sum((F.lit(float(w)) * F.col(f) for f, w in zip(FEATURES, weights)), F.lit(-cut))


def cut_between(known: DataFrame, weights: np.ndarray, n_good: int, n_bad: int) -> float:
    """The score that as many labelled texts lie below as are bad."""
    at = min(n_bad, n_good + n_bad - 1)
    in_order = known.select(margin_of(weights)).rdd.map(lambda r: r[0]).sortBy(lambda x: x).zipWithIndex()
    return float(np.mean(in_order.filter(lambda x: at - 1 <= x[1] <= at).keys().collect()))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's text for quality as ``labels.quality`` (1 good, 0 bad) marks it.

    Learns from all labelled documents outside the held-out fifth. Returns ``doc_id``, ``held_out``,
    ``score`` (0 to 1, higher is better) and ``predicted``, 1 from a score of 0.3, where the cut
    between the kinds lies. Without texts of both kinds nothing can be ranked, and all texts pass.

    Null and empty texts have a score from zero features and their word count. Null labels are
    not learned from; documents with several labels count once a label. A null id is not held out.
    """
    stats = stored(text_stats(docs).selectExpr("doc_id", *(
        f"CASE WHEN n_words = 0 THEN 0D ELSE CAST({x} AS double) END AS {name}"
        if name != "few_words" else f"CAST({x} AS double) AS {name}" for name, x in FEATURES.items())),
        "features")
    marked = labels.where("quality IN (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), "quality").where(~held_out(F.col("doc_id")))
    known = stored(stats.join(marked, "doc_id"), "labelled")
    n = known.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"),
                  *(F.stddev_pop(f).alias(f) for f in FEATURES)).first()
    weights, cut = np.zeros(len(FEATURES)), -1.0
    if n["good"] and n["bad"]:
        groups = stored(grouped(known, n["good"], n["bad"]), "groups")
        weights = fit(groups, np.array([n[f] for f in FEATURES]) + 1e-3)
        cut = cut_between(known, weights, n["good"], n["bad"])
    margin = margin_of(weights, cut)
    score = CUT / (CUT + (1 - CUT) * F.exp(-margin))
    return stats.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        score.alias("score"), (margin >= 0).cast("int").alias("predicted"))
