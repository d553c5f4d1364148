"""Quality filtering by weak supervision: rules vote, their accuracies are estimated, not set."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .textstats import text_stats

#: Each rule votes if its condition holds and abstains if not, as on texts without words. All
#: vote for low quality but the last, which votes for good quality.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "shouts": "n_shouts > 0.1 * n_words",
    "capitals": "n_upper > 0.3 * word_chars",
    "repeats": "n_repeat_words > 0.3 * n_words",
    "lines": "n_dup_lines > 0.5 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "prose": """n_symbols + n_shouts < 0.02 * n_words AND n_upper < 0.1 * word_chars
                AND n_repeat_words < 0.3 * n_words AND word_chars BETWEEN 3.5 * n_words AND 8 * n_words""",
}
#: Where the estimation starts: the share of low quality, and how often a rule votes on texts of
#: low and of good quality. The start also counts as this many texts seen before.
START = {"share": 0.1} | {name: (0.3, 0.01) for name in RULES} | {"prose": (0.05, 0.8)}
SEEN = 20
ROUNDS = 30


def votes(stats: DataFrame) -> DataFrame:
    """Adds a boolean column for each rule: it votes, or it abstains."""
    return stats.selectExpr("*", *(f"n_words > 0 AND ({x}) AS {name}" for name, x in RULES.items()))


def low_quality(model: dict) -> Column:
    """The posterior probability of low quality, given who votes and who abstains."""
    odds = F.lit(log(model["share"] / (1 - model["share"])))
    for name in RULES:
        low, good = model[name]
        odds += F.when(F.col(name), log(low / good)).otherwise(log((1 - low) / (1 - good)))
    return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame) -> dict:
    """Expectation-maximisation over the votes: how common low quality is, and how often each
    rule votes on texts of either kind, from which follows how far its vote is to be trusted.

    Texts with the same votes count as one row with a weight, so that each round reads at most
    2^rules rows.
    """
    patterns = stored(voted.groupBy(*RULES).agg(F.count("*").alias("n")), "votes")
    model = START
    for _ in range(ROUNDS):
        split = patterns.withColumn("low", F.col("n") * low_quality(model)).withColumn(
            "good", F.col("n") - F.col("low"))
        got = split.agg(*(F.coalesce(F.sum(kind), F.lit(0.0)).alias(kind) for kind in ("low", "good")), *(
            F.coalesce(F.sum(F.when(F.col(name), F.col(kind))), F.lit(0.0)).alias(f"{name} {kind}")
            for name in RULES for kind in ("low", "good"))).first()
        new = {"share": (got["low"] + SEEN * START["share"]) / (got["low"] + got["good"] + SEEN)}
        for name in RULES:
            new[name] = tuple((got[f"{name} {kind}"] + SEEN * START[name][i]) / (got[kind] + SEEN)
                              for i, kind in enumerate(("low", "good")))
        done = abs(new["share"] - model["share"]) < 1e-3 * model["share"]
        model = new
        if done:
            break
    return model


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge every document by two fixed limits and by the posterior of the voting rules.

    Returns ``doc_id``, the counts of ``text_stats``, the votes, ``base_failed`` (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated windows), ``p_good`` and
    ``kept``: the limits hold and good quality is likelier than not.

    Null and empty texts have no words and fail the first limit. Repeated rows are judged alike.
    """
    voted = stored(votes(text_stats(docs)), "quality")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = voted.withColumn("base_failed", failed).withColumn("p_good", 1 - low_quality(estimate(voted)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
