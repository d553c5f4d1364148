"""Social-post topic records: posts, deletion notices, words and hashtags.

A post is a 'posts' record whose value is a JSON object with an integer ``id``
and a string ``text``; a post published twice keeps its first record in log
order ``(log_ts, partition, offset)``. The first record per id is found with a
``min(struct(order..., payload...))`` aggregate, which merges partially, so a
repeated id never gathers its copies in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import json as J

LOG_ORDER = ["log_ts", "partition", "offset"]
# Characters that separate words: anything but a Unicode letter or decimal digit.
NON_WORD = r"[^\p{L}\p{Nd}]"
# ASCII whitespace: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_SPACE = "[ \\t\\n\\r\\f\\x0B]+"


def parsed_posts(log: DataFrame) -> DataFrame:
    """'posts' records with the parsed value ``_v`` and a rejection reason (null if accepted)."""
    posts = log.filter(F.col("topic") == "posts").withColumn("_v", J.parse("value"))
    v = F.col("_v")
    reason = (F.when(v.isNull(), "invalid_json")
              .when(~J.is_object(v), "not_an_object")
              .when(~J.is_integer(v, "$.id"), "missing_or_bad_id")
              .when(~J.is_text(v, "$.text"), "missing_or_null_text"))
    return posts.withColumn("reject_reason", reason)


def first_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """The row first in ``order`` per ``key`` (ties are impossible when ``order`` is unique)."""
    packed = F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"_first.{c}").alias(c)
                                                     for c in order + payload])


def unique_posts(log: DataFrame) -> DataFrame:
    """One row per post id from its first accepted record: id, text, created_at, timestamp_ms,
    user_id, log_ts, partition, offset, value."""
    v = F.col("_v")
    accepted = parsed_posts(log).filter(F.col("reject_reason").isNull()).select(
        J.get(v, "$.id", "bigint").alias("id"), "log_ts", "partition", "offset", "value",
        J.get(v, "$.text", "string").alias("text"),
        J.get(v, "$.created_at", "string").alias("created_at"),
        J.get(v, "$.timestamp_ms", "string").alias("_ts_text"),
        J.get(v, "$.user.id", "bigint").alias("user_id"))
    first = first_per_key(accepted, "id", LOG_ORDER,
                          ["value", "text", "created_at", "_ts_text", "user_id"])
    return first.withColumn("timestamp_ms", J.integer_text(F.col("_ts_text"))).drop("_ts_text")


def deletion_notices(log: DataFrame) -> DataFrame:
    """One row per deleted id (first notice in log order): id, user_id, log_ts."""
    notices = log.filter(F.col("topic") == "post_deletes").withColumn("_v", J.parse("value"))
    v = F.col("_v")
    rows = notices.filter(v.isNotNull()).select(
        J.get(v, "$.delete.status.id", "bigint").alias("id"),
        J.get(v, "$.delete.status.user_id", "bigint").alias("user_id"), *LOG_ORDER)
    return first_per_key(rows.filter(F.col("id").isNotNull()), "id", LOG_ORDER, ["user_id"])


def mentions_any(text: str | F.Column, terms: list[str]) -> F.Column:
    """True when a whole word of the lower-cased text equals one of ``terms``.

    Words are maximal runs of Unicode letters and digits, so the test is one
    regular expression with word-boundary look-arounds, no word arrays.
    """
    c = F.col(text) if isinstance(text, str) else text
    alternatives = "|".join(rf"\Q{t}\E" for t in sorted({t.lower() for t in terms}))
    pattern = rf"(?<![\p{{L}}\p{{Nd}}])(?:{alternatives})(?![\p{{L}}\p{{Nd}}])"
    return F.lower(c).rlike(pattern)


def words(text: str | F.Column) -> F.Column:
    """Pieces of text split at ASCII whitespace, empty pieces dropped (case kept)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, ASCII_SPACE, -1), lambda w: w != "")


def hashtags(text: str | F.Column) -> F.Column:
    """Lower-cased hashtags of a text, trailing non-letter/digit characters removed."""
    tags = F.filter(words(text), lambda w: w.startswith("#"))
    cleaned = F.transform(tags, lambda w: F.concat(
        F.lit("#"), F.regexp_replace(F.lower(F.substring(w, 2, 1 << 30)), NON_WORD + "+$", "")))
    return F.filter(cleaned, lambda w: w != "#")
