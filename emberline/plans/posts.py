"""Jobs over the social-post topic: loading, keyword tracking, trends and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions import json as J
from emberline.functions.timecols import bucket_start, epoch_us, seconds_between, utc_day
from emberline.operators import posts as P
from emberline.operators.tables import UpsertTable
from emberline.sources import read_table

TRACKED_TERMS = ["thermal", "outage"]


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_log")


def post_stream_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the table ``posts``: one row per id from its first well-formed record.

    Records that fail parsing go to the table ``quarantine`` with the reason.
    """
    out_dir = out_dir or storage.new_run_dir(spark, "post_stream_load")
    log = _log(spark, base_dir)
    storage.write_back(rejected_posts(log), f"{out_dir}/quarantine")
    return storage.write_back(P.unique_posts(log).select("id", "text", "created_at", "timestamp_ms"),
                              f"{out_dir}/posts")


def rejected_posts(log: DataFrame) -> DataFrame:
    """Quarantine rows: 'posts' records that fail parsing, with the reason."""
    return (P.parsed_posts(log).filter(F.col("reject_reason").isNotNull())
            .select("topic", "partition", "offset", "msg_key", "value", "log_ts", "reject_reason"))


def keyword_posts(log: DataFrame, terms: list[str] = TRACKED_TERMS) -> DataFrame:
    """Posts mentioning a tracked term as a whole word, as records keyed by post id."""
    posts = P.unique_posts(log).filter(P.mentions_any("text", terms))
    return posts.select("id", F.col("id").cast("string").alias("msg_key"), "value")


def keyword_post_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the posts mentioning 'thermal' or 'outage' to the log ``keyword_posts``, keyed by id."""
    out_dir = out_dir or storage.new_run_dir(spark, "keyword_post_stream")
    return storage.write_back(keyword_posts(_log(spark, base_dir)), f"{out_dir}/keyword_posts")


def hashtag_trends(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Hourly top hashtags of posts, ranked by count then tag."""
    posts = P.unique_posts(_log(spark, base_dir))
    tags = posts.select(bucket_start("log_ts", "1h").alias("bucket"),
                        F.explode(P.hashtags("text")).alias("hashtag"))
    counts = tags.groupBy("bucket", "hashtag").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("n").desc(), "hashtag"))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= top)
            .select("bucket", "rank", "hashtag", "n"))


def sliding_word_count(spark: SparkSession, base_dir: str, size_s: int = 5,
                       slide_s: int = 1) -> DataFrame:
    """Word counts of post texts in 5-second windows starting every second.

    Words are counted per (word, second) first; each second's count then feeds
    the ``size/slide`` windows containing it, so the fan-out applies to counts,
    not to individual words.
    """
    posts = P.unique_posts(_log(spark, base_dir))
    per_second = (posts.select(F.floor(epoch_us("log_ts") / (slide_s * 1_000_000)).cast("long")
                               .alias("_s"), F.explode(P.words("text")).alias("word"))
                  .groupBy("word", "_s").agg(F.count("*").alias("_c")))
    fan = F.sequence(F.lit(1), F.lit(size_s // slide_s))
    ends = per_second.select("word", "_c", F.explode(fan).alias("_k"), "_s")
    return (ends.withColumn("window_end", F.timestamp_micros(
        (F.col("_s") + F.col("_k")) * F.lit(slide_s * 1_000_000)))
            .groupBy("word", "window_end").agg(F.sum("_c").alias("count")))


def post_delete_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each deleted post, seconds between its publication and its deletion notice."""
    log = _log(spark, base_dir)
    posts = P.unique_posts(log).select("id", F.col("log_ts").alias("posted_ts"))
    notices = P.deletion_notices(log).select("id", F.col("log_ts").alias("deleted_ts"))
    return (posts.join(notices, "id")
            .withColumn("lag_seconds", seconds_between("deleted_ts", "posted_ts")))


def post_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day, posts published and deletion notices."""
    log = _log(spark, base_dir)
    posts = (P.unique_posts(log).filter(F.col("user_id").isNotNull())
             .groupBy("user_id", utc_day("log_ts").alias("day")).agg(F.count("*").alias("n_posts")))
    deleted = (P.deletion_notices(log).filter(F.col("user_id").isNotNull())
               .groupBy("user_id", utc_day("log_ts").alias("day"))
               .agg(F.count("*").alias("n_deleted")))
    return (posts.join(deleted, ["user_id", "day"], "full")
            .select("user_id", "day", F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
                    F.coalesce("n_deleted", F.lit(0)).alias("n_deleted")))


def document_operations(log: DataFrame) -> DataFrame:
    """Puts ('posts' with an integer id) and deletes (notices) as (id, op, doc, order...)."""
    v = J.parse("value")
    tagged = log.withColumn("_v", v).filter(F.col("_v").isNotNull())
    puts = (tagged.filter((F.col("topic") == "posts") & J.is_integer(F.col("_v"), "$.id"))
            .select(J.get(F.col("_v"), "$.id", "bigint").alias("id"), F.lit("put").alias("op"),
                    F.col("value").alias("doc"), *P.LOG_ORDER, "topic"))
    deletes = (tagged.filter(F.col("topic") == "post_deletes")
               .select(J.get(F.col("_v"), "$.delete.status.id", "bigint").alias("id"),
                       F.lit("delete").alias("op"), F.lit(None).cast("string").alias("doc"),
                       *P.LOG_ORDER, "topic")
               .filter(F.col("id").isNotNull()))
    return puts.unionByName(deletes)


def document_store(spark: SparkSession, path: str) -> UpsertTable:
    """A store of documents by id, in which the last operation in log order decides."""
    return UpsertTable(spark, path, ["id"], [*P.LOG_ORDER, "topic", "op"])


def current_documents(operations: DataFrame) -> DataFrame:
    """The documents of a store: ids whose last operation is a put."""
    return operations.filter(F.col("op") == "put").select("id", "doc")


def post_document_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply puts and deletes of posts to the store ``documents`` and return what it holds."""
    out_dir = out_dir or storage.new_run_dir(spark, "post_document_index")
    store = document_store(spark, f"{out_dir}/documents")
    store.upsert(document_operations(_log(spark, base_dir)), "log")
    return current_documents(store.read())
