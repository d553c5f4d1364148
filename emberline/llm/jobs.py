"""The corpus operators applied to whole tables of a folder, with a report per document.

Each job takes a session and the folder with ``documents.parquet`` and the tables it names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, run_path, stored
from .filter_audit import audit_filters
from .language_model import score_texts
from .leaks import benchmark_leaks
from .pages import extract_text
from .pieces import sample_pieces
from .ranking import score_quality
from .repeats import remove_repeats
from .rules import judge_quality
from .secrets import scan_secrets
from .simhash import near_duplicates
from .token_files import read_tokens, write_tokens
from .toxicity import score_toxicity
from .vector_codes import compress_vectors

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary(name: str) -> str:
    """The path of a public tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def long_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, in strings of 50 bytes, and a
    checksum of what is left."""
    found = remove_repeats(read(spark, base_dir, "documents"), length=50)
    return found.select(
        "doc_id", "n_bytes",
        F.expr("aggregate(removed, 0L, (n, x) -> n + x.stop - x.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that they rest on."""
    return judge_quality(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned quality score of every document."""
    return score_quality(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def leaked_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, and which."""
    return benchmark_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def found_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in every document: counts, positions and a checksum of those of known shape."""
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda secrets: F.concat_ws(",", F.transform(
        secrets, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))))
    return scan_secrets(read(spark, base_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def tokenized_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token ids, read the files back, and list where each document lies."""
    path = run_path(spark, "tokens")
    write_tokens(read(spark, base_dir, "documents"), vocabulary(BYTE_BPE), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A learned toxicity score of every document, with the toxic passages."""
    return score_toxicity(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Sample two segmentations of each document; ``texts`` has what each of them decodes to."""
    return sample_pieces(docs, vocabulary(PIECE_BPE), k=2, decode=True)


def sampled_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document, and the texts decoded from them."""
    return encode_and_decode(read(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest id of its near duplicates."""
    return near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return audit_filters(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"), part="lang")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of all with its label, and a checksum of the codebooks."""
    codes, books = compress_vectors(read(spark, base_dir, "embeddings"), parts=8, entries=16, rounds=6)
    numbers = [] if books is None else [str(x) for part in books.parts(books.entries) for x in part.ravel().tolist()]
    by_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(numbers).encode()).hexdigest()).alias("codebooks_sha256"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a language model of four fifths of the corpus."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(read(spark, base_dir, "documents"), learn=fifth != 1).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
