"""Token ids of a corpus in files: frequent ids take one byte, their lengths lie apart.

A dataset has two tables. ``vocabulary`` gives each id its rank by frequency in the corpus.
``blocks`` holds runs of documents in ascending id order; a block has the documents' ids and
token counts, how many ids its file holds before it (``start``), the ranks as one to four bytes
each, lowest first (``data``), and for every four ranks a control byte with two bits a length
(``control``). So readers find all positions by a table lookup on the control bytes and a
running sum.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import documents_of, slices, stored

END = 0
#: A worker process keeps the ids of so many words, about 250 MB.
CACHED_WORDS = 1_000_000
#: Texts are encoded in runs of so many bytes, so that a run finds most of its words several times.
ENCODED_BYTES = 32 << 20
#: Bytes taken by each of the four ranks that a control byte describes.
LENGTHS = np.array([[(c >> (2 * i) & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)
#: New words are encoded so many at a time. A word is led by a blank or line end, which byte-level
#: vocabularies write as Ġ and Ċ.
JOINED_WORDS, WORD = 300, re.compile(r"[ \n]\S+")
#: Byte-level tokenizers part letters from the symbols after them, but for some endings after an apostrophe.
LETTERS_AND_SYMBOLS = re.compile(r"(\n?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]+)")
#: Two white spaces of any kind, in the syntax of Arrow's expressions.
TWO_SPACES = r"[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]{2}"
PLAIN_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


class Encoder:
    """Encodes texts as the tokenizers library does, each distinct word once.

    Byte-level tokenizers never join white space to the word before it. So where no two white
    spaces meet, a text's ids are those of its words, each with the blank or line end before it.
    Other texts and tokenizers are encoded whole.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(model)
        spec = json.loads(model)
        plain = not spec.get("normalizer") and (spec.get("pre_tokenizer") or {}).items() >= PLAIN_SPLIT.items()
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.whole = "|".join([TWO_SPACES, *special]) if plain else ""
        self.words: dict[str, bytes] = {}
        self.type = id_type(self.tokenizer)
        size = self.tokenizer.get_vocab_size()
        self.begins_word = np.array([bool({"Ġ", "Ċ"}.intersection(self.tokenizer.id_to_token(i) or "")) for i in range(size)])

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.type).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of words that each begin with their only white space, encoded as one text."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, self.type)
        at = [*(ids.itemsize * np.flatnonzero(self.begins_word[ids])).tolist(), ids.nbytes]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(at, at[1:])] if len(at) == len(words) + 1 else self.encode(words)

    def learn(self, words: list[str]) -> None:
        """Keep the ids of new words. Letters and the symbols after them are encoded apart."""
        parts = {w: m.groups() for w in words if (m := LETTERS_AND_SYMBOLS.fullmatch(w))}
        letters = {x for x, _ in parts.values()}.difference(words)
        whole = [w for w in words if w not in parts] + [w for w in letters if w not in self.words]
        led = [w if w[:1] == "\n" else " " + w for w in whole]
        simple = [WORD.fullmatch(w) is not None for w in led]
        joined, keys = list(compress(led, simple)), list(compress(whole, simple))
        for i in range(0, len(keys), JOINED_WORDS):
            self.words.update(zip(keys[i: i + JOINED_WORDS], self.encode_words(joined[i: i + JOINED_WORDS])))
        rest = [i for i, x in enumerate(simple) if not x]
        self.words.update(zip([whole[i] for i in rest], self.encode([led[i] for i in rest])))
        symbols = list({x for _, x in parts.values()})
        found = dict(zip(symbols, self.encode(symbols)))
        self.words.update((w, self.words[x] + found[y]) for w, (x, y) in parts.items())

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as little-endian unsigned integers of ``type``."""
        odd = pc.match_substring_regex(texts, self.whole)
        whole = chain.from_iterable(self.encode([t]) for t in texts.filter(odd).to_pylist())  # one by one, as they need much memory
        plain = texts.filter(pc.invert(odd))
        split = pc.split_pattern(pc.replace_substring(plain, "\n", " \n"), " ")
        starts = split.offsets.to_numpy()
        every = split.flatten()
        first = self.encode(every.take(pa.array(starts[:-1])).to_pylist())  # these have no blank before them
        coded = every.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, words))
        new = [i for i, x in enumerate(known) if x is None]
        self.learn([words[i] for i in new])
        for i in new:
            known[i] = self.words[words[i]]
        if len(self.words) > CACHED_WORDS:
            self.words = dict(zip(words, known))
        at = coded.indices.to_numpy().copy()
        at[starts[:-1]] = len(words) + np.arange(len(first))
        found = pa.array(known + first, pa.binary()).take(pa.array(at))
        ends = np.frombuffer(found.buffers()[1], np.int32)[starts].tolist()
        raw = memoryview(found.buffers()[2] or b"")
        own = (bytes(raw[a:b]) for a, b in zip(ends, ends[1:]))
        return [next(whole if x else own) for x in odd.to_pylist()]


def id_type(tokenizer) -> np.dtype:
    """The smallest type that holds all ids of a vocabulary."""
    return np.dtype("<u2" if max(tokenizer.get_vocab().values(), default=0) < 2**16 else "<u4")


@lru_cache(maxsize=1)
def encoder_of(model: str) -> Encoder:
    """The encoder of a worker process, which later tasks find with its words."""
    return Encoder(model)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a run of ranks."""
    more = sum((ranks > x).view(np.uint8) for x in (0xFF, 0xFFFF, 0xFFFFFF))  # bytes after the first
    codes = np.zeros(-(-ranks.size // 4) * 4, np.uint8)
    codes[: ranks.size] = more
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    at = np.cumsum(more, dtype=np.int64) - more + np.arange(ranks.size)
    data = np.empty(ranks.size + int(more.sum(dtype=np.int64)), np.uint8)
    data[at] = ranks.astype(np.uint8)
    for i in (1, 2, 3):
        long = np.flatnonzero(more >= i)
        data[at[long] + i] = (ranks[long] >> (8 * i)).astype(np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks of a block."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(size, dtype=np.int64) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[at].astype(np.uint32)
    for i in (1, 2, 3):
        long = np.flatnonzero(size > i)
        ranks[long] |= raw[at[long] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode the whole text of every document and write the ids below ``path``.

    Each document ends with the id ``END``. Null and empty texts have that id alone. Documents
    lie in ascending ``doc_id`` order, null ids first, rows with the same id by their ids' bytes.

    Texts are encoded once. Their ids are kept in files while they are counted for the ranks.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    model, kind = spark.sparkContext.broadcast(text), id_type(Tokenizer.from_str(text))  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of(model.value), np.array([END], kind).tobytes()
        for batch in slices(batches, max_bytes=ENCODED_BYTES):
            found = [x + end for x in encoder.ids(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array([len(x) // kind.itemsize for x in found], pa.int64()),
                                   "data": pa.array(found, pa.binary())})

    encoded = stored(documents_of(docs).mapInArrow(encode, "doc_id long, n long, data binary"), "ids")

    def ids_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch["data"].to_pylist()), kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in slices(batches, "data"):
            own = np.bincount(ids_of(batch), minlength=total.size)
            own[: total.size] += total
            total = own
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": seen.astype(np.int32), "n": total[seen]})

    order = Window.orderBy(F.desc("n"), "id")  # one row an id of the vocabulary
    (encoded.select("data").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
     .withColumn("rank", F.row_number().over(order) - 1).write.parquet(f"{path}/vocabulary"))
    rows = spark.read.parquet(f"{path}/vocabulary").collect()
    rank_of = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.uint32)
    for r in rows:
        rank_of[r["id"]] = r["rank"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slices(batches, "data"):
            ids = ids_of(batch)
            control, data = pack(rank_of[ids])
            yield pa.record_batch({
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()), "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "counts": pa.array([batch["n"].to_pylist()], pa.list_(pa.int64())),
                "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary())})
            start += ids.size

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "data")
     .mapInArrow(write, "shard int, start long, doc_ids array<long>, counts array<long>, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids of every document back: ``doc_id``, ``start`` (how many ids all documents
    before it have), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("rank").select("id").collect()
    id_of = np.array([r["id"] for r in vocabulary], "<u4")
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = F.broadcast(shards.select("shard", before.alias("before")))  # one row a file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, counts, control, data, start = (batch[c][row].as_py() for c in ("doc_ids", "counts", "control", "data", "start"))
                ends = np.cumsum(counts)
                found = id_of[unpack(control, data, int(ends[-1]))].tobytes()
                yield pa.record_batch({
                    "doc_id": pa.array(ids, pa.int64()), "start": pa.array(ends - counts + start, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids": pa.array([found[4 * (b - n): 4 * b] for b, n in zip(ends.tolist(), counts)], pa.binary())})

    return (blocks.join(shards, "shard")
            .select("doc_ids", "counts", "control", "data", (F.col("start") + F.col("before")).alias("start"))
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
