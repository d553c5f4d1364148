"""Near-duplicate documents by SimHash fingerprints and a byte-position inverted index.

Fingerprints of 64 bits that differ in ``d`` bits differ in at most ``d`` of their 8 bytes, so
they share at least ``8 - d`` bytes in place. One list a byte and position would hold every
256th document. The index instead keeps a list for each choice of ``8 - d`` positions and their
bytes: two fingerprints meet in one exactly if their tally of shared positional bytes reaches
that minimum. A list has at most 2^(8 d) distinct fingerprints, however many copies there are.
In each list the bits that are left verify the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents_of, slices, stored
from .components import components

SEED = 42
CHUNK = 1 << 15
ROWS_PER_BIN = 2_000_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles: each bit as set in over half of their hashes.

    A-Z are lower-cased; words end at ASCII white space. A shorter text is one shingle, a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), "<u8", n)
    ones = sum(np.unpackbits(hashes[i: i + CHUNK].view(np.uint8), bitorder="little")
               .reshape(-1, 64).sum(0, dtype=np.int64) for i in range(0, n, CHUNK))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (long) of every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(x.as_buffer().to_pybytes(), shingle_words) for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found, pa.int64())})

    return documents_of(docs).mapInArrow(each, "doc_id long, fingerprint long")


def _flips(masks: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """For each mask all changes of 1 to ``max_bits`` of the bits outside it."""
    out = []
    for mask in masks.tolist():
        bits = [1 << i for i in range(64) if not mask >> i & 1]
        out.append(np.array([sum(c) for k in range(1, max_bits + 1) for c in combinations(bits, k)], "<u8"))
    return out


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits.

    Each fingerprint gets one link a list, to the smallest one that it reaches there, instead of
    a link to every partner.
    """
    byte = [0xFF << (8 * i) for i in range(8)]
    masks = np.array([sum(c) for c in combinations(byte, 8 - max_bits)], "<u8")
    n_bins = max(1, -(-prints.count() * len(masks) // ROWS_PER_BIN))
    lists = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.pmod(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(
            F.lit(int(m)))), F.lit(n_bins)).alias("bin"))
        for i, m in enumerate(masks.view("<i8"))]))
    flips = _flips(masks, max_bits)

    def verify(table: pa.Table) -> pa.Table:
        which = table["mask"].to_numpy()
        prints = table["fingerprint"].to_numpy().view("<u8")
        left, right = [], []
        for i in np.unique(which):
            own = prints[which == i]
            key = own & masks[i]
            order = np.argsort(key, kind="stable")
            own, key = own[order], key[order]
            same = key[1:] == key[:-1]
            own = np.sort(own[np.append(same, False) | np.append(False, same)])
            if not own.size:
                continue
            label, links = np.arange(own.size), []
            for flip in flips[i]:
                at = np.minimum(np.searchsorted(own, own ^ flip), own.size - 1)
                hit = np.flatnonzero(own[at] == own ^ flip)
                links.append((hit, at[hit]))
            a, b = np.concatenate([x[0] for x in links]), np.concatenate([x[1] for x in links])
            while a.size:
                new = label.copy()
                np.minimum.at(new, a, label[b])
                new = new[new]
                if (new == label).all():
                    break
                label = new
            moved = np.flatnonzero(label < np.arange(own.size))
            left.append(own[moved])
            right.append(own[label[moved]])
        cat = lambda x: np.concatenate([np.zeros(0, "<u8"), *x]).view("<i8")
        return pa.table({"a": cat(left), "b": cat(right)})

    return (prints.select("fingerprint", lists.alias("list")).select("fingerprint", "list.*")
            .groupBy("bin").applyInArrow(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id of the
    group. Null and empty texts have fingerprint zero and are linked like any other. Rows with
    a null id are grouped as well, and name a group only if it has no other id (then null).
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = components(near_links(distinct, max_bits))
    joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = joined.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
