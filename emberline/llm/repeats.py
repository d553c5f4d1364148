"""Removal of long strings that an earlier document already holds, by suffix arrays.

A *window* is a string of ``length`` bytes. Windows are compared across documents without
moving every suffix of the corpus:

1. Each window is represented by the smallest hash among the strings of about half its length
   that it holds, so neighbouring windows mostly share one. Blocks of documents send short tags of these hashes to bins, and learn
   which tags occur more than once. All other windows are unique and never travel.
2. For the rest, blocks send each distinct stretch of windows with a common hash once, with
   the smallest document id that holds it. Equal windows meet in one bin. Tags with very many
   occurrences are dealt window by window, so that a passage with countless different
   neighbours spreads over all bins.
3. A bin sorts its windows into suffix order, but for those whose hash no other has. For every position the nearest entries with a
   smaller document id, before and after it in that order, bound its longest previous factor;
   it is a repeat if one of them agrees over the whole length.
4. The marks return to the blocks, which remove the covered bytes.

Blocks and bins are sized in bytes, so their number follows the input.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import MAX_ID, documents_of

GRAM = 16
STEP = 1 << 17
TAGS = "block long, bin long, tags binary, counts binary"
FLAGS = "block long, bin long, kind int, flags binary"
STRETCHES = "block long, bin long, ids binary, lengths binary, data binary"
RESULT = ("doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary")


def _mixed(words: np.ndarray, at: np.ndarray | slice, more: list[np.ndarray | slice]) -> np.ndarray:
    """Hashes of strings whose 8-byte words lie ``at`` some places and ``more``."""
    found = words[at] * np.uint64(0x9E3779B97F4A7C15)
    for place in more:
        found ^= found >> np.uint64(32)
        found += words[place]
        found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def _words(data: np.ndarray) -> np.ndarray:
    """The 8-byte word that begins at each byte."""
    return np.ndarray((data.size - 7,), "<u8", data.tobytes(), strides=(1,))


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``data`` the smallest hash among its strings of about half the length."""
    gram = max(GRAM, length // 16 * 8)
    n = data.size - gram + 1
    grams = _mixed(_words(data), slice(n), [slice(i, i + n) for i in range(8, gram, 8)])
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        grams = np.minimum(grams[:-width], grams[width:])
        width *= 2
    return np.minimum(grams[: grams.size - (span - width)], grams[span - width:])


def _distinct(strings, n: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct ones of ``n`` strings, where each is found first, and which of them each string is."""
    seen: dict[bytes, int] = {}
    first = np.fromiter(map(seen.setdefault, strings, count()), np.int64, n)
    places = np.flatnonzero(first == np.arange(n))
    return list(seen), places, np.searchsorted(places, first)


def _runs(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the runs that start at ``begins`` and have so many numbers."""
    return np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


class _Block:
    """The texts of one block in id order, and its stretches of windows with a common hash."""

    def __init__(self, docs: pa.Table, length: int, n_bins: int):
        docs = docs.select(["doc_id", "text"]).sort_by("doc_id").combine_chunks()
        self.doc_ids = docs["doc_id"]
        self.ids = docs["doc_id"].fill_null(MAX_ID).to_numpy()
        sizes = pc.binary_length(docs["text"]).to_numpy().astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.raw = b"".join(x.as_buffer() for x in docs["text"])
        self.data = np.frombuffer(self.raw, np.uint8)
        cuts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        edges = np.unique(np.concatenate([self.begins, self.ends - length + 1]))
        for a in range(0, self.data.size - length + 1, STEP):
            found = _window_hashes(self.data[a: a + STEP + length - 1], length)
            new = np.flatnonzero(found[1:] != found[:-1]) + 1
            own = edges[np.searchsorted(edges, a): np.searchsorted(edges, a + found.size)] - a
            new = np.unique(np.concatenate([[0], new, own])).astype(np.int64)
            cuts.append(new + a)
            hashes.append(found[new])
        start = np.concatenate(cuts)
        stop = np.append(start[1:], max(0, self.data.size - length + 1))
        doc = np.searchsorted(self.ends, start, side="right")
        inside = start + length <= self.ends[np.minimum(doc, len(self.ends) - 1)]
        self.start, self.stop, self.doc = start[inside], stop[inside], doc[inside]
        mixed = np.concatenate(hashes)[inside] * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(29)
        key = ((mixed % np.uint64(n_bins)) << np.uint64(32)) | (mixed >> np.uint64(32))
        self.keys, self.key_of, self.counts = np.unique(key, return_inverse=True, return_counts=True)

    def stretches(self, flags: np.ndarray, length: int, n_bins: int):
        """Distinct stretches that may repeat; frequent ones are cut into their windows.

        Returns the strings in the order of their bins, their numbers of windows, first documents and
        bins, and for every occurrence its first window, document and string.
        """
        mark = flags[self.key_of]
        at = np.flatnonzero(mark)
        cut = mark[at] == 2
        counts = np.where(cut, self.stop[at] - self.start[at], 1)
        starts, cut, at = _runs(self.start[at], counts), np.repeat(cut, counts), np.repeat(at, counts)
        stops = np.where(cut, starts + 1, self.stop[at]) + length - 1
        strings, first, which = _distinct((self.raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())), at.size)
        bins = (self.keys[self.key_of[at[first]]] >> np.uint64(32)).astype(np.int64)
        for i in np.flatnonzero(cut[first]).tolist():
            bins[i] = xxhash.xxh64_intdigest(strings[i]) % n_bins
        order = np.argsort(bins, kind="stable")
        place = np.empty(order.size, np.int64)
        place[order] = np.arange(order.size)
        first = first[order]
        return ([strings[i] for i in order.tolist()], (stops - starts)[first] - length + 1, self.doc[at[first]],
                bins[order], starts, self.doc[at], place[which])


def _smaller_before(rank: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each entry the nearest earlier one, not before ``low``, of a smaller rank; else -1."""
    found = np.arange(-1, len(rank) - 1)
    todo = np.arange(len(rank))
    while todo.size:
        at = found[todo]
        outside = at < low[todo]
        found[todo[outside]] = -1
        todo, at = todo[~outside], at[~outside]
        todo = todo[rank[at] >= rank[todo]]
        found[todo] = found[found[todo]]
    return found


def repeated_windows(strings: list[bytes], ids: np.ndarray, length: int) -> np.ndarray:
    """For all windows of each string, whether they also start in a string of a smaller id."""
    counts = np.array([len(s) - length + 1 for s in strings], np.int64)
    data = np.frombuffer(b"".join(strings), np.uint8)
    position = _runs(np.cumsum(counts + length - 1) - (counts + length - 1), counts)
    repeated = np.zeros(position.size, bool)
    hashes = _mixed(_words(data), position, [position + i for i in (*range(8, length - 8, 8), length - 8)])
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = np.append(hashes[1:] == hashes[:-1], False)
    same[1:] |= same[:-1].copy()
    shared = np.sort(order[same])
    del hashes, order, same
    if not shared.size:
        return repeated
    windows = np.lib.stride_tricks.sliding_window_view(data, length)[position[shared]].reshape(-1)
    windows = windows.view(f"S{length}")
    order = np.argsort(windows, kind="stable")
    n, new = len(order), np.ones(len(order), bool)
    for a in range(1, n, STEP):  # without a sorted copy of all windows
        at = order[a - 1: a + STEP]
        new[a: a + STEP] = windows[at[1:]] != windows[at[:-1]]
    del windows, position
    rank = np.repeat(ids, counts)[shared[order]]
    low = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    high = np.append(np.flatnonzero(new)[1:], n)[np.cumsum(new) - 1] - 1
    before = _smaller_before(rank, low)
    after = _smaller_before(rank[::-1], (n - 1 - high)[::-1])[::-1]
    repeated[shared[order]] = (before >= 0) | (after >= 0)
    return repeated


def remove_repeats(docs: DataFrame, length: int = 50, block_bytes: int = 8 << 20,
                   frequent: int = 20_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller ``doc_id``; the first document that holds a string keeps it.

    Strings are judged on the input and never cross documents. Returns ``doc_id``, ``n_bytes``,
    ``removed`` (maximal removed byte runs, end exclusive) and ``kept`` (the other bytes).

    Null texts count as empty; texts shorter than ``length`` are kept whole. A null id counts as
    the largest. Rows that share an id don't remove from each other. ``block_bytes`` sets the
    text that one task holds at a time; a longer document forms a block of its own size. Take
    more on clusters with larger executors, as blocks and bins exchange one row a pair. Hashes
    with more than ``frequent`` occurrences are dealt window by window; results don't depend on it.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be {GRAM + 8} bytes or more")
    docs = documents_of(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-total // block_bytes))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n)))

    def tags(table: pa.Table) -> pa.Table:
        block = _Block(table, length, n)
        bins = (block.keys >> np.uint64(32)).astype(np.int64)
        own, at = np.unique(bins, return_index=True)
        cut = lambda x: [y.tobytes() for y in np.split(x, at[1:])] if own.size else []
        return pa.table({"block": np.full(own.size, table["block"][0].as_py()), "bin": own,
                         "tags": pa.array(cut(block.keys.astype(np.uint32)), pa.binary()),
                         "counts": pa.array(cut(np.ceil(8 * np.log2(block.counts)).astype(np.uint8)),
                                            pa.binary())})

    def shared_tags(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["tags"]]
        _, at = np.unique(np.concatenate(each), return_inverse=True)
        found = np.bincount(at, 2.0 ** (np.concatenate(
            [np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]]) / 8))
        flags = ((found > 1).astype(np.uint8) + (found > frequent))[at].astype(np.uint8)
        flags = np.split(flags, np.cumsum([x.size for x in each])[:-1])
        return pa.table({"block": table["block"], "bin": table["bin"],
                         "kind": pa.array([0] * len(each), pa.int32()),
                         "flags": pa.array([x.tobytes() for x in flags], pa.binary())})

    def replies(table: pa.Table, kind: int) -> bytes:
        own = table.filter(pc.equal(table["kind"], kind)).sort_by("bin")
        return b"".join(x.as_py() for x in own["flags"])

    def stretches(table: pa.Table, flags: pa.Table) -> pa.Table:
        block = _Block(table, length, n)
        strings, counts, first, bins, *_ = block.stretches(np.frombuffer(replies(flags, 0), np.uint8), length, n)
        own, at = np.unique(bins, return_index=True)
        ids, lengths = block.ids[first], (counts + length - 1).astype(np.int32)
        parts = list(zip(at.tolist(), [*at[1:].tolist(), len(strings)]))
        return pa.table({"block": np.full(own.size, table["block"][0].as_py()), "bin": own,
                         "ids": pa.array([ids[a:b].tobytes() for a, b in parts], pa.binary()),
                         "lengths": pa.array([lengths[a:b].tobytes() for a, b in parts], pa.binary()),
                         "data": pa.array([b"".join(strings[a:b]) for a, b in parts], pa.binary())})

    def marks(table: pa.Table) -> pa.Table:
        ids, lengths = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in table[c]])
                        for c, t in (("ids", np.int64), ("lengths", np.int32)))

        def sent():
            for own, data in zip(table["lengths"], table["data"]):
                data, ends = data.as_py(), np.cumsum(np.frombuffer(own.as_buffer(), np.int32)).tolist()
                yield from (data[a:b] for a, b in zip([0, *ends], ends))

        strings, first, which = _distinct(sent(), ids.size)
        smallest = ids[first]
        np.minimum.at(smallest, which, ids)
        found = repeated_windows(strings, smallest, length)
        del strings
        counts = lengths.astype(np.int64) - length + 1
        begins = np.cumsum(counts[first]) - counts[first]
        out, a = [], 0
        for own in table["ids"]:
            b = a + len(own.as_buffer()) // 8
            bits = found[_runs(begins[which[a:b]], counts[a:b])] | np.repeat(smallest[which[a:b]] < ids[a:b], counts[a:b])
            out.append(np.packbits(bits).tobytes())
            a = b
        return pa.table({"block": table["block"], "bin": table["bin"],
                         "kind": pa.array([1] * len(out), pa.int32()),
                         "flags": pa.array(out, pa.binary())})

    def without_repeats(table: pa.Table, flags: pa.Table) -> pa.Table:
        block = _Block(table, length, n)
        strings, counts, first, bins, starts, doc, which = block.stretches(
            np.frombuffer(replies(flags, 0), np.uint8), length, n)
        del strings
        size = block.data.size
        hit = np.zeros(size + 1, bool)  # windows that start in an earlier document
        if starts.size:
            _, at = np.unique(bins, return_index=True)
            answers = flags.filter(pc.equal(flags["kind"], 1)).sort_by("bin")["flags"]
            bits = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=int(k)).view(bool)
                                   for x, k in zip(answers, np.add.reduceat(counts, at))])
            begins = np.cumsum(counts) - counts
            later = block.ids[doc] > block.ids[first[which]]
            for a in range(0, starts.size, STEP):
                own = which[a: a + STEP]
                hit[_runs(starts[a: a + STEP], counts[own])] = (
                    bits[_runs(begins[own], counts[own])] | np.repeat(later[a: a + STEP], counts[own]))
        change = hit.astype(np.int32)
        change[length:] -= hit[: max(0, size + 1 - length)]
        gone = np.cumsum(change, dtype=np.int32) > 0  # its last entry lies behind all texts
        edge = np.zeros(size + 1, bool)
        edge[block.begins] = True
        opens = np.flatnonzero(gone[:-1] & (edge[:-1] | ~np.append(False, gone[:-2])[:size]))
        closes = np.flatnonzero(gone[:-1] & (edge[1:] | ~gone[1:])) + 1
        before = block.begins[np.searchsorted(block.ends, opens, side="right")]
        runs = pa.StructArray.from_arrays([pa.array(x - before, pa.int32()) for x in (opens, closes)], ["start", "stop"])
        removed = pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(opens, block.begins), opens.size), pa.int32()), runs)
        left = np.append(0, np.cumsum(~gone[:-1]))[np.append(block.begins, size)]
        kept = pa.Array.from_buffers(pa.binary(), len(removed), [
            None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(block.data[~gone[:-1]])])
        return pa.table({"doc_id": block.doc_ids, "n_bytes": block.ends - block.begins, "removed": removed, "kept": kept})

    blocks = docs.groupBy("block")
    shared = blocks.applyInArrow(tags, TAGS).groupBy("bin").applyInArrow(shared_tags, FLAGS)
    sent = blocks.cogroup(shared.groupBy("block")).applyInArrow(stretches, STRETCHES)
    repeated = sent.groupBy("bin").applyInArrow(marks, FLAGS)
    return blocks.cogroup(shared.unionByName(repeated).groupBy("block")).applyInArrow(
        without_repeats, RESULT)
