"""Sampled SentencePiece segmentations without replacement, by Gumbel top-k search.

All ways to cut a text into pieces form a lattice. A piece's weight falls with its rank in the
model (Zipf's law), and a segmentation's probability is the product of its weights, normalised.
Adding Gumbel noise to the log-probabilities of all segmentations and taking the k highest draws
k different ones without replacement. The search never lists them: a part of the lattice has its
highest noisy value drawn from its total probability, best parts are opened first, and each one
opened yields its best segmentation and splits up the rest.

Pieces don't span word starts, so a text's lattice is a chain of word lattices.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from math import exp, expm1, inf, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .common import MAX_ID, documents_of, slices

SPACE = "▁"
SAMPLE = "struct<ids:array<int>,log_prob:double,noisy:double,inclusion:double>"


class Pieces:
    """A model's pieces with their weights, and all their beginnings in a hash table."""

    BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, model: bytes, evenness: float):
        import sentencepiece

        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = m.get_piece_size()
        ids = [i for i in range(self.size)
               if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i))]
        ids.sort(key=lambda i: (-m.get_score(i), i))
        self.bytes = {int(m.id_to_piece(i)[3:5], 16): i for i in range(self.size) if m.is_byte(i)}
        spelled = [m.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.size)]
        for byte, i in self.bytes.items():
            spelled[i] = bytes([byte])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)  # of all pieces, where each begins, and its length
        self.length = np.array([len(x) for x in spelled], np.int32)
        self.begin = np.cumsum(self.length, dtype=np.int32) - self.length
        self.rare = -log(2 + self.size) / evenness
        begins: dict[int, tuple[int, float]] = {}
        for rank, i in enumerate(ids):
            text, h = m.id_to_piece(i), 0
            if SPACE in text[1:]:
                continue
            for c in text:
                h = (h * int(self.BASE) + ord(c) + 1) % 2**64
                begins.setdefault(h, (-1, 0.0))
            begins[h] = (i, -log(2 + rank) / evenness)
        self.hashes = np.array(list(begins), np.uint64)
        self.piece = np.array([x[0] for x in begins.values()], np.int64)
        self.weight = np.array([x[1] for x in begins.values()])
        self.slots, left = [], np.arange(len(begins))
        while left.size:  # what shares a slot goes to the next table
            table = np.full(1 << 19, -1, np.int32)
            at = self._slot(self.hashes[left], len(self.slots))
            table[at] = left
            self.slots.append(table)
            left = left[table[at] != left]

    def texts(self, samples: list[np.ndarray]) -> list[str]:
        """What the ids of each sample stand for, without the blank that the model puts before a text."""
        ids = np.concatenate([np.zeros(0, np.int32), *samples])
        if self.model.unk_id() in ids:
            return [self.model.decode(own.tolist()) for own in samples]
        length = self.length[ids]
        ends = np.cumsum(length, dtype=np.int64)
        place = np.repeat(self.begin[ids] - (ends - length), length)
        raw = self.spelling[place + np.arange(place.size)].tobytes()
        cuts = np.append(0, ends)[np.cumsum([0] + [len(own) for own in samples])].tolist()
        return [raw[a + (raw[a:a + 1] == b" " and a < b): b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]

    @staticmethod
    def _slot(hashes: np.ndarray, level: int) -> np.ndarray:
        return ((hashes * np.uint64(0xD6E8FEB86659FD93 + 2 * level * 0x51ED2701)) >> np.uint64(45)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands among the beginnings, or -1."""
        found, left = np.full(hashes.size, -1), np.arange(hashes.size)
        for level, table in enumerate(self.slots):
            at = table[self._slot(hashes[left], level)]
            taken = np.flatnonzero(at >= 0)  # what has a free slot is in no later table
            left, at = left[taken], at[taken]
            same = self.hashes[at] == hashes[left]
            found[left[same]] = at[same]
            left = left[~same]
        return found


class Lattice:
    """The lattices of distinct words. Each character is a node, with edges for the pieces that
    begin there and their cumulative probabilities over all ways to go on.

    Nodes are numbered by their distance from the word's end, then by word, longest first. So
    all nodes at one distance, and their edges, lie together, and those after them come before.
    """

    def __init__(self, pieces: Pieces, words: list[str]):
        self.pieces, self.words = pieces, words
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        longest = int(sizes[0]) if sizes.size else 0
        wide = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")  # words of so many characters
        begin = np.append(0, np.cumsum(wide))
        self.start = np.empty(sizes.size, np.int64)  # the first node of each word
        self.start[order] = begin[sizes - 1] + np.arange(sizes.size)
        text = np.frombuffer("".join([words[i] for i in order.tolist()]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        ends, n = np.cumsum(sizes), text.size
        left = np.repeat(np.arange(1, longest + 1), wide)  # characters from here to the word's end
        word = np.arange(n) - begin[left - 1] if n else np.zeros(0, np.int64)
        place = ends[word] - left
        sources, targets, found, weights = [], [], [], []
        active, hashes, length = np.arange(n), np.zeros(n, np.uint64), 0
        while active.size:
            hashes = hashes * Pieces.BASE + text[place[active] + length] + np.uint64(1)
            at = pieces.find(hashes)
            length += 1
            known = at >= 0
            piece, weight = pieces.piece[at], pieces.weight[at]
            whole = known & (piece >= 0)
            if length == 1:  # characters that are no piece are spelled in bytes, see ``spelled``
                odd = text[place[active[~whole]]]
                piece[~whole] = pieces.size + odd.astype(np.int64)
                weight[~whole] = pieces.rare * (1 + sum(odd > x for x in (0x7F, 0x7FF, 0xFFFF)))
                whole[:] = True
            own = active[whole]
            rest = left[own] - length
            sources.append(own)
            targets.append(np.where(rest > 0, begin[rest - 1] + word[own], n))
            found.append(piece[whole].astype(np.int32))
            weights.append(weight[whole])
            more = known & (left[active] > length)
            active, hashes = active[more], hashes[more]
        count = np.zeros(n + 1, np.int64)
        for own in sources:
            count[own + 1] += 1
        self.first = np.cumsum(count)
        free, size = self.first[:-1].copy(), int(self.first[-1])
        self.target, self.piece, weight = np.empty(size, np.int32), np.empty(size, np.int32), np.empty(size)
        for own, target, piece, value in zip(sources, targets, found, weights):
            at = free[own]
            self.target[at], self.piece[at], weight[at] = target, piece, value
            free[own] += 1
        total = np.zeros(n + 1)  # node n ends every word
        for a, b in zip(begin.tolist(), begin[1:].tolist()):
            x, y = self.first[a], self.first[b]
            value, new = weight[x:y] + total[self.target[x:y]], self.first[a:b] - x
            top = np.maximum.reduceat(value, new)
            value = np.exp(value - np.repeat(top, np.diff(self.first[a: b + 1])))
            total[a:b] = top + np.log(np.add.reduceat(value, new))
        self.log_p = weight + total[self.target] - np.repeat(total[:n], np.diff(self.first))
        passed = np.append(0.0, np.cumsum(np.exp(self.log_p)))
        self.passed = passed[1:] - np.repeat(passed[self.first[:-1]], np.diff(self.first))
        self.passed[self.first[1:] - 1] = 1.0
        self.end = n

    def nodes(self, words: list[str]) -> np.ndarray:
        """The first nodes of some of the words."""
        place = {w: i for i, w in enumerate(self.words)}
        return self.start[np.array([place[w] for w in words], np.int64)]

    def draw(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A segmentation of each word: its log-probability, its number of pieces, and all pieces."""
        total, count = np.zeros(nodes.size), np.zeros(nodes.size, np.int64)
        active, at, steps = np.arange(nodes.size), nodes, []
        while active.size:
            edge, u = self.first[at], uniform(keys[active], len(steps))
            beyond = np.flatnonzero(u > self.passed[edge])
            while beyond.size:
                edge[beyond] += 1
                beyond = beyond[u[beyond] > self.passed[edge[beyond]]]
            total[active] += self.log_p[edge]
            count[active] += 1
            steps.append((active, self.piece[edge]))
            at = self.target[edge]
            active, at = active[at < self.end], at[at < self.end]
        out, place = np.empty(int(count.sum()), np.int32), np.cumsum(count) - count
        for i, (who, what) in enumerate(steps):
            out[place[who] + i] = what
        return total, count, out

    def other(self, node: int, excluded: list[tuple], key: np.ndarray) -> tuple[float, list[int]]:
        """A segmentation of one word that is none of ``excluded`` (pieces, log-probability).

        What the excluded ones hold of each edge's probability is taken off before the draw.
        """
        barred = [(ids, exp(p)) for ids, p in excluded]
        total, out = 0.0, []
        while node != self.end:
            edges = range(int(self.first[node]), int(self.first[node + 1]))
            chance = [exp(self.log_p[e]) for e in edges]
            free = [max(p - sum(q for ids, q in barred if ids[len(out)] == self.piece[e]), 0.0) for p, e in zip(chance, edges)]
            u = float(uniform(key, len(out))[0]) * sum(free)
            i = 0
            while i < len(free) - 1 and (u > free[i] or not free[i]):
                u -= free[i]
                i += 1
            barred = [(ids, q / chance[i]) for ids, q in barred if ids[len(out)] == self.piece[edges[i]]]
            total += float(self.log_p[edges[i]])
            out.append(int(self.piece[edges[i]]))
            node = int(self.target[edges[i]])
        return total, out

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The ids with characters that are no piece replaced by those of their bytes."""
        odd = np.flatnonzero(ids >= self.pieces.size)
        if not odd.size:
            return ids
        unknown, out, at = self.pieces.model.unk_id(), [], 0
        for i in odd.tolist():
            own = chr(int(ids[i]) - self.pieces.size).replace(SPACE, " ").encode("utf-8", "replace")
            out += [ids[at:i], np.array([self.pieces.bytes.get(c, unknown) for c in own], np.int32)]
            at = i + 1
        return np.concatenate([*out, ids[at:]])


def mixed(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit hashes of 64-bit keys."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers between 0 and 1, fixed by key and step."""
    x = mixed(keys + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
    return ((x >> np.uint64(11)).astype(float) + 0.5) / 2**53


def below(log_mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """The highest noisy value of parts of the lattice, given that none exceeds ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(log_mass > -inf, log_mass - np.log(np.exp(log_mass - bound) - np.log(u)), -inf)


def search(lattice: Lattice, nodes: np.ndarray, key: int, k: int) -> Generator:
    """Up to ``k`` different segmentations of the words at ``nodes``, highest noisy value first.

    A generator, so that the draws of many texts run together: it yields the nodes and keys of
    the words to draw, and is sent what ``Lattice.draw`` returns for them. One more value than
    ``k`` is sought; it tells how likely each segmentation was to be included.
    """
    word_keys = lambda sample, first, n: mixed(np.arange(first, first + n, dtype=np.uint64) + np.uint64(
        (key + sample * 0x632BE59BD9B4E019) % 2**64))
    if not nodes.size:
        return [{"ids": np.zeros(0, np.int32), "log_prob": 0.0, "noisy": 0.0, "inclusion": 1.0}]
    start = -log(-log(float(uniform(np.array([key], np.uint64), 0)[0])))
    parts = [(start, 0, None, [])]  # noisy value, first free word, sample it follows, what is excluded there
    found: list[tuple[float, np.ndarray, np.ndarray, np.ndarray]] = []
    limit = -inf
    while parts:
        parts.sort(key=lambda x: -x[0])
        value, free, parent, excluded = parts.pop(0)
        if value == -inf or len(found) == k:
            limit = value
            break
        if parent is None:
            log_p, count, pieces = yield nodes, word_keys(0, 0, nodes.size)
        else:
            log_p, count, pieces = yield nodes[free + 1:], word_keys(2 * len(found), free + 1, nodes.size - free - 1)
            own_p, own = lattice.other(int(nodes[free]), excluded, word_keys(2 * len(found) + 1, free, 1))
            _, old_p, old_count, old = found[parent]
            log_p = np.concatenate([old_p[:free], [own_p], log_p])
            pieces = np.concatenate([old[: int(old_count[:free].sum())], np.array(own, np.int32), pieces])
            count = np.concatenate([old_count[:free], [len(own)], count])
        found.append((value, log_p, count, pieces))
        before, ends = np.cumsum(log_p) - log_p, np.cumsum(count)
        path = lambda w: (tuple(pieces[ends[w] - count[w]: ends[w]].tolist()), float(log_p[w]))
        gone = [*excluded, path(free)]
        with np.errstate(divide="ignore"):
            mass = before[free:] + np.log(np.where(log_p[free:] < -1e-12, -np.expm1(log_p[free:]), 0.0))
            mass[0] = before[free] + np.log(max(1.0 - sum(exp(p) for _, p in gone) - 1e-12, 0.0))
        noisy = below(mass, value, uniform(word_keys(2 * len(found), free, mass.size), 99))
        wanted = k + 1 - len(found)
        for i in [int(noisy.argmax())] if wanted == 1 else np.argsort(-noisy, kind="stable")[:wanted].tolist():
            parts.append((float(noisy[i]), free + i, len(found) - 1, [path(free + i)] if i else gone))
    return [{"ids": pieces, "log_prob": (p := float(log_p.sum())), "noisy": value,
             "inclusion": -expm1(-exp(min(p - limit, 50.0)))} for value, log_p, _, pieces in found]


def run(lattice: Lattice, searches: list[Generator]) -> list[list[dict]]:
    """Run searches side by side, with one draw for all that wait."""
    results: list = [None] * len(searches)
    answers = dict.fromkeys(range(len(searches)))
    while answers:
        asked = {}
        for i, answer in answers.items():
            try:
                asked[i] = searches[i].send(answer)
            except StopIteration as stop:
                results[i] = stop.value
        if not asked:
            break
        log_p, count, pieces = lattice.draw(*(np.concatenate([x[j] for x in asked.values()]) for j in (0, 1)))
        ends = np.append(0, np.cumsum(count))
        at = np.cumsum([0] + [len(x[0]) for x in asked.values()]).tolist()
        answers = {i: (log_p[a:b], count[a:b], pieces[ends[a]: ends[b]]) for i, a, b in zip(asked, at, at[1:])}
    for samples in results:
        for sample in samples:
            sample["ids"] = lattice.spelled(sample["ids"])
    return results


def split_words(texts: list[str]) -> tuple[list[str], np.ndarray, list[int]]:
    """The distinct words of normalized texts, which of them each word is, and where each text's words end.

    A word begins with its blank; only a text's first word may have none.
    """
    parts = pc.split_pattern(pa.array(texts, pa.large_string()), SPACE)
    coded = parts.flatten().dictionary_encode()
    words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    ends = parts.offsets.to_numpy()
    firsts = ends[:-1][np.diff(ends) > 0]
    heads = [words[i] for i in which[firsts].tolist()]
    bare = {w: len(words) + i for i, w in enumerate(dict.fromkeys(filter(None, heads)))}
    which[firsts] = [bare.get(w, -1) for w in heads]
    there = which >= 0
    used, which = np.unique(which[there], return_inverse=True)
    every = [SPACE + w for w in words] + list(bare)
    return [every[i] for i in used.tolist()], which, np.append(0, np.cumsum(there))[ends[1:]].tolist()


def sample_pieces(docs: DataFrame, model_file: str, k: int = 2, evenness: float = 0.5, seed: int = 0,
                  decode: bool = False) -> DataFrame:
    """Encode every document's text as ``k`` different sampled segmentations of a SentencePiece model.

    Returns ``doc_id`` and ``samples``, an array by falling ``noisy`` value of: ``ids``,
    ``log_prob``, and ``inclusion``, the probability that the segmentation is among the samples
    given the noisy value of the next one. Higher ``evenness`` favours rare segmentations. With
    ``decode`` there is also ``texts``, what each sample's ids decode to.

    Samples depend on ``seed`` and ``doc_id`` alone, so a task that runs again repeats them.
    Texts with fewer segmentations have fewer samples; null and empty texts have one without
    ids. Rows that share an id and a text get the same samples; null ids share one key.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # its size is that of the vocabulary

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = Pieces(model.value, evenness)
        for batch in slices(batches, max_bytes=1 << 20):
            words, which, ends = split_words(pieces_of.model.normalize(batch["text"].to_pylist()))
            lattice = Lattice(pieces_of, words)
            nodes = lattice.start[which]
            ids = batch["doc_id"].fill_null(MAX_ID).to_numpy().view(np.uint64)
            keys = mixed(mixed(ids + np.uint64(1)) + np.uint64(seed % 2**64)).tolist()
            samples = run(lattice, [search(lattice, nodes[a:b], key, k) for a, b, key in zip([0, *ends], ends, keys)])
            flat = [s for own in samples for s in own]
            lengths = np.cumsum([0] + [len(s["ids"]) for s in flat])
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *(np.asarray(s["ids"], np.int32) for s in flat)]))
            lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), values)
            numbers = [pa.array([s[c] for s in flat], pa.float64()) for c in ("log_prob", "noisy", "inclusion")]
            structs = pa.StructArray.from_arrays([lists, *numbers], ["ids", "log_prob", "noisy", "inclusion"])
            offsets = pa.array(np.cumsum([0] + [len(s) for s in samples]), pa.int32())
            columns = {"doc_id": batch["doc_id"], "samples": pa.ListArray.from_arrays(offsets, structs)}
            if decode:
                columns["texts"] = pa.ListArray.from_arrays(offsets, pa.array(pieces_of.texts([s["ids"] for s in flat]), pa.string()))
            yield pa.record_batch(columns)

    return documents_of(docs).mapInArrow(each, f"doc_id long, samples array<{SAMPLE}>" + ", texts array<string>" * decode)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Adds ``text``, decoded from the column ``ids``; null ids give a null text.

    A column with several lists of ids, such as ``samples.ids``, gives an array of their texts.
    """
    several = isinstance(encoded.select(ids).schema[0].dataType.elementType, ArrayType)
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("array<string>" if several else "string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for lists in batches:
            decode = lambda x: processor.decode(x.tolist())
            yield lists.map((lambda own: [decode(x) for x in own]) if several else decode, na_action="ignore")

    return encoded.withColumn("text", text(F.col(ids)))
