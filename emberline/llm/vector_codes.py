"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Components are rounded down to steps of 1 / SCALE; beyond LIMIT steps they count as LIMIT, so
#: that no sum of squares leaves 64 bits.
SCALE, LIMIT = 4096, 1 << 27


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the entry nearest to each point and its squared distance; ties go to the lower index.

    Orchard's search: every entry has a list of all entries by their distance from it. A point
    walks down the list of its best entry so far. On a better one it goes on with that entry's
    list. No entry is measured twice. An entry farther from the best one than twice the point's own
    distance cannot be nearer to the point, so there the search ends.
    """
    gaps = ((book[:, None] - book[None]) ** 2).sum(-1)
    lists = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, lists, 1)
    best = np.zeros(len(points), np.int64)
    error = ((points - book[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(book)), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    open_ = np.arange(len(points))
    while open_.size:
        open_ = open_[place[open_] < len(book)]
        open_ = open_[gaps[best[open_], place[open_]] <= 4 * error[open_]]
        entry = lists[best[open_], place[open_]]
        place[open_] += 1
        new = ~seen[open_, entry]
        point, entry = open_[new], entry[new]
        seen[point, entry] = True
        found = ((points[point] - book[entry]) ** 2).sum(1)
        better = (found < error[point]) | (found == error[point]) & (entry < best[point])
        point = point[better]
        best[point], error[point], place[point] = entry[better], found[better], 0
    return best, error


@dataclass
class Codebooks:
    """``entries`` has a row for each entry, as wide as a vector; columns ``bounds[i]`` to
    ``bounds[i + 1]`` belong to part ``i``."""

    entries: np.ndarray
    bounds: list[int]

    def parts(self, array: np.ndarray) -> list[np.ndarray]:
        return [array[:, a:b] for a, b in zip(self.bounds, self.bounds[1:])]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector, a byte for each part, and its squared distance from the vector."""
        found = [nearest(v, b) for v, b in zip(self.parts(vectors), self.parts(self.entries))]
        return np.stack([e for e, _ in found], 1).astype(np.uint8), sum(d for _, d in found)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for, in the units of the input."""
        return np.concatenate([b[c] for b, c in zip(self.parts(self.entries), codes.T)], 1) / SCALE


def whole_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector as 32-bit integers in ``steps``, of the vectors without
    null or non-finite components, as wide as that with the smallest id."""
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("vector")).where(
        "size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.floor(batch["vector"].flatten().to_numpy() * SCALE).clip(-LIMIT, LIMIT).astype("<i4")
            size = batch["vector"].value_lengths().to_numpy()
            ends = np.cumsum(size)
            steps = [flat[a:b].tobytes() for a, b in zip(ends - size, ends)]
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "steps": pa.array(steps, pa.binary())})

    label = vectors.schema["label"].dataType.simpleString()
    found = stored(kept.mapInArrow(convert, f"vec_id long, label {label}, steps binary"), "vectors")
    first = found.orderBy(F.asc_nulls_last("vec_id"), "steps").select(F.length("steps").alias("width")).first()
    return found.where(F.length("steps") == (first["width"] if first else 0))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["steps"].to_pylist()), "<i4").reshape(batch.num_rows, -1).astype(np.int64)


def train_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> Codebooks | None:
    """Codebooks fitted to all rows of ``whole_steps``; None without rows.

    They start as the vectors with the smallest ids. Each round assigns all parts to their nearest
    entries and moves every entry to the mean of its parts, rounded down; unused ones stay.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "steps").limit(entries).select("steps").collect()
    if not first:
        return None
    start = np.stack([np.frombuffer(r["steps"], "<i4") for r in first]).astype(np.int64)
    books = Codebooks(start, [i * start.shape[1] // parts for i in range(parts + 1)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(books.entries), np.zeros_like(books.entries)
        for batch in batches:
            values = matrix(batch)
            codes, _ = books.encode(values)
            for part, (a, b) in enumerate(zip(books.bounds, books.bounds[1:])):
                order = np.argsort(codes[:, part], kind="stable")
                used, at, count = np.unique(codes[order, part], return_index=True, return_counts=True)
                total[used, a:b] += np.add.reduceat(values[order, a:b], at, axis=0)
                n[used, a:b] += count[:, None]
        entry, column = np.nonzero(n)
        yield pa.record_batch({"entry": pa.array(entry, pa.int64()), "at": pa.array(column, pa.int64()),
                               "total": total[entry, column], "n": n[entry, column]})

    for _ in range(rounds):
        sums = vectors.mapInArrow(add_up, "entry long, at long, total long, n long").groupBy("entry", "at").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n"))
        moved = books.entries.copy()
        for r in sums.collect():  # as many rows as the codebooks have numbers
            moved[r["entry"], r["at"]] = r["total"] // r["n"]
        books = Codebooks(moved, books.bounds)
    return books


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
                     ) -> tuple[DataFrame, Codebooks | None]:
    """Encode every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``) by codebooks fitted to all of them.

    Returns ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error`` (the squared
    distance in steps of 1/4096), and the codebooks, at most 256 ``entries`` each.

    Dropped are null and empty vectors, those with null or non-finite components, and those of another
    width than the vector with the smallest id. With fewer vectors than entries the codebooks
    are shorter. Null ids come last; repeated rows are encoded alike.
    """
    steps = whole_steps(vectors)
    books = train_codebooks(steps, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = books.encode(matrix(batch))
            yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"],
                                   "code": pa.array([c.tobytes() for c in codes], pa.binary()), "error": error})

    label = vectors.schema["label"].dataType.simpleString()
    return stored(steps.mapInArrow(encode, f"vec_id long, label {label}, code binary, error long"), "codes"), books
