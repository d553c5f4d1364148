"""Vector codes against exhaustive search, on vectors drawn for the test."""

import numpy as np
import pytest

from emberline.llm.vector_codes import SCALE, compress_vectors, nearest

VECTORS = "vec_id long, embedding array<float>, label int, steps string, code string, error int"


def test_nearest_entry_is_that_of_an_exhaustive_search():
    draw = np.random.default_rng(1)
    for spread in (2, 5, 1000):  # small numbers give many ties and equal entries
        for width in (1, 3, 8):
            points, book = draw.integers(-spread, spread, (300, width)), draw.integers(-spread, spread, (12, width))
            gaps = ((points[:, None] - book[None]) ** 2).sum(-1)
            entry, error = nearest(points, book)
            assert (entry == gaps.argmin(1)).all() and (error == gaps.min(1)).all()


def exhaustive(steps, parts, entries, rounds):
    book = steps[:entries].copy()
    width = steps.shape[1] // parts
    for turn in range(rounds + 1):
        codes, error = [], 0
        for p in range(parts):
            own = slice(p * width, (p + 1) * width)
            gaps = ((steps[:, None, own] - book[None, :, own]) ** 2).sum(-1)
            codes.append(gaps.argmin(1))
            error = error + gaps.min(1)
            for k in range(len(book)):
                members = steps[codes[p] == k, own]
                if turn < rounds and len(members):
                    book[k, own] = members.sum(0) // len(members)
    return np.stack(codes, 1), error, book


@pytest.mark.parametrize("n", [3, 400])
def test_codes_match_exhaustive_search(spark, n):
    draw = np.random.default_rng(n)
    vectors = draw.normal(size=(n, 8)).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 or None, "x", "y", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [1.0] * 7 + [float("-inf")], [1.0] * 5]
    rows += [(n + i, v, 1, "x", "y", 1) for i, v in enumerate(odd)] + [(n + 90, rows[0][1], 1, "x", "y", 1)] * 2
    codes, books = compress_vectors(spark.createDataFrame(rows[::-1], VECTORS), parts=4, entries=16, rounds=3)
    steps = np.floor(np.concatenate([vectors, vectors[:1], vectors[:1]]).astype(float) * SCALE).astype(int)
    expected, error, book = exhaustive(steps, 4, 16, 3)
    got = sorted(codes.collect(), key=lambda r: r.vec_id)
    assert [list(r.code) for r in got] == expected.tolist() and [r.error for r in got] == error.tolist()
    assert (books.entries == book).all()
    assert np.allclose(((books.decode(expected) - steps / SCALE) ** 2).sum(1) * SCALE**2, error)


def test_no_vectors_and_huge_ones(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "", "", 1)], VECTORS))
    assert codes.count() == 0 and books is None
    huge = spark.createDataFrame([(i, [3e38 * (-1) ** i] * 64, 1, "", "", 1) for i in range(40)], VECTORS)
    assert all(r.error == 0 for r in compress_vectors(huge)[0].collect())
