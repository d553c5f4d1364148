"""Word totals of a text stream: batches, restarts and the order of files change nothing."""

from __future__ import annotations

from collections import Counter

import pytest

from emberline.streams import word_totals
from emberline.streams.word_totals import WordTotals

TEXTS = ["Word word word, a\tb\x0bc\x0cd\n\n  e", "a b a\r\nb é é", "", "a " * 500, "word"] * 3
EXPECTED = Counter(w.decode() for t in TEXTS for w in t.encode().split())


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_totals_add_up_across_restarts(spark, tmp_path, monkeypatch, files_per_batch):
    monkeypatch.setattr(word_totals, "MAX_BATCHES", 3)
    lines = tmp_path / "lines"
    lines.mkdir()
    for start in (0, 7):  # the rest arrives while no query runs
        for i in range(start, len(TEXTS) if start else 7):
            (lines / f"{i}.txt").write_bytes(TEXTS[i].encode())
        job = WordTotals(spark, str(lines), str(tmp_path / "out"))
        for _ in range(2):  # the second start finds nothing new
            job.start(str(tmp_path / "checkpoint"), files_per_batch).awaitTermination()
    assert {r.word: r.n for r in job.table.read().collect()} == EXPECTED
    assert len(job.table.batches()) <= 4


def test_a_repeated_batch_counts_once(spark, tmp_path):
    job = WordTotals(spark, str(tmp_path), str(tmp_path / "out"))
    for batch, n in ((0, 3), (0, 3), (1, 5), (1, 5)):
        job.process_batch(spark.createDataFrame([("a", n)], "word string, n long"), batch)
    assert [tuple(r) for r in job.table.read().collect()] == [("a", 5)]
