"""Compaction of upsert tables: the rows stay the same, also if it stops midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline import storage
from emberline.operators.tables import UpsertTable
from emberline.plans.tables import reading_changes_compact
from tests.conftest import data_dir

ROWS = "id long, at long, value string"


def table_of(spark, path):
    return UpsertTable(spark, str(path), ["id"], ["at"])


def rows_of(table):
    return sorted(map(tuple, table.read().select("id", "at", "value").collect()))


@pytest.fixture
def filled(spark, tmp_path):
    table = table_of(spark, tmp_path / "t")
    for batch, rows in enumerate([[(1, 1, "a"), (2, 1, "b")], [(1, 3, None), (3, 1, "c")], [(1, 2, "old"), (4, 1, "d")]]):
        table.upsert(spark.createDataFrame(rows, ROWS), str(batch))
    return table


EXPECTED = [(1, 3, None), (2, 1, "b"), (3, 1, "c"), (4, 1, "d")]


def test_rows_stay_and_merged_batches_go(spark, filled):
    assert rows_of(filled) == EXPECTED
    assert filled.compact() and rows_of(filled) == EXPECTED
    assert [n for n in storage.list_children(spark, filled.path) if n.startswith("batch=")] == filled.batches()
    assert len(filled.batches()) == 1 and not filled.compact()
    assert rows_of(table_of(spark, filled.path)) == EXPECTED


def test_changes_after_compaction_count_as_without_it(spark, filled):
    later = [spark.createDataFrame(r, ROWS) for r in ([(2, 9, "new"), (1, 1, "older")], [(5, 1, "e")])]
    filled.compact()
    filled.upsert(later[0], "0")  # an id that was used before
    filled.upsert(later[1], "7")
    expected = [(1, 3, None), (2, 9, "new"), (3, 1, "c"), (4, 1, "d"), (5, 1, "e")]
    assert rows_of(filled) == expected
    filled.upsert(later[1], "7")
    assert filled.compact() and rows_of(filled) == expected


@pytest.mark.parametrize("stop_at", ["write_lines", "remove_own"])
def test_a_stop_midway_loses_nothing(spark, filled, monkeypatch, stop_at):
    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(storage, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            filled.compact()
    resumed = table_of(spark, filled.path)
    assert rows_of(resumed) == EXPECTED
    resumed.upsert(spark.createDataFrame([(2, 5, "x")], ROWS), "1")  # the folder of that id may still be there
    expected = [(1, 3, None), (2, 5, "x"), (3, 1, "c"), (4, 1, "d")] if stop_at == "remove_own" else None
    if expected:
        assert rows_of(resumed) == expected
    before = rows_of(resumed)
    resumed.compact()
    assert rows_of(resumed) == before and len(resumed.batches()) == 1


def test_folders_of_others_are_not_removed(spark, filled):
    other = table_of(spark, filled.path)
    names = set(filled.batches())
    assert other.compact() and names < set(storage.list_children(spark, filled.path))
    assert rows_of(other) == EXPECTED


def test_daily_batches_become_one(spark, tmp_path):
    found = reading_changes_compact(spark, data_dir("odd"), str(tmp_path))
    folders = [n for n in storage.list_children(spark, f"{tmp_path}/reading_changes") if n.startswith("batch=")]
    assert len(folders) == 1 and found.count() == found.select("reading_id").distinct().count() > 0
    table = UpsertTable(spark, f"{tmp_path}/reading_changes", ["reading_id"], ["update_ts", "update_id"])
    table.upsert(found.withColumn("update_ts", F.col("update_ts") - F.expr("INTERVAL 1 DAY")), "older")
    assert table.read().select(*found.columns).exceptAll(found).count() == 0
