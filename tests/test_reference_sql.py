"""Every job with a SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import emberline.plans as plans
from emberline.plans import SQL_DIR, reference_sql
from tests.compare import assert_same_frames, duck_connection, frame_of_duck, frame_of_spark


def _jobs():
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"emberline.plans.{info.name}")
        for name in dir(module):
            if not name.startswith("_") and callable(getattr(module, name)):
                found.setdefault(name, getattr(module, name))
    return found


JOBS = _jobs()
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, tables):
    from tests.conftest import data_dir
    base = data_dir(tables)
    assert name in JOBS, f"no job named {name}"
    result = JOBS[name](spark, base)
    con = duck_connection(base)
    expected = frame_of_duck(con, reference_sql(name))
    assert_same_frames(frame_of_spark(result), expected)
