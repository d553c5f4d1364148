"""Named jobs over the raw tables.

Each job is a function ``job(spark, base_dir) -> DataFrame`` that reads the raw
tables in ``base_dir`` and returns its result lazily. Where a job's result can be
stated in SQL, a file ``<job>.sql`` beside its module states it for DuckDB over
the same tables; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(job: str) -> str | None:
    """The SQL statement of a job's result, if it has one."""
    path = SQL_DIR / f"{job}.sql"
    return path.read_text() if path.exists() else None
