"""Named outputs of one pass over the data (the side outputs of a stream job).

A route is a column; each output is a filter on it. Writing routes with
``partitionBy`` produces every output from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_route(df: DataFrame, cases: list[tuple[Column, str]], default: str,
               name: str = "route") -> DataFrame:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn(name, F.lit(default) if expr is None else expr.otherwise(default))


def split_routes(df: DataFrame, labels: list[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route label."""
    return {label: df.filter(F.col(name) == label) for label in labels}


def write_routes(df: DataFrame, path: str, name: str = "route", mode: str = "append") -> None:
    """Write every route to its own folder ``<path>/<name>=<label>`` in one job."""
    df.write.mode(mode).partitionBy(name).parquet(path)
