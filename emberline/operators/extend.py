"""Extension points: user functions over whole windows and whole groups.

Built-in expressions cover the library's own jobs; these helpers run user
pandas code where no built-in fits. Each call is Arrow-batched per group, and
the groups are (key, window) or (keys) - bounded by the window, not the table.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_end


def window_apply(df: DataFrame, key: str, ts: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` on the rows of each (key, tumbling window); ``window_end`` is a column of
    the frame it receives. ``schema`` is the DDL of what it returns."""
    return (df.withColumn("window_end", bucket_end(ts, size))
            .groupBy(key, "window_end").applyInPandas(fn, schema))


def grouped_reduce(df: DataFrame, keys: list[str], column: str,
                   fn: Callable[[pd.Series], float], name: str,
                   return_type: str = "double") -> DataFrame:
    """Reduce ``column`` per group with a pandas function (a grouped-aggregate pandas UDF)."""
    reducer = F.pandas_udf(fn, return_type)
    return df.groupBy(*keys).agg(reducer(F.col(column)).alias(name))
