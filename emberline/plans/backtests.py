"""Jobs that try alert settings on past readings."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.readings import valid_readings
from emberline.plans.joins import DEFAULT_THRESHOLD
from emberline.plans.ordered import spike_candidates
from emberline.sources import read_table

#: Candidates up to this number (8 MB) go to the tasks as one sorted list, more in several lists.
LIST_SIZE = 1_000_000


def place_in(ordered: np.ndarray) -> Callable[[Column], Column]:
    """A function of a column: how many of the ``ordered`` numbers lie below each value; 0 for null."""
    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ordered, values.fillna(-np.inf).to_numpy(), side="left"))

    return place


def exceeded(ratios: DataFrame, key: str, ratio: str, candidates: DataFrame) -> DataFrame:
    """How many rows of every ``key`` have a ``ratio`` above each candidate ``threshold``.

    Each ratio is placed among the sorted candidates by binary search and counted there. A
    candidate's count is the sum of the places above it. So no pair of row and candidate is
    formed; only the result has a row for each pair of key and candidate, zeros included.
    Null ratios exceed nothing, but their keys are reported.
    """
    ordered = [r[0] for r in candidates.select("threshold").distinct().orderBy("threshold").collect()]
    lists = [ordered[i: i + LIST_SIZE] for i in range(0, len(ordered), LIST_SIZE)]
    return reduce(DataFrame.unionByName, (_exceeded(ratios, key, ratio, part) for part in lists))


def _exceeded(ratios: DataFrame, key: str, ratio: str, ordered: list[float]) -> DataFrame:
    place = place_in(np.array(ordered))
    counts = ratios.select(key, place(F.col(ratio)).alias("place")).groupBy(key, "place").agg(F.count("*").alias("n"))
    grid = counts.select(key).distinct().select(key, F.posexplode(F.lit(ordered)).alias("at", "threshold"))
    both = grid.select(key, (F.col("at") + 1).alias("place"), "threshold", F.lit(0).alias("n")).unionByName(
        counts.where("place > 0").withColumn("threshold", F.lit(None).cast("double")))
    per_place = both.groupBy(key, "place").agg(F.max("threshold").alias("threshold"), F.sum("n").alias("n"))
    above = Window.partitionBy(key).orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    return per_place.select(key, "threshold", F.sum("n").over(above).alias("n_alerts"))


def threshold_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and alert ratio in use, how many alerts that ratio would have raised had it always applied."""
    raw = read_table(spark, base_dir, "sensor_readings")
    previous = F.col("prev.temperature")
    ratios = spike_candidates(valid_readings(raw, dedupe=False), raw).select(
        "sensor_id", F.when(previous > 0, F.try_divide("temperature", previous)).alias("ratio"))
    default = spark.createDataFrame([(DEFAULT_THRESHOLD,)], "threshold double")
    return exceeded(ratios, "sensor_id", "ratio",
                    read_table(spark, base_dir, "threshold_rules").select("threshold").unionByName(default))
