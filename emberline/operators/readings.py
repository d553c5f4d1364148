"""Cleaning steps for the at-least-once reading log.

The log repeats a redelivered reading with every column equal, so a reading is
identified by ``reading_id`` alone. Deduplication hashes on that id, which is
spread evenly, so it never concentrates a hot sensor in one task. Aggregates
that ignore exact copies (min, max, first/last by order, distinct counts) skip
it and save the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.readings import is_valid_reading


def distinct_readings(readings: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per reading id (copies are identical, so any copy is the reading)."""
    return readings.dropDuplicates([key])


def valid_readings(readings: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings with a sensor and a measured temperature, once per reading id.

    The filter runs before the deduplication so it is pushed into the scan.
    Pass ``dedupe=False`` for aggregates that copies cannot change.
    """
    valid = readings.filter(is_valid_reading())
    return distinct_readings(valid) if dedupe else valid
