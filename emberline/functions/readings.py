"""Column rules for temperature readings and smoke samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel temperature a sensor sends when it fails to measure.
SENSOR_ERROR = -999.0


def is_valid_reading(sensor: str = "sensor_id", temperature: str = "temperature") -> Column:
    """A reading usable for analytics: known sensor, measured, not the error sentinel."""
    t = F.col(temperature)
    return F.col(sensor).isNotNull() & t.isNotNull() & (t != F.lit(SENSOR_ERROR))


def to_celsius(fahrenheit: str | Column, offset: float = 0.0) -> Column:
    """(t - 32) * (5 / 9) + offset, evaluated in double precision in that order."""
    f = F.col(fahrenheit) if isinstance(fahrenheit, str) else fahrenheit
    c = (f - F.lit(32.0)) * (F.lit(5.0) / F.lit(9.0))
    return c + F.lit(float(offset)) if offset else c


def smoke_level(value: str | Column) -> Column:
    """Low up to 3, Medium above 3 up to 6, High above 6; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v <= 3, "Low").when(v <= 6, "Medium").otherwise("High"))


def shortest_double_text(value: str | Column) -> Column:
    """A double as the shortest plain decimal that reads back as the same value (e.g. 31.5, 30.0,
    0.0005). Values beyond 18 decimals or 20 digits keep their exponent."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    plain = F.rtrim(text.try_cast("decimal(38,18)").cast("string"), F.lit("0"))
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E") & (plain.try_cast("double") == v), plain).otherwise(text)
