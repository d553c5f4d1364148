"""Strict JSON field access through Spark's VARIANT type.

``try_parse_json`` parses once per row on the JVM; ``schema_of_variant`` then
tells a JSON integer from a float or a string, which a schema-driven
``from_json`` would silently coerce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: str | Column) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(c)


def json_type(variant: Column, path: str = "$") -> Column:
    """Type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; null when the path is absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant") if path != "$" else variant)


def is_object(variant: Column) -> Column:
    return F.coalesce(json_type(variant).startswith("OBJECT<"), F.lit(False))


def is_integer(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "BIGINT", F.lit(False))


def is_text(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "STRING", F.lit(False))


def is_number(variant: Column, path: str) -> Column:
    t = json_type(variant, path)
    return F.coalesce((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_boolean(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "BOOLEAN", F.lit(False))


def is_null(variant: Column, path: str) -> Column:
    return F.coalesce(json_type(variant, path) == "VOID", F.lit(False))


def is_present(variant: Column, path: str) -> Column:
    return json_type(variant, path).isNotNull()


def get(variant: Column, path: str, type_name: str) -> Column:
    """Value at ``path`` cast to ``type_name``; null when absent or not castable."""
    return F.try_variant_get(variant, path, type_name)


def integer_text(text: Column) -> Column:
    """A long parsed from text that is exactly an optionally signed run of digits."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
