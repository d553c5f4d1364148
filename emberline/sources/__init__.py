"""Declared schemas and readers for the raw tables."""

from emberline.sources.tables import SCHEMAS, read_table, read_table_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_table_stream", "table_path"]
