"""emberline: sensor and event-stream analytics as composable Spark DataFrame jobs.

Subpackages:
  sources    declared schemas and readers for the raw tables (batch and stream)
  functions  column expressions: time bucketing, unit conversion, codecs, hashing
  operators  DataFrame -> DataFrame building blocks (windows, ordered scans,
             watermarks, as-of and interval joins, dashboards, records, tables)
  plans      named jobs that read the raw tables and return one result each
  streams    forms of the stateful jobs whose inputs keep arriving
"""

__all__ = ["sources", "functions", "operators", "plans", "streams"]
