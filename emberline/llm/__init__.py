"""Preparation of text corpora for language-model training, as Spark DataFrame operators.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
whole tables of a folder and derives the per-document reports.
"""
