"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a short
function ``(spark, tables)`` that applies it to a folder of Parquet tables.
Nothing outside this subpackage imports it.
"""
