"""Whole jobs and named queries over a folder of Parquet tables.

Every query function takes ``(spark, tables)`` where ``tables`` is the folder
holding the input tables, plus optional parameters with documented defaults,
and returns a DataFrame. Functions whose job writes output write it to a fresh
folder under the session's shared folder and return what was written, read
back.
"""
