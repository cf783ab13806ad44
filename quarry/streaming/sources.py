"""Streaming sources: files arriving in a folder, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

# Part files of a table that one micro-batch reads at most.
TABLE_FILES_PER_TRIGGER = 64

# Account records as they arrive on the stream.
ACCOUNT_STREAM_SCHEMA = StructType([
    StructField("account_id", LongType()),
    StructField("last_name", StringType()),
    StructField("first_name", StringType()),
    StructField("balance", DoubleType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("last_transaction", StringType()),
    StructField("bank_name", StringType()),
    StructField("arrived_at", TimestampType()),
])

# Corpus lines as they arrive on the stream.
LINE_STREAM_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])


def stream_parquet(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables: str, name: str, schema: StructType,
                 max_files_per_trigger: int = TABLE_FILES_PER_TRIGGER) -> DataFrame:
    """The Parquet table ``name`` of a tables folder, read as a stream of its files.

    The table may be one file or a folder of part files. The path is a pattern
    with a single match, because a stream takes a file only through a pattern.
    """
    return stream_parquet(spark, f"{tables}/{name}.parque[t]", schema,
                          max_files_per_trigger=max_files_per_trigger)


def stream_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files arriving in ``folder``, as column ``line``."""
    return spark.readStream.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def stream_csv(spark: SparkSession, folder: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Typed rows of CSV files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("sep", sep).csv(folder)
