"""Stateful streaming aggregates. Each also accepts a batch DataFrame unchanged,
which is how tests compare a stream's final state with the batch answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Count of each single-space separated word since the stream began.

    Case, punctuation and tabs stay inside words; two adjacent spaces or an
    empty line give the empty word. State grows with the vocabulary.
    """
    words = lines.select(F.explode(F.split(F.col(line), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def with_ingest_time(stream: DataFrame, at=None, column: str = "ingest_time") -> DataFrame:
    """Stamps rows with the time their micro-batch is processed, or with ``at``."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return stream.withColumn(column, stamp)


def windowed_bank_stats(stream: DataFrame, time_col: str = "arrived_at",
                        size: str = "1 minute", slide: str | None = None,
                        watermark: str | None = None) -> DataFrame:
    """Per bank and time window: count of named banks, sum and mean of balances.

    Windows are aligned to whole units, start inclusive and end exclusive.
    A null bank is its own group with count 0. Without ``watermark`` no row is
    late and window state is kept forever; with it, rows more than the delay
    behind the latest time seen are dropped and closed windows are evicted.
    """
    rows = stream.withWatermark(time_col, watermark) if watermark else stream
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    grouped = rows.groupBy("bank_name", win.alias("w")).agg(
        F.count("bank_name").alias("count"), F.sum("balance").alias("sum"),
        F.avg("balance").alias("avg"))
    return grouped.select("bank_name", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "count", "sum", "avg")


def bank_totals(stream: DataFrame) -> DataFrame:
    """Running row count and sum of non-null balances per bank (null bank is a group)."""
    return stream.groupBy("bank_name").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum("balance").alias("total"))
