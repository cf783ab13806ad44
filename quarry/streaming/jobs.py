"""Streaming jobs over account records and corpus lines.

Each job has a long-running form (``*_job``: start on a trigger, keep state in
a checkpoint folder, resume after a stop) and a query form that processes
every file available now from a tables folder, then returns the final state
as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from quarry.session import new_output_dir
from quarry.sources.delimited import (ACCOUNT_SCHEMA, feed_rejects, feed_sales, read_delimited,
                                      with_feed_fields)
from quarry.streaming import aggregates as agg
from quarry.streaming import sinks
from quarry.streaming.sources import (ACCOUNT_STREAM_SCHEMA, LINE_STREAM_SCHEMA, stream_parquet,
                                      stream_table, stream_text)

WINDOW_KEYS = ["bank_name", "window_start"]

# ------------------------------------------------------------------ SQL
# Reference SQL for the final state of each stream: the same aggregation
# over the whole table read at once.

WINDOWED_BANK_STATS_SQL = """
SELECT bank_name, time_bucket(INTERVAL 1 minute, arrived_at)::TIMESTAMP AS window_start,
       (time_bucket(INTERVAL 1 minute, arrived_at) + INTERVAL 1 minute)::TIMESTAMP AS window_end,
       count(bank_name)::BIGINT AS count, sum(balance) AS sum, avg(balance) AS avg
FROM bank_accounts GROUP BY ALL
"""

STREAMING_BANK_TOTALS_SQL = """
SELECT bank_name, count(*)::BIGINT AS n, sum(balance) AS total FROM bank_accounts GROUP BY bank_name
"""

RUNNING_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines) GROUP BY word
"""


# ------------------------------------------------------------ long-running jobs

def windowed_bank_stats_job(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            glob: str | None = None, watermark: str | None = None,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per bank and minute of arrival: count, sum and mean of balances, updated as
    records arrive. Emits only changed groups (default every 20 seconds). With
    ``watermark`` (for instance ``"10 minutes"``) rows that far behind the
    latest arrival seen are dropped and closed windows are evicted."""
    stream = stream_parquet(spark, source, ACCOUNT_STREAM_SCHEMA, glob, max_files_per_trigger)
    result = agg.windowed_bank_stats(stream, "arrived_at", "1 minute", watermark=watermark)
    return sinks.start(result, sinks.batch_folders(out_dir), checkpoint, "update",
                       trigger or {"processingTime": "20 seconds"})


def bank_totals_job(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    glob: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running count and balance total per bank, the complete result re-emitted each trigger."""
    stream = stream_parquet(spark, source, ACCOUNT_STREAM_SCHEMA, glob)
    return sinks.start(agg.bank_totals(stream), sinks.batch_folders(out_dir), checkpoint,
                       "complete", trigger or {"processingTime": "20 seconds"})


def running_word_counts_job(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            glob: str | None = None, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Running word counts over arriving lines, complete counts emitted every 5 seconds."""
    stream = stream_parquet(spark, source, LINE_STREAM_SCHEMA, glob)
    return sinks.start(agg.running_word_counts(stream), sinks.batch_folders(out_dir), checkpoint,
                       "complete", trigger or {"processingTime": "5 seconds"})


def word_count_snapshots_job(spark: SparkSession, source: str, prefix: str, checkpoint: str,
                             glob: str | None = None, trigger: dict | None = None
                             ) -> StreamingQuery:
    """Writes the complete word counts after every batch to ``<prefix>-<batch id>``."""
    stream = stream_parquet(spark, source, LINE_STREAM_SCHEMA, glob)
    return sinks.start(agg.running_word_counts(stream),
                       sinks.snapshot_folders(prefix), checkpoint, "complete",
                       trigger or {"processingTime": "5 seconds"})


def feed_sales_totals(spark: SparkSession, source: str, out_dir: str, rejects_dir: str,
                      checkpoint: str) -> DataFrame:
    """Sales lines, total and last date per store over all feed files that arrived in ``source``.

    Each call takes in the files that are new since the last one with this
    ``checkpoint``. Lines that are no header, sales or feature record go to
    ``rejects_dir`` as text.
    """
    nowhere = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
    parsed = with_feed_fields(stream_text(spark, source).withColumns(nowhere))
    totals = feed_sales(parsed).groupBy("store").agg(
        F.count("*").alias("n_lines"), F.sum("weekly_sales").alias("total"),
        F.max("date").alias("last_date"))
    sinks.run_available(feed_rejects(parsed).select("line"),
                        sinks.batch_folders(rejects_dir, text=True), f"{checkpoint}/rejects", "append")
    sinks.run_available(totals, sinks.batch_folders(out_dir), f"{checkpoint}/totals", "complete")
    return sinks.latest_snapshot(spark, out_dir)


ACCOUNT_FILE_SCHEMA = StructType([StructField("account_id", LongType()), *ACCOUNT_SCHEMA.fields])


def load_new_accounts(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Add accounts from comma-separated files in ``source`` to the table ``out_dir``, each once.

    The ids seen are kept as state in ``checkpoint`` without a time limit, so a
    record delivered again adds no row, however late and after any restart.
    """
    accounts = read_delimited(spark, source, ACCOUNT_FILE_SCHEMA, stream=True)
    sinks.run_available(accounts.dropDuplicates(["account_id"]), sinks.batch_folders(out_dir),
                        checkpoint, "append")
    return spark.read.parquet(out_dir).drop(sinks.BATCH_COL)


def read_word_count_snapshot(spark: SparkSession, prefix: str, batch_id: int | None = None
                             ) -> DataFrame:
    """The snapshot of ``batch_id`` under ``prefix`` (the last one when not given)."""
    schema = "word string, count bigint"
    if batch_id is not None:
        return spark.read.schema(schema).json(f"{prefix}-{batch_id}")
    snaps = spark.read.schema(schema).json(f"{prefix}-*").withColumn(
        "b", F.regexp_extract(F.col("_metadata.file_path"), r"-([0-9]+)/[^/]*$", 1).cast("long"))
    last = snaps.select(F.max("b")).scalar()
    return snaps.where(F.col("b") == last).select("word", "count")


# ------------------------------------------------------------ queries

def _run(spark: SparkSession, result: DataFrame, mode: str, label: str) -> str:
    out = new_output_dir(spark, label)
    sinks.run_available(result, sinks.batch_folders(out), out + "-checkpoint", mode)
    return out


def windowed_bank_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Final per bank and minute statistics after streaming the whole account table."""
    stream = stream_table(spark, tables, "bank_accounts", ACCOUNT_STREAM_SCHEMA)
    out = _run(spark, agg.windowed_bank_stats(stream), "update", "bank-windows")
    return sinks.latest_rows(spark, out, WINDOW_KEYS)


def windowed_bank_stats_watermarked(spark: SparkSession, tables: str,
                                    delay: str = "10 minutes") -> DataFrame:
    """Per bank and minute statistics that drop rows more than ``delay`` behind the
    latest arrival time seen and evict closed windows."""
    stream = stream_table(spark, tables, "bank_accounts", ACCOUNT_STREAM_SCHEMA)
    result = agg.windowed_bank_stats(stream, watermark=delay)
    out = _run(spark, result, "update", "bank-windows-wm")
    return sinks.latest_rows(spark, out, WINDOW_KEYS)


def bank_stats_by_processing_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each batch stamped with the time it is processed, counted per bank and minute."""
    stream = agg.with_ingest_time(stream_table(spark, tables, "bank_accounts",
                                               ACCOUNT_STREAM_SCHEMA))
    out = _run(spark, agg.windowed_bank_stats(stream, "ingest_time"), "update", "bank-ingest")
    return sinks.latest_rows(spark, out, WINDOW_KEYS)


def streaming_bank_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Final running count and balance total per bank after streaming the account table."""
    stream = stream_table(spark, tables, "bank_accounts", ACCOUNT_STREAM_SCHEMA)
    out = _run(spark, agg.bank_totals(stream), "complete", "bank-totals")
    return sinks.latest_snapshot(spark, out)


def running_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Final running word counts after streaming the corpus lines."""
    stream = stream_table(spark, tables, "corpus_lines", LINE_STREAM_SCHEMA)
    out = _run(spark, agg.running_word_counts(stream), "complete", "word-counts")
    return sinks.latest_snapshot(spark, out)


def word_count_batch_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts written as a text snapshot per batch; returns the last snapshot."""
    stream = stream_table(spark, tables, "corpus_lines", LINE_STREAM_SCHEMA)
    prefix = new_output_dir(spark, "word-snapshots")
    last = sinks.run_available(agg.running_word_counts(stream), sinks.snapshot_folders(prefix),
                               prefix + ".checkpoint", "complete")
    return read_word_count_snapshot(spark, prefix, last)
