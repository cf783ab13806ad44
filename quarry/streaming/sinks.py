"""Streaming sinks and runners.

Sinks are ``foreachBatch`` functions that write each micro-batch to a folder
named by its batch id with overwrite, so a batch retried after a failure
replaces its own output instead of adding to it. Together with a checkpoint
folder this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch_id"


def batch_folders(out_dir: str, text: bool = False) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to ``<out_dir>/batch_id=<n>`` (overwriting on retry)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/{BATCH_COL}={batch_id}"
        writer = batch.write.mode("overwrite")
        if text:
            writer.text(path)
        else:
            writer.parquet(path)
    return write


def snapshot_folders(prefix: str) -> Callable[[DataFrame, int], None]:
    """Writes the full result of each batch as JSON Lines to ``<prefix>-<batch id>``.

    JSON escapes line breaks and carriage returns inside values, so any text
    key reads back unchanged.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{prefix}-{batch_id}")
    return write


def start(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
          mode: str = "update", trigger: dict | None = None, name: str | None = None
          ) -> StreamingQuery:
    """Starts ``result`` into a ``foreachBatch`` sink with a checkpoint folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for instance
    ``{"processingTime": "20 seconds"}`` or ``{"availableNow": True}``).
    """
    writer = (result.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def emit_updates(result: DataFrame, sink: str = "console", mode: str = "update",
                 every: str = "20 seconds", checkpoint: str | None = None,
                 options: dict | None = None) -> StreamingQuery:
    """Emits changed groups (or the complete result) to a built-in sink on a timer."""
    writer = result.writeStream.format(sink).outputMode(mode).trigger(processingTime=every)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    return writer.start()


def run_available(result: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "update") -> int | None:
    """Processes everything available now, however long it takes, then stops.

    The next run resumes from ``checkpoint``.

    Returns the id of the last batch that held input rows in this run, or
    None when there was nothing new.
    """
    query = start(result, sink, checkpoint, mode, {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    batches = [p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return max(batches) if batches else None


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Final state from batch folders of changed rows: each key's row of its latest batch."""
    rows = spark.read.parquet(out_dir)
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .drop("_r", BATCH_COL))


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the highest-numbered batch folder in ``out_dir``."""
    rows = spark.read.parquet(out_dir)
    last = rows.select(F.max(BATCH_COL)).scalar()
    return rows.where(F.col(BATCH_COL) == last).drop(BATCH_COL)
