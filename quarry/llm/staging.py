"""Helpers for jobs in several steps: saved intermediate tables and running totals."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_output_dir

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """From now on, pass rows to Python in batches of about 4 MB, unless the session sets a size.

    Spark's own limits are 64 MB and 10,000 rows. Each task holds several copies of a
    batch outside the JVM's heap, so long texts would take hundreds of MB there.
    """
    spark.conf.set(BATCH_CONF, spark.conf.get(BATCH_CONF, "4m"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The copy cuts the lineage and outlives the executors that computed it.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, value: str, order: list[str], group: str | None = None,
                   out: str = "before") -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows by ``order``, per ``group``.

    Rows are range-partitioned by ``group`` and ``order``, so a group with most
    of the rows spreads over many tasks. Each task adds up its own rows; then
    one small row per task and group carries the sums onward. ``order`` must
    tell rows apart, and ``group`` must not be null.
    """
    keys = ([group] if group else []) + order
    named = df.withColumns({"_part": F.lit(0), out: F.lit(0).cast("long")})

    def add_up(batches):
        part, last, total = TaskContext.get().partitionId(), None, 0
        for rows in batches:
            if rows.empty:
                continue
            sums = rows[value].cumsum() - rows[value]
            if group:
                sums -= sums.groupby(rows[group]).transform("first")
                first = rows[group] == last
            else:
                first = pd.Series(True, index=rows.index)
            rows[out] = sums + first * total
            rows["_part"] = part
            last = rows[group].iloc[-1] if group else None
            total = int(rows[out].iloc[-1] + rows[value].iloc[-1])
            yield rows

    parts = saved(df.repartitionByRange(shuffle_partitions(df), *keys).sortWithinPartitions(*keys)
                  .mapInPandas(add_up, named.schema), "running-totals")
    by = ["_part"] + ([group] if group else [])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        earlier = (Window.partitionBy(group).orderBy("_part")
                   .rowsBetween(Window.unboundedPreceding, -1))
    carried = (parts.groupBy(*by).agg(F.sum(value).alias("_sum"))
               .select(*by, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    return (parts.join(carried, by).withColumn(out, F.col(out) + F.col("_carried"))
            .drop("_part", "_carried"))


def text_or_empty(name: str) -> Column:
    """The text column with null as empty text."""
    return F.coalesce(F.col(name), F.lit(""))
