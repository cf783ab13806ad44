"""Relational building blocks: projection, unions, top-k, checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import year_at_position, year_in_text
from quarry.session import checkpointed

# Largest row count a join side may have to be broadcast by an explicit request.
DEFAULT_BROADCAST_ROWS = 2_000_000


def project_columns(df: DataFrame, columns=None, constants: dict | None = None,
                    drop=()) -> DataFrame:
    """Select (``{"new": "old"}`` renames or a list), add constant columns, drop columns."""
    out = df
    if columns is not None:
        if isinstance(columns, dict):
            out = out.select(*[F.col(old).alias(new) for new, old in columns.items()])
        else:
            out = out.select(*columns)
    for name, value in (constants or {}).items():
        out = out.withColumn(name, value if isinstance(value, Column) else F.lit(value))
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Keep rows matching a Column or SQL predicate text."""
    return df.where(predicate)


def filter_by_year(df: DataFrame, year: str, match: str = "contains",
                   column: str = "last_transaction") -> DataFrame:
    """Rows whose date text holds ``year``: anywhere (``"contains"``) or at
    characters 7 to 10 (``"position"``). Null dates never match."""
    if match == "contains":
        return df.where(year_in_text(column, year))
    if match == "position":
        return df.where(year_at_position(column, year))
    raise ValueError(f"unknown match {match!r}")


def filter_by_attribute(df: DataFrame, key: str, value: str = "True",
                        column: str = "attributes") -> DataFrame:
    """Rows whose nested attribute ``key`` (a struct field or map key) equals ``value``;
    rows without the attribute are dropped."""
    return df.where(F.coalesce(F.col(column)[key] == value, F.lit(False)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name that keeps duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Distinct values of ``columns`` (all columns when omitted)."""
    return (df.select(*columns) if columns else df).distinct()


def top_k(df: DataFrame, order: list[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k and a final merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, partition: list, order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    A ``row_number() <= k`` filter is planned with a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def numbered(ids: DataFrame, number: str, in_order: bool = False) -> DataFrame:
    """Distinct one-column ``ids`` with consecutive integers from 0, counted task by task.

    With ``in_order`` a smaller id has a smaller number.
    """
    ids = ids.distinct().sort(*ids.columns) if in_order else ids.distinct()
    parts = checkpointed(ids.withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*ids.columns)) - 1
    return parts.withColumn("_place", place).join(sizes.select("_part", before.alias("_before")), "_part").select(
        *ids.columns, (F.col("_place") + F.col("_before")).cast("int").alias(number))


def keep_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of an aggregated ``df`` whose ``on`` value occurs in ``keys``.

    An inner join with the distinct keys has the meaning of a semi join, but
    the optimizer does not move it below ``df``'s aggregation, so a hot key
    is still combined map-side before any shuffle.
    """
    return df.join(keys.select(on).distinct(), on, "inner")


def drop_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of an aggregated ``df`` whose ``on`` value does not occur in ``keys``.

    The anti join is written as an outer join with a null check so that it
    stays above ``df``'s aggregation (see :func:`keep_keys`).
    """
    marked = keys.select(on).distinct().withColumn("_present", F.lit(True))
    return df.join(marked, on, "left").where(F.col("_present").isNull()).drop("_present")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition when ``df`` has fewer partitions than the cluster has cores.

    CPU-heavy per-row work (tokenizing, sorting word lengths) right after a
    scan of a few large row groups would otherwise run on a few cores. Rows
    are placed by a hash of their content: deterministic on retries, and
    without the local sort a round-robin repartition needs for that. Large
    inputs already arrive in many splits, so for them this adds no shuffle.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan's own splits
        return df
    if current < target:
        return df.repartition(target, F.xxhash64(*df.columns))
    return df


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
                      ) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when its counted size is at most ``max_rows`` rows.

    The side is checkpointed to the shared folder and its saved rows counted,
    so the join reads the saved copy instead of computing the side again.
    Returns the (possibly hinted) DataFrame and whether it will be broadcast.
    Beyond the bound the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast from measured sizes.
    """
    saved = checkpointed(df)
    if saved.count() <= max_rows:
        return F.broadcast(saved), True
    return saved, False


def class_counts(df: DataFrame, label: str | list | None = None) -> DataFrame:
    """Row count per label value (or per several columns), or of the whole table."""
    if label is None:
        return df.agg(F.count(F.lit(1)).alias("n"))
    cols = [label] if isinstance(label, str) else list(label)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
