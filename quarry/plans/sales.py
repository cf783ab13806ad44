"""Sales and fuel-price jobs, over typed tables or the raw mixed feed.

The fuel price of a ``(store, week)`` is the greatest non-null price among its
feature rows, so restated feature rows never multiply sales. Prices are
resolved (and filtered on the threshold) before the join, which leaves the
feature side at one row per key; sales are aggregated on the same key the join
uses, so the aggregate needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import format_stats
from quarry.operators.relational import DEFAULT_BROADCAST_ROWS, checked_broadcast
from quarry.session import checkpointed, new_output_dir, read_table, table_path
from quarry.sources.delimited import (decimal_number, feed_rejects, read_feed_files, split_mixed_records,
                                      with_feed_fields)
from quarry.sources.sinks import write_lines

# ------------------------------------------------------------------ SQL

_FUEL_SQL = """
WITH fuel AS (SELECT store, week, max(fuel_price) AS fuel_price FROM store_features
              WHERE fuel_price IS NOT NULL GROUP BY store, week)
"""

SALES_STATS_HIGH_FUEL_SQL = _FUEL_SQL + """
SELECT s.store, s.week, avg(s.weekly_sales) AS avg, min(s.weekly_sales) AS min,
       max(s.weekly_sales) AS max
FROM weekly_sales s JOIN fuel f ON s.store = f.store AND s.week = f.week
WHERE s.weekly_sales IS NOT NULL AND f.fuel_price > 3.0
GROUP BY s.store, s.week
"""

STORE_WEEK_FUEL_PRICE_SQL = """
SELECT store, week, max(fuel_price) AS fuel_price, count(*)::BIGINT AS n_rows,
       count(DISTINCT fuel_price)::BIGINT AS n_prices
FROM store_features GROUP BY store, week HAVING max(fuel_price) IS NOT NULL
"""

SALES_MISSING_FEATURES_SQL = """
SELECT store, count(*)::BIGINT AS n_rows, count(DISTINCT week)::BIGINT AS n_weeks,
       sum(weekly_sales) AS total_sales
FROM weekly_sales s
WHERE NOT EXISTS (SELECT 1 FROM store_features f WHERE f.store = s.store AND f.week = s.week)
GROUP BY store
"""

_FEED_SQL = """
WITH t AS (SELECT file_name, line_no, line,
                  regexp_replace(regexp_replace(line, '\\r$', ''), ',+$', '') AS trimmed
           FROM store_feed),
p AS (SELECT file_name, line_no, line,
             CASE WHEN trimmed = '' THEN []::VARCHAR[] ELSE string_split(trimmed, ',') END AS f
      FROM t),
r AS (SELECT *, len(f) AS n_fields, coalesce(f[1] = 'Store', false) AS is_header FROM p)
"""

STORE_FEED_SALES_SQL = _FEED_SQL + """
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS store, TRY_CAST(f[2] AS BIGINT) AS dept,
       f[3] AS date, TRY_CAST(f[4] AS DOUBLE) AS weekly_sales,
       CASE WHEN upper(f[5]) = 'TRUE' THEN true WHEN upper(f[5]) = 'FALSE' THEN false END
         AS is_holiday
FROM r WHERE NOT is_header AND n_fields = 5
"""

STORE_FEED_FEATURES_SQL = _FEED_SQL + """
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS store, f[2] AS date,
       TRY_CAST(f[3] AS DOUBLE) AS temperature, TRY_CAST(f[4] AS DOUBLE) AS fuel_price,
       TRY_CAST(f[5] AS DOUBLE) AS markdown1, TRY_CAST(f[6] AS DOUBLE) AS markdown2,
       TRY_CAST(f[7] AS DOUBLE) AS markdown3, TRY_CAST(f[8] AS DOUBLE) AS markdown4,
       TRY_CAST(f[9] AS DOUBLE) AS markdown5, TRY_CAST(f[10] AS DOUBLE) AS cpi,
       TRY_CAST(f[11] AS DOUBLE) AS unemployment,
       CASE WHEN upper(f[12]) = 'TRUE' THEN true WHEN upper(f[12]) = 'FALSE' THEN false END
         AS is_holiday
FROM r WHERE NOT is_header AND n_fields = 12
"""

STORE_FEED_REJECTS_SQL = _FEED_SQL + """
SELECT file_name, line_no, line, n_fields::INTEGER AS n_fields
FROM r WHERE NOT is_header AND n_fields NOT IN (5, 12)
"""

SALES_FUEL_REPORT_SQL = _FEED_SQL + """,
sales AS (SELECT f[1] AS store, f[3] AS date, TRY_CAST(f[4] AS DOUBLE) AS v
          FROM r WHERE NOT is_header AND n_fields = 5),
feat AS (SELECT f[1] AS store, f[2] AS date, max(TRY_CAST(f[4] AS DOUBLE)) AS price
         FROM r WHERE NOT is_header AND n_fields = 12 GROUP BY f[1], f[2])
SELECT s.store, s.date, avg(v) AS avg, min(v) AS min, max(v) AS max
FROM sales s JOIN feat USING (store, date)
WHERE v IS NOT NULL AND price > 3.0
GROUP BY s.store, s.date
"""

# ------------------------------------------------------------ operators


def fuel_prices(features: DataFrame, store: str = "store", week: str = "week",
                price: str = "fuel_price") -> DataFrame:
    """``store, week, fuel_price``: greatest non-null price per key; all-null keys vanish."""
    return (features.where(F.col(price).isNotNull())
            .groupBy(F.col(store).alias("store"), F.col(week).alias("week"))
            .agg(F.max(price).alias("fuel_price")))


def attach_fuel_price(sales: DataFrame, features: DataFrame, broadcast: bool = False,
                      max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each sale with the one fuel price of its ``(store, week)``; sales without one drop.

    ``broadcast=False`` is the repartition join (both sides shuffled on the
    key); ``broadcast=True`` sends the resolved prices to every task after a
    count proves they hold at most ``max_rows`` rows, else falls back.
    """
    prices = fuel_prices(features)
    if broadcast:
        prices, _ = checked_broadcast(prices, max_rows)
    return sales.join(prices, ["store", "week"])


def sales_stats(sales: DataFrame, prices: DataFrame, min_price: float = 3.0,
                sales_col: str = "weekly_sales") -> DataFrame:
    """``store, week, avg, min, max`` of sales whose week's fuel price exceeds ``min_price``.

    ``prices`` has one row per ``(store, week)``. Sales are reduced to one row
    per key, partly before any shuffle, and only then meet the prices, so a
    busy store week costs no more than another. Keys without a price drop out.
    """
    high = prices.where(F.col("fuel_price") > F.lit(min_price)).select("store", "week")
    stats = (sales.where(F.col(sales_col).isNotNull()).groupBy("store", "week")
             .agg(F.avg(sales_col).alias("avg"), F.min(sales_col).alias("min"),
                  F.max(sales_col).alias("max")))
    return stats.join(high, ["store", "week"])


def sales_stats_shuffle(sales: DataFrame, features: DataFrame, min_price: float = 3.0
                        ) -> DataFrame:
    """Repartition-join form: both sides shuffled on ``(store, week)``."""
    return sales_stats(sales, fuel_prices(features), min_price)


def sales_stats_broadcast(sales: DataFrame, features: DataFrame, min_price: float = 3.0,
                          max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-join form: the resolved fuel prices are sent to every task.

    The price table is counted first and broadcast only when it holds at most
    ``max_rows`` rows; a larger one falls back to the shuffle join.
    """
    prices = fuel_prices(features).where(F.col("fuel_price") > F.lit(min_price))
    prices, _ = checked_broadcast(prices, max_rows)
    return sales_stats(sales, prices, min_price)


def missing_feature_sales(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Per store: sales rows whose ``(store, week)`` has no feature row at all."""
    keys = features.select("store", "week").distinct()
    unmatched = sales.join(keys, ["store", "week"], "left_anti")
    return unmatched.groupBy("store").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_distinct("week").alias("n_weeks"),
                                          F.sum("weekly_sales").alias("total_sales"))


def feed_sales_stats(feed: DataFrame, min_price: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Statistics from the raw mixed feed, and the set-aside lines.

    Store and date are exact text from the lines. Returns ``(stats, rejects)``.
    """
    parsed = with_feed_fields(feed)
    sales = parsed.where(~F.col("is_header") & (F.col("n_fields") == 5)).select(
        F.get("fields", 0).alias("store"), F.get("fields", 2).alias("week"),
        decimal_number(F.get("fields", 3)).alias("weekly_sales"))
    features = parsed.where(~F.col("is_header") & (F.col("n_fields") == 12)).select(
        F.get("fields", 0).alias("store"), F.get("fields", 1).alias("week"),
        decimal_number(F.get("fields", 3)).alias("fuel_price"))
    stats = sales_stats(sales, fuel_prices(features), min_price)
    return stats.withColumnRenamed("week", "date"), feed_rejects(parsed)


# ------------------------------------------------------------ jobs

def _read_feed(spark: SparkSession, input_path: str) -> DataFrame:
    if input_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(input_path)
    return read_feed_files(spark, input_path)


def sales_fuel_report_job(spark: SparkSession, input_path: str, output_dir: str,
                          min_price: float = 3.0,
                          report: Callable[[str], None] = print) -> DataFrame:
    """Whole job on the raw feed: route lines, join sales to fuel prices, report.

    Writes one labelled line per store and date to ``output_dir/report`` and
    the set-aside lines to ``output_dir/rejects``, replacing earlier output,
    and reports how many lines were set aside. ``input_path`` is a folder of
    raw feed files or a feed table.
    """
    stats, rejects = feed_sales_stats(_read_feed(spark, input_path), min_price)
    stats = checkpointed(stats)
    line = F.concat_ws("\t", F.col("store"), F.col("date"),
                       format_stats([("avg", "avg"), ("min", "min"), ("max", "max")]))
    write_lines(stats, line, f"{output_dir}/report", mode="overwrite")
    rejects.write.mode("overwrite").parquet(f"{output_dir}/rejects")
    n_rejects = spark.read.parquet(f"{output_dir}/rejects").count()
    report(f"set aside {n_rejects} lines that are neither headers, sales nor features")
    return stats


def sales_stats_small_side_job(spark: SparkSession, sales_path: str, features_path: str,
                               min_price: float = 3.0) -> DataFrame:
    """The fuel join with the small store-features file given as its own argument."""
    return sales_stats_broadcast(spark.read.parquet(sales_path), spark.read.parquet(features_path),
                                 min_price)


# ------------------------------------------------------------ queries

def sales_stats_high_fuel(spark: SparkSession, tables: str, min_price: float = 3.0) -> DataFrame:
    """Mean, min and max weekly sales per store and week where fuel cost above 3."""
    return sales_stats_shuffle(read_table(spark, tables, "weekly_sales"),
                               read_table(spark, tables, "store_features"), min_price)


def sales_stats_high_fuel_small_side(spark: SparkSession, tables: str,
                                     min_price: float = 3.0) -> DataFrame:
    """The same statistics with the fuel prices broadcast after a size check."""
    return sales_stats_small_side_job(spark, table_path(tables, "weekly_sales"),
                                      table_path(tables, "store_features"), min_price)


def store_week_fuel_price(spark: SparkSession, tables: str) -> DataFrame:
    """One fuel price per store and week, with the number of rows and distinct prices."""
    features = read_table(spark, tables, "store_features")
    return (features.groupBy("store", "week")
            .agg(F.max("fuel_price").alias("fuel_price"), F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("fuel_price").alias("n_prices"))
            .where(F.col("fuel_price").isNotNull()))


def sales_missing_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per store, sales rows whose store and week have no feature row."""
    return missing_feature_sales(read_table(spark, tables, "weekly_sales"),
                                 read_table(spark, tables, "store_features"))


def store_feed_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Typed sales rows parsed from the raw feed."""
    return split_mixed_records(read_table(spark, tables, "store_feed"))["sales"]


def store_feed_features(spark: SparkSession, tables: str) -> DataFrame:
    """Typed store-feature rows parsed from the raw feed."""
    return split_mixed_records(read_table(spark, tables, "store_feed"))["features"]


def store_feed_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Raw feed lines that are neither headers, sales nor features, with field counts."""
    return split_mixed_records(read_table(spark, tables, "store_feed"))["rejects"]


def sales_fuel_report(spark: SparkSession, tables: str, min_price: float = 3.0) -> DataFrame:
    """The whole feed job over the feed table, written to a fresh output folder."""
    return sales_fuel_report_job(spark, table_path(tables, "store_feed"),
                                 new_output_dir(spark, "sales-fuel"), min_price)
