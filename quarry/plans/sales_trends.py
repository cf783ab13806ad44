"""Weekly sales over time: comparison with the year before, and forecasts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpointed, read_table

STORE_SALES_YEAR_OVER_YEAR_SQL = """
WITH t AS (SELECT store, week, round(sum(weekly_sales), 2) AS total FROM weekly_sales
           WHERE weekly_sales IS NOT NULL GROUP BY store, week)
SELECT a.store, a.week, a.total, b.total AS total_last_year,
       (a.total - b.total) * 100 / nullif(b.total, 0) AS change_percent
FROM t a LEFT JOIN t b ON b.store = a.store AND try_cast(b.week AS DATE) + 364 = try_cast(a.week AS DATE)
"""

# Means of few sales are drawn towards the overall mean as if this many more rows had it.
_MEAN_ROWS = 5
CONDITIONS = ["temperature", "fuel_price", "cpi", "unemployment"]


def year_over_year(sales: DataFrame, days: int = 364) -> DataFrame:
    """``store, week, total, total_last_year, change_percent`` for each store and week with sales.

    Weeks are matched by date, so a missing one shifts nothing. A week that is
    not a ``YYYY-MM-DD`` date has no earlier one. Null sales are left out.
    """
    totals = checkpointed(sales.where("weekly_sales is not null").groupBy("store", "week")
                          .agg(F.round(F.sum("weekly_sales"), 2).alias("total")))
    day = F.when(F.col("week").rlike(r"\A\d{4}-\d\d-\d\d\z"), F.col("week").try_cast("date"))
    later = totals.where(day.isNotNull()).select(
        "store", F.date_add(day, days).cast("string").alias("week"), F.col("total").alias("total_last_year"))
    change = F.try_divide((F.col("total") - F.col("total_last_year")) * 100, F.col("total_last_year"))
    return totals.join(later, ["store", "week"], "left").select(
        "store", "week", "total", "total_last_year", change.alias("change_percent"))


def forecast_sales(sales: DataFrame, features: DataFrame, cutoff: str) -> DataFrame:
    """``store, dept, week, weekly_sales, prediction`` for every sale after the week ``cutoff``.

    A linear regression on the sales up to ``cutoff`` combines what is usual for
    the store and department, for the department, and for the department in
    that week of the year, with the holiday flag and the store's conditions. Unknown
    stores, departments and conditions take the overall mean. Null sales are left
    out, and repeated rows stay. Without past sales every prediction is 0.
    """
    sales = sales.where("weekly_sales is not null").select("store", "dept", "week", "weekly_sales", "is_holiday")
    season = F.coalesce(F.weekofyear(F.col("week").try_cast("date")), F.lit(0))
    past = sales.where(F.col("week") <= cutoff).withColumn("season", season)
    later = sales.where(F.col("week") > cutoff).withColumn("season", season)
    mean = past.agg(F.avg("weekly_sales")).first()[0]
    if mean is None:
        return later.select("store", "dept", "week", "weekly_sales", F.lit(0.0).alias("prediction"))
    levels = {"store_dept": ["store", "dept"], "dept_level": ["dept"], "dept_season": ["dept", "season"]}
    sums = {name: checkpointed(past.groupBy(*by).agg(F.sum("weekly_sales").alias("_sum"), F.count("*").alias("_n")))
            for name, by in levels.items()}
    weeks = checkpointed(features.groupBy("store", "week").agg(*[F.avg(c).alias(c) for c in CONDITIONS]))
    means = weeks.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in CONDITIONS]).first().asDict()

    def described(rows: DataFrame, own: int) -> DataFrame:
        """Adds the features. Rows that the means hold themselves (``own`` = 1) are taken out of them."""
        for name, by in levels.items():
            usual = ((F.col("_sum") - own * F.col("weekly_sales") + _MEAN_ROWS * mean)
                     / (F.col("_n") - own + _MEAN_ROWS))
            rows = rows.join(sums[name], by, "left").withColumn(name, usual).drop("_sum", "_n")
        rows = rows.join(weeks, ["store", "week"], "left").fillna(means | dict.fromkeys(levels, mean))
        return rows.withColumn("holiday", F.coalesce(F.col("is_holiday").cast("double"), F.lit(0.0)))

    columns = VectorAssembler(inputCols=[*levels, "holiday", *CONDITIONS], outputCol="features")
    model = LinearRegression(labelCol="weekly_sales", regParam=0.01).fit(columns.transform(described(past, own=1)))
    return model.transform(columns.transform(described(later, own=0))).select(
        "store", "dept", "week", "weekly_sales", "prediction")


def store_sales_year_over_year(spark: SparkSession, tables: str) -> DataFrame:
    """Each store's weekly sales next to those of the same week one year earlier."""
    return year_over_year(read_table(spark, tables, "weekly_sales"))


def weekly_sales_forecast(spark: SparkSession, tables: str, cutoff: str = "2012-08-03") -> DataFrame:
    """Predicted sales of every store and department in the weeks after ``cutoff``."""
    return forecast_sales(read_table(spark, tables, "weekly_sales"),
                          read_table(spark, tables, "store_features"), cutoff)
