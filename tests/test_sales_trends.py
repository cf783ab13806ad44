"""Year-over-year comparison and forecasts of weekly sales."""

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import sales_trends as trends
from tests.oracle import assert_matches_sql

SALES = "store long, dept long, week string, weekly_sales double, is_holiday boolean"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_year_over_year_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(trends.store_sales_year_over_year(spark, tables), tables,
                       trends.STORE_SALES_YEAR_OVER_YEAR_SQL)


def test_missing_weeks_and_odd_dates(spark):
    rows = spark.createDataFrame([
        (1, 1, "2011-02-04", 50.0, False), (1, 2, "2011-02-04", -10.0, False), (1, 1, "2012-02-03", 60.0, False),
        (1, 1, "2012-02-10", 9.0, False), (1, 1, "2010-02-05", 0.0, False), (1, 1, "soon", 1.0, False),
        (1, 1, "2012-02-03\n", 2.0, False), (2, 1, "2012-02-03", None, False)], SALES)
    got = {r.week: tuple(r)[2:] for r in trends.year_over_year(rows).collect()}
    assert got == {"2011-02-04": (40.0, 0.0, None), "2012-02-03": (60.0, 40.0, 50.0),
                   "2012-02-10": (9.0, None, None), "2010-02-05": (0.0, None, None), "soon": (1.0, None, None),
                   "2012-02-03\n": (2.0, None, None)}


def test_forecast_beats_the_mean(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rows = trends.weekly_sales_forecast(spark, tables).collect()
    sales = spark.read.parquet(f"{tables}/weekly_sales.parquet").where("weekly_sales is not null")
    assert len(rows) == sales.where("week > '2012-08-03'").count()
    mean = sales.where("week <= '2012-08-03'").agg(F.avg("weekly_sales")).first()[0]
    error = math.sqrt(sum((r.prediction - r.weekly_sales) ** 2 for r in rows) / len(rows))
    naive = math.sqrt(sum((mean - r.weekly_sales) ** 2 for r in rows) / len(rows))
    assert error <= naive * 1.05, (error, naive)


def test_later_sales_do_not_reach_predictions(spark, odd):
    sales = spark.read.parquet(f"{odd}/weekly_sales.parquet")
    features = spark.read.parquet(f"{odd}/store_features.parquet")
    changed = sales.withColumn("weekly_sales", F.when(F.col("week") > "2012-08-03", F.col("weekly_sales") * 3 + 1)
                               .otherwise(F.col("weekly_sales")))
    new = spark.createDataFrame([(999, 999, "2012-09-07", 5.0, None), (999, 999, "never", 5.0, None)], SALES)

    def predictions(df):
        rows = trends.forecast_sales(df.select(*new.columns).union(new), features, "2012-08-03").collect()
        return sorted((r.store, r.dept, r.week, round(r.prediction, 3)) for r in rows)

    assert predictions(sales) == predictions(changed)
    assert trends.forecast_sales(new, features, "2012-08-03").select("prediction").distinct().collect() == [(0.0,)]
