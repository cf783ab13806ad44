"""Sales and feed jobs against reference SQL, plus hand-worked join cases."""

from __future__ import annotations

import pytest

from quarry.plans import sales
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("sales_stats_high_fuel", sales.SALES_STATS_HIGH_FUEL_SQL),
    ("sales_stats_high_fuel_small_side", sales.SALES_STATS_HIGH_FUEL_SQL),
    ("store_week_fuel_price", sales.STORE_WEEK_FUEL_PRICE_SQL),
    ("sales_missing_features", sales.SALES_MISSING_FEATURES_SQL),
    ("store_feed_sales", sales.STORE_FEED_SALES_SQL),
    ("store_feed_features", sales.STORE_FEED_FEATURES_SQL),
    ("store_feed_rejects", sales.STORE_FEED_REJECTS_SQL),
    ("sales_fuel_report", sales.SALES_FUEL_REPORT_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sales_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(sales, name)(spark, tables), tables, sql)


def test_fuel_join_hand_worked(spark):
    s = spark.createDataFrame(
        [(1, "w", 100.0), (1, "w", 300.0), (2, "w", 50.0), (3, "w", -5.0), (3, "w", -1.0),
         (4, "w", 70.0), (1, "w", None)],
        "store long, week string, weekly_sales double")
    f = spark.createDataFrame(
        [(1, "w", 3.5), (1, "w", 2.0), (2, "w", 3.0), (3, "w", 4.0), (5, "w", 3.2), (6, "w", None)],
        "store long, week string, fuel_price double")
    want = {(1, "w", 200.0, 100.0, 300.0), (3, "w", -3.0, -5.0, -1.0)}
    for form in (sales.sales_stats_shuffle, sales.sales_stats_broadcast):
        assert {tuple(r) for r in form(s, f).collect()} == want


def test_broadcast_form_plans_a_broadcast_join(spark, sf01):
    df = sales.sales_stats_high_fuel_small_side(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_feed_field_rules(spark):
    # Feed lines made up for the test, malformed on purpose: padding commas, a quoted comma,
    # a carriage return, an empty line and a repeated header.
    rows = [("f", 1, "Store,Dept,Date,Weekly_Sales,IsHoliday"), ("f", 2, "1,2,2010-02-05,NA,true\r"),
            ("f", 3, "1,2,2010-02-05,5.5,FALSE,,"), ("f", 4, ""), ("f", 5, '1,"2,3",x,4,5,6'),
            ("f", 6, "Store,x")]
    feed = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    routed = sales.split_mixed_records(feed)
    got = sorted(tuple(r) for r in routed["sales"].collect())
    assert got == [("f", 2, 1, 2, "2010-02-05", None, True), ("f", 3, 1, 2, "2010-02-05", 5.5, False)]
    rejects = sorted((r.line_no, r.n_fields) for r in routed["rejects"].collect())
    assert rejects == [(4, 0), (5, 7)]
