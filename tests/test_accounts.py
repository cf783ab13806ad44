"""Account jobs against reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from quarry.plans import accounts
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("city_balance_stats", accounts.CITY_BALANCE_STATS_SQL),
    ("city_extreme_balances", accounts.CITY_EXTREME_BALANCES_SQL),
    ("city_balance_report", accounts.CITY_BALANCE_REPORT_SQL),
    ("bank_balance_totals", accounts.BANK_BALANCE_TOTALS_SQL),
    ("city_bank_extreme_accounts", accounts.CITY_BANK_EXTREME_ACCOUNTS_SQL),
    ("city_bank_extreme_accounts_flat", accounts.CITY_BANK_EXTREME_ACCOUNTS_FLAT_SQL),
    ("bank_account_rejects", accounts.BANK_ACCOUNT_REJECTS_SQL),
    ("bank_accounts_export", accounts.BANK_ACCOUNTS_EXPORT_SQL),
    ("bank_year_balances", accounts.BANK_YEAR_BALANCES_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_account_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(accounts, name)(spark, tables), tables, sql)


def _accounts(spark, rows):
    schema = ("account_id long, last_name string, first_name string, balance double, "
              "address string, city string, last_transaction string, bank_name string")
    return spark.createDataFrame(rows, schema)


def test_city_extremes_hand_worked(spark):
    rows = [(i, "l", "f", b, "a", c, f"01/01/{y}", "bk")
            for i, (c, y, b) in enumerate([("X", 1983, 10.0), ("X", 1983, 40.0), ("X", 1983, 40.0),
                                           ("X", 1983, 20.0), ("X", 1990, 99.0), ("Y", 1983, 5.0)])]
    got = {r.city: r for r in accounts.city_balance_table(_accounts(spark, rows), "1983").collect()}
    x, y = got["X"], got["Y"]
    assert (x.avg, x.high_1, x.high_2, x.high_3) == (27.5, 40.0, 40.0, 20.0)
    assert (x.low_1, x.low_2, x.low_3) == (10.0, 20.0, 40.0)
    assert (y.high_1, y.high_2, y.high_3, y.low_1, y.low_2) == (5.0, None, None, 5.0, None)


def test_negative_balances_are_ordinary(spark):
    rows = [(1, "l", "f", -5.0, "a", "Z", "1983", "b"), (2, "l", "f", -1.0, "a", "Z", "1983", "b")]
    row = accounts.city_balance_table(_accounts(spark, rows), "1983").collect()[0]
    assert (row.max, row.high_1, row.low_1) == (-1.0, -1.0, -5.0)


def test_export_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up account rows with commas, quotes, padding, empty text and nulls.
    rows = [(1, ' Smith, Jr ', '"Al"', 1.5, 'a "quoted", addr', '', None, 'x\\y'),
            (2, None, '', None, '\n line', 'c', '01/02/1983', '')]
    df = _accounts(spark, rows)
    accounts.write_accounts(df, scratch + "/out")
    back = accounts.read_accounts(spark, scratch + "/out").collect()
    assert sorted(map(tuple, back), key=repr) == sorted([tuple(r[1:]) for r in rows], key=repr)
