"""Plan shape of every named query: no cartesian products and no row-at-a-time Python."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from quarry.plans import accounts, reviews

# Queries whose plans may hold a vectorized Python step, and why.
ARROW_ALLOWED = {"select_features_chi2"}  # p-values over the one-row-per-feature table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scans_prune_columns_and_push_filters(spark, sf01):
    plan = _plan(accounts.city_balance_stats(spark, sf01))
    assert "ReadSchema: struct<balance:double,city:string,last_transaction:string>" in plan
    assert "IsNotNull(balance)" in plan
    plan = _plan(reviews.star_counts(spark.read.parquet(sf01 + "/reviews.parquet"), 5))
    assert "EqualTo(stars,5)" in plan
    assert "ReadSchema: struct<user_id:string,stars:bigint>" in plan
