"""Review jobs against reference SQL, approximate jobs against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.functions.text import mean_word_length, median_word_length
from quarry.plans import reviews
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("name,sql", [
    ("user_star_counts", reviews.USER_STAR_COUNTS_SQL),
    ("five_star_counts", reviews.FIVE_STAR_COUNTS_SQL),
    ("five_star_counts_all_users", reviews.FIVE_STAR_COUNTS_ALL_USERS_SQL),
    ("five_star_share", reviews.FIVE_STAR_SHARE_SQL),
    ("five_star_share_of_reviews", reviews.FIVE_STAR_SHARE_OF_REVIEWS_SQL),
    ("takeout_businesses", reviews.TAKEOUT_BUSINESSES_SQL),
    ("takeout_business_stars", reviews.TAKEOUT_BUSINESS_STARS_SQL),
    ("takeout_menu_review_stars", reviews.TAKEOUT_MENU_REVIEW_STARS_SQL),
    ("city_month_stars", reviews.CITY_MONTH_STARS_SQL),
    ("reviews_by_word_length", reviews.REVIEWS_BY_WORD_LENGTH_SQL),
    ("review_word_lengths", reviews.REVIEW_WORD_LENGTHS_SQL),
    ("word_length_correlation", reviews.WORD_LENGTH_CORRELATION_SQL),
    ("star_summary", reviews.STAR_SUMMARY_SQL),
    ("reviews_by_funniness", reviews.REVIEWS_BY_FUNNINESS_SQL),
    ("businesses_with_review_and_photo", reviews.BUSINESSES_WITH_REVIEW_AND_PHOTO_SQL),
    ("review_business_photo_rows", reviews.REVIEW_BUSINESS_PHOTO_ROWS_SQL),
    ("reviews_with_reviewers", reviews.REVIEWS_WITH_REVIEWERS_SQL),
    ("dangling_review_references", reviews.DANGLING_REVIEW_REFERENCES_SQL),
    ("business_top_review_terms", reviews.BUSINESS_TOP_REVIEW_TERMS_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(reviews, name)(spark, tables), tables, sql)


@pytest.mark.parametrize("name", ["reviews_by_word_length", "reviews_by_funniness"])
def test_rankings_are_sorted_descending_nulls_last(spark, sf01, name):
    values = [r[-1] for r in getattr(reviews, name)(spark, sf01).collect()]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert all(v is None for v in values[len(present):])


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_reviewers_within_five_percent(spark, data_root, scale):
    odd = os.path.join(data_root, scale)
    got = {r.city: r.est_users for r in reviews.approx_distinct_reviewers_per_city(spark, odd).collect()}
    _, exact = duckdb_rows(odd, """SELECT b.city, count(DISTINCT r.user_id) FROM reviews r
                                  JOIN businesses b USING (business_id) GROUP BY b.city""")
    assert len(got) == len(exact)
    for city, n in exact:
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_word_length_quantiles_within_rank_tolerance(spark, data_root, folder):
    sf01 = os.path.join(data_root, folder)
    got = reviews.approx_word_length_quantiles(spark, sf01).collect()
    measured = (reviews.with_word_lengths(spark.read.parquet(sf01 + "/reviews.parquet"))
                .where(F.col("text").isNotNull()).select("stars", "avg_word_length").collect())
    by_star = {}
    for r in measured:
        by_star.setdefault(r.stars, []).append(r.avg_word_length)
    assert {r.stars for r in got} == set(by_star)
    for r in got:
        vals = sorted(by_star[r.stars])
        n = len(vals)
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_word_lengths_hand_worked(spark):
    df = spark.createDataFrame([("a bb  cccc",), ("",), (None,), ("x\ny z",)], "text string")
    rows = df.select(mean_word_length("text").alias("m"), median_word_length("text").alias("d")).collect()
    assert (rows[0].m, rows[0].d) == (1.75, 1.5)
    assert (rows[1].m, rows[1].d) == (0.0, 0.0)
    assert (rows[2].m, rows[2].d) == (None, None)
    assert (rows[3].m, rows[3].d) == (2.0, 2.0)


def test_udfs_agree_with_native_expressions(spark, sf01):
    review = spark.read.parquet(sf01 + "/reviews.parquet").select("review_id", "text")
    native = reviews.with_word_lengths(review).select("review_id", "avg_word_length",
                                                      "median_word_length")
    via_udf = udfs.apply_struct_udf(review, udfs.word_length_stats_batch, udfs.WORD_LENGTH_STATS,
                                    "text").drop("text")
    a = {r.review_id: (r.avg_word_length, r.median_word_length) for r in native.collect()}
    b = {r.review_id: (r.avg_word_length, r.median_word_length) for r in via_udf.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or math.isclose(x, y)
    udfs.register_word_length_udf(spark, "word_len_avg")
    review.createOrReplaceTempView("udf_reviews")
    sql = spark.sql("SELECT review_id, word_len_avg(text) AS m FROM udf_reviews").collect()
    for r in sql:
        assert (r.m is None and a[r.review_id][0] is None) or math.isclose(r.m, a[r.review_id][0])


def test_share_hand_worked(spark):
    counts = spark.createDataFrame([("u1", 5, 3), ("u2", 5, 1)], "user_id string, stars long, starcount long")
    by_stars = {r.user_id: (r.total, r.percent) for r in reviews.with_share(counts, "stars").collect()}
    assert by_stars == {"u1": (10, 30.0), "u2": (10, 10.0)}
    by_count = {r.user_id: (r.total, r.percent) for r in reviews.with_share(counts, "starcount").collect()}
    assert by_count == {"u1": (4, 75.0), "u2": (4, 25.0)}


@pytest.mark.parametrize("name", ["review_sql_report", "review_dataframe_report"])
def test_whole_review_jobs_write_every_output(spark, sf01, name):
    rows = {r.output: r.rows for r in getattr(reviews, name)(spark, sf01).collect()}
    assert len(rows) >= 4 and all(v > 0 for v in rows.values())


def test_city_month_pivot_agrees_with_city_month_averages(spark, sf01):
    pivot = reviews.city_month_pivot_table(spark, sf01).collect()
    flat = {(r.city, r.month): r.avg_stars for r in reviews.city_month_stars(spark, sf01).collect()}
    cells = {}
    for row in pivot:
        for month, value in row.asDict().items():
            if month != "city" and value is not None:
                cells[(row.city, month)] = value
    assert cells.keys() == flat.keys()
    assert all(math.isclose(cells[k], flat[k]) for k in flat)
