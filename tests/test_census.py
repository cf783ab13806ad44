"""Census classification jobs: reference SQL, exact chi-squared, sampling and quality laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import census
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("name,sql", [
    ("class_counts", census.CLASS_COUNTS_SQL),
    ("index_categoricals", census.INDEX_CATEGORICALS_SQL),
    ("naive_bayes_model", census.NAIVE_BAYES_MODEL_SQL),
    ("evaluate_binary", census.EVALUATE_BINARY_SQL),
    ("confusion_matrix", census.CONFUSION_MATRIX_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_census_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(census, name)(spark, tables), tables, sql)


def test_feature_columns_follow_table_order(spark, sf01):
    df = spark.read.parquet(sf01 + "/census_income.parquet").drop("instance_weight")
    assert ml.feature_columns(df) == (census.CENSUS_STRING_FEATURES, census.CENSUS_INTEGER_FEATURES)


def test_chi2_survival_known_values():
    # Upper tails of the chi-squared distribution at well-known points.
    assert math.isclose(ml.chi2_survival(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(ml.chi2_survival(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(ml.chi2_survival(2.0, 2), math.exp(-1.0), rel_tol=1e-12)
    assert ml.chi2_survival(0.0, 3) == 1.0 and ml.chi2_survival(5.0, 0) == 1.0


def test_chi2_statistics_match_a_direct_count(spark, sf01):
    got = {r.feature: r for r in census.select_features_chi2(spark, sf01).collect()}
    assert len(got) == 40 and sum(r.selected for r in got.values()) == 35
    for feature in ("sex", "education", "age"):
        _, cells = duckdb_rows(sf01, f"""
            SELECT "{feature}"::VARCHAR, contains(income, '+') AS pos, count(*) FROM census_income
            WHERE dataset = 'train' GROUP BY ALL""")
        rows, cols, total = {}, {}, 0
        for v, y, n in cells:
            rows[v] = rows.get(v, 0) + n
            cols[y] = cols.get(y, 0) + n
            total += n
        obs = {(v, y): n for v, y, n in cells}
        stat = sum((obs.get((v, y), 0) - rows[v] * cols[y] / total) ** 2 / (rows[v] * cols[y] / total)
                   for v in rows for y in cols)
        assert math.isclose(got[feature].statistic, stat, rel_tol=1e-9)
        assert got[feature].dof == len(rows) - 1
    ranked = sorted(got.values(), key=lambda r: (r.p_value, -r.statistic, r.position))
    assert {r.feature for r in ranked[:35]} == {f for f, r in got.items() if r.selected}


def test_balance_classes_is_repeatable_and_near_the_rate(spark, sf01):
    a = census.balance_classes(spark, sf01)
    b = census.balance_classes(spark, sf01)
    rows_a, rows_b = sorted(map(tuple, a.collect()), key=repr), sorted(map(tuple, b.collect()), key=repr)
    assert rows_a == rows_b
    _, [(pos, neg)] = duckdb_rows(sf01, """SELECT count(*) FILTER (WHERE contains(income, '+')),
        count(*) FILTER (WHERE contains(income, '-') AND NOT contains(income, '+'))
        FROM census_income WHERE dataset = 'train'""")
    kept_pos = a.where(F.col("income").contains("+")).count()
    kept_neg = a.count() - kept_pos
    target = min(1.0, pos / neg) * neg
    assert kept_pos == pos
    assert abs(kept_neg - target) <= max(0.05, 3 / math.sqrt(target)) * target


def test_naive_bayes_hand_worked(spark):
    df = spark.createDataFrame([(2.0, 0.0, 0.0), (1.0, 1.0, 0.0), (0.0, 3.0, 1.0)], "a double, b double, label double")
    vec = ml.VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    params = ml.naive_bayes_parameters(ml.naive_bayes(1.0).fit(vec), spark).collect()
    got = {(r.label, r.position): (math.exp(r.log_prior), math.exp(r.log_prob)) for r in params}
    assert math.isclose(got[(0.0, 0)][0], 0.6) and math.isclose(got[(1.0, 0)][0], 0.4)
    assert math.isclose(got[(0.0, 0)][1], 2 / 3) and math.isclose(got[(0.0, 1)][1], 1 / 3)
    assert math.isclose(got[(1.0, 0)][1], 0.2) and math.isclose(got[(1.0, 1)][1], 0.8)


def test_evaluation_hand_worked(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0), (0.0, 0.0), (0.0, 1.0)]
    preds = spark.createDataFrame(rows, "label double, prediction double")
    q = ml.evaluate_binary(preds).collect()[0]
    assert (q.auc, q.error) == (0.625, 0.375) and math.isclose(q.accuracy, 2 / 3)
    cm = {r.prediction: (r.label_0, r.label_1) for r in ml.confusion_matrix(preds).collect()}
    assert cm == {0.0: (1, 1), 1.0: (1, 3)}


def _balanced_accuracy(rows):
    tp = sum(1 for r in rows if r.label == 1 and r.prediction == 1)
    tn = sum(1 for r in rows if r.label == 0 and r.prediction == 0)
    pos = sum(1 for r in rows if r.label == 1)
    return (tp / pos + tn / (len(rows) - pos)) / 2, pos


@pytest.mark.parametrize("name,floor", [("decision_tree_classifier", 0.70),
                                        ("random_forest_classifier", 0.70),
                                        ("income_classifier", 0.55)])
def test_classifier_quality_on_held_out_rows(spark, data_root, name, floor):
    rows = getattr(census, name)(spark, os.path.join(data_root, "sf0.1")).collect()
    score, pos = _balanced_accuracy(rows)
    assert pos >= 100 and score >= floor, (score, pos)


def test_forest_trains_after_graph_search_in_one_session(spark, sf01):
    # Several jobs share one session; a search and a size-checked broadcast join run first.
    from quarry.plans import graph, sales
    graph.bfs_distances(spark, sf01).collect()
    sales.sales_stats_high_fuel_small_side(spark, sf01).collect()
    rows = census.random_forest_classifier(spark, sf01).collect()
    assert rows and {r.prediction for r in rows} <= {0.0, 1.0}
