"""Tables stored as folders, odd numbers and names, and very large degrees of freedom."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.ml import chi2_survival
from quarry.plans.graph import bfs_job
from quarry.sources.delimited import decimal_number
from quarry.streaming import jobs


@pytest.mark.parametrize("query,table,keys", [
    (jobs.streaming_bank_totals, "bank_accounts", ["bank_name", "n"]),
    (jobs.windowed_bank_stats, "bank_accounts", ["bank_name", "count"]),
    (jobs.running_word_counts, "corpus_lines", ["word", "count"]),
    (jobs.word_count_batch_snapshots, "corpus_lines", ["word", "count"])])
def test_streams_read_a_table_stored_as_a_folder(spark, sf001, scratch, query, table, keys):
    spark.read.parquet(f"{sf001}/{table}.parquet").repartition(70).write.parquet(
        f"{scratch}/{table}.parquet")
    one, many = (sorted(map(str, query(spark, tables).select(*keys).collect()))
                 for tables in (sf001, scratch))
    assert one == many and one


def test_only_decimal_text_is_a_number(spark):
    texts = ["12.5", " -3 ", ".5", "1e3", "12.5d", "NaN", "Infinity", "NA", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(decimal_number(F.col("t"))).collect()] == [
        12.5, -3.0, 0.5, 1000.0, None, None, None, None, None, None]


def test_names_with_semicolons_stay_whole(spark, scratch):
    lines = ["a\tb;c d", "b;c\te"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/in")
    got = {r.id: r.distance for r in bfs_job(spark, f"{scratch}/in", f"{scratch}/out", "a").collect()}
    assert got["b;c"] == 1
    again = bfs_job(spark, f"{scratch}/out", f"{scratch}/again", "a", own_output=True)
    assert {r.id: r.distance for r in again.collect()} == got


@pytest.mark.parametrize("dof", [199_999, 200_000, 10**7, 10**10])
def test_survival_at_many_degrees_of_freedom(dof):
    assert abs(chi2_survival(dof, dof) - 0.5) < 2e-3
    assert abs(chi2_survival(dof + 2 * (2 * dof) ** 0.5, dof) - 0.02275) < 2e-3
