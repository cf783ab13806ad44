"""Values and names that raw files may hold: line breaks, plus signs, no rows at all."""

import os

import pytest

from quarry.plans.census import profile_columns, weighted_shares
from quarry.plans.corpus import tfidf_text_files_job
from quarry.plans.graph import bfs_job
from quarry.plans.reviews import business_overview_job
from quarry.sources.delimited import ACCOUNT_SCHEMA, read_accounts, write_accounts
from quarry.sources.text import read_text_corpus


@pytest.mark.parametrize("breaks", ["\r\n", "\r", "\n"])
def test_line_breaks_in_the_first_record_of_a_file(spark, scratch, breaks):
    rows = [(f"a{breaks}b", "x", 1.0, "c,d", f'"{breaks}', None, ""), *[("n", "m", float(i), *"abcd") for i in range(5)]]
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA).coalesce(1)
    write_accounts(df, f"{scratch}/out")
    assert sorted(map(repr, read_accounts(spark, f"{scratch}/out").collect())) == sorted(map(repr, df.collect()))


def test_node_names_with_carriage_returns(spark, scratch):
    lines = [("v0\tb\rc x\\n",), ("b\rc\tv9",)]
    spark.createDataFrame(lines, "line string").write.parquet(f"{scratch}/in.parquet")
    got = bfs_job(spark, f"{scratch}/in.parquet", f"{scratch}/out")
    assert {tuple(r) for r in got.collect()} == {("v0", 0), ("b\rc", 1), ("x\\n", 1), ("v9", 2)}


def test_text_files_keep_their_names(spark, scratch):
    os.mkdir(f"{scratch}/in")
    texts = {"a+b.txt": "one Two\rtwo\r\n", "50%25 é (1)": "one's", "empty": ""}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    assert {r.doc for r in read_text_corpus(spark, f"{scratch}/in").collect()} == {"a+b.txt", "50%25 é (1)"}
    got = {(r.doc, r.term): r.tfidf for r in tfidf_text_files_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    log3 = 1.0986122886681098
    assert got == pytest.approx({("a+b.txt", "one"): log3 / 3, ("a+b.txt", "two"): 2 * log3 / 3,
                                 ("50%25 é (1)", "ones"): log3})


def test_business_overview_of_empty_tables(spark, scratch):
    one = spark.createDataFrame([("b", "Name", "City")], "business_id string, name string, city string")
    for name, df in (("businesses", one), ("reviews", one.limit(0)), ("photos", one.limit(0))):
        df.write.json(f"{scratch}/{name}.json")
    row = business_overview_job(spark, scratch, f"{scratch}/out").first()
    assert (row.business_id, row.n_reviews, row.n_photos, row.avg_stars) == ("b", 0, 0, None)


def test_column_kinds_may_differ_between_files(spark, scratch):
    for name, values in (("a", ["1, x", "+2.0, y", "1.0, x"]), ("b", ["1e5,-.5", "NaN, 7.", ",7"])):
        spark.createDataFrame([(v,) for v in values], "value string").write.text(f"{scratch}/{name}")
    got = profile_columns(spark, {n: f"{scratch}/{n}" for n in "ab"}, ["c1", "c2"])
    assert {tuple(r) for r in got.collect()} == {
        ("a", "c1", "number", 2, 1.0, 2.0, 4 / 3), ("a", "c2", "text", 2, None, None, None),
        ("b", "c1", "text", 2, None, None, None), ("b", "c2", "number", 2, -0.5, 7.0, 4.5)}


def test_subtotals_and_nulls_of_the_data(spark):
    rows = spark.createDataFrame([("x", "f", 2.0, " 50000+."), (None, "f", 1.0, " - 50000."), ("y", "m", 0.0, "-")],
                                 "education string, sex string, instance_weight double, income string")
    got = [tuple(r) for r in weighted_shares(rows, ["education", "sex"]).collect()]
    assert sorted(got, key=repr) == sorted([
        ("x", "f", 1, 2.0, 1.0), (None, "f", 1, 1.0, 0.0), ("y", "m", 1, 0.0, None), ("x", None, 1, 2.0, 1.0),
        (None, None, 1, 1.0, 0.0), ("y", None, 1, 0.0, None), (None, "f", 2, 3.0, 2 / 3), (None, "m", 1, 0.0, None),
        (None, None, 3, 3.0, 2 / 3)], key=repr)
