"""Output folder rules of the jobs: replace earlier output, or refuse an existing folder."""

from __future__ import annotations

import os

import pytest

from quarry.plans import accounts, corpus, sales
from quarry.session import table_path
from quarry.sources.delimited import ACCOUNT_SCHEMA
from quarry.sources.sinks import write_json


def test_balance_report_replaces_earlier_output(spark, sf01, scratch):
    out = os.path.join(scratch, "report")
    first = sorted(map(tuple, accounts.city_balance_report_job(
        spark, table_path(sf01, "bank_accounts"), out, "1983").collect()))
    again = sorted(map(tuple, accounts.city_balance_report_job(
        spark, table_path(sf01, "bank_accounts"), out, "1983").collect()))
    assert first == again and first


def test_tfidf_and_feed_jobs_replace_earlier_output(spark, sf01, scratch):
    out = os.path.join(scratch, "tfidf")
    a = corpus.tfidf_corpus_job(spark, sf01, out).count()
    b = corpus.tfidf_corpus_job(spark, sf01, out).count()
    assert a == b > 0
    feed_out = os.path.join(scratch, "feed")
    lines = []
    x = sales.sales_fuel_report_job(spark, table_path(sf01, "store_feed"), feed_out, report=lines.append)
    y = sales.sales_fuel_report_job(spark, table_path(sf01, "store_feed"), feed_out, report=lines.append)
    assert sorted(map(tuple, x.collect())) == sorted(map(tuple, y.collect()))
    assert len(lines) == 2 and lines[0] == lines[1] and lines[0].startswith("set aside")


def test_json_outputs_refuse_an_existing_folder(spark, scratch):
    df = spark.range(3)
    out = os.path.join(scratch, "once")
    write_json(df, out)
    with pytest.raises(Exception):
        write_json(df, out)


def test_feed_job_reads_raw_files_like_the_table(spark, sf01, scratch):
    feed = spark.read.parquet(table_path(sf01, "store_feed")).orderBy("file_name", "line_no").collect()
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    by_file = {}
    for row in feed:
        by_file.setdefault(row.file_name, []).append(row.line)
    for name, lines in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    from_files = sales.sales_fuel_report_job(spark, folder, os.path.join(scratch, "o1"),
                                             report=lambda _: None)
    from_table = sales.sales_fuel_report_job(spark, table_path(sf01, "store_feed"),
                                             os.path.join(scratch, "o2"), report=lambda _: None)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_line_breaks_in_keys_survive_line_outputs(spark, scratch):
    # Made-up names with line breaks and backslashes.
    names = ["New\nTown", "a\r\nb", "back\\slash", "\\n", "\\\n\\\\r", "tab\tand;more", "plain"]
    rows = [(name, 1, "word") for name in names]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    lines.write.parquet(table_path(scratch, "corpus_lines"))
    back = corpus.term_counts_job(spark, scratch, os.path.join(scratch, "terms")).collect()
    assert sorted(r.doc for r in back) == sorted(names)
    people = [("x", "y", 5.0, "s", name, "01/02/1983", "b") for name in names]
    table = table_path(scratch, "accounts")
    spark.createDataFrame(people, ACCOUNT_SCHEMA).write.parquet(table)
    report = accounts.city_balance_report_job(spark, table, os.path.join(scratch, "cities")).collect()
    assert sorted(r.city for r in report) == sorted(names) and {r.n for r in report} == {1}
