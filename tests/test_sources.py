"""Round trips through the readers and writers, including awkward names and layouts."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from quarry.plans import corpus
from quarry.sources import json as J
from quarry.sources import delimited as D
from quarry.sources import text as T
from quarry.sources.sinks import write_json
from quarry.streaming import aggregates as agg
from quarry.streaming import sinks
from quarry.streaming.sources import stream_csv, stream_text


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_text_corpus_names_files_by_base_name(spark, scratch):
    _write(scratch + "/docs", "a (1) é.txt", "The cat, the hat.\n")
    _write(scratch + "/docs", "b.txt", "the dog\nit's 42\n")
    lines = T.read_text_corpus(spark, scratch + "/docs")
    assert sorted({r.doc for r in lines.collect()}) == ["a (1) é.txt", "b.txt"]
    scores = {(r.doc, r.term): r.tfidf for r in
              corpus.tfidf_text_files_job(spark, scratch + "/docs", scratch + "/out").collect()}
    assert len(scores) == 6 and scores[("b.txt", "the")] == 0.0
    assert math.isclose(scores[("a (1) é.txt", "cat")], 0.25 * math.log(2))


def test_json_tables_and_sql_over_views(spark, sf01, scratch):
    reviews = spark.read.parquet(sf01 + "/reviews.parquet")
    write_json(reviews, scratch + "/reviews.json")
    tables = J.read_json_tables(spark, scratch, ["reviews"])
    got = J.sql_over_views(spark, tables, "SELECT stars, count(*) AS n FROM reviews GROUP BY stars")
    want = reviews.groupBy("stars").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_inferred_csv_drops_columns(spark, sf01, scratch):
    census = spark.read.parquet(sf01 + "/census_income.parquet").select("age", "education", "income")
    census.write.csv(scratch + "/census")
    back = D.read_csv_inferred(spark, scratch + "/census", drop=["_c1"])
    assert back.columns == ["_c0", "_c2"] and back.count() == census.count()
    assert dict(back.dtypes)["_c0"] == "int"


def test_text_and_csv_streams_count_like_batches(spark, scratch):
    _write(scratch + "/lines", "1.txt", "a b a\n")
    _write(scratch + "/lines", "2.txt", "b  c\n")
    out = scratch + "/wc"
    last = sinks.run_available(agg.running_word_counts(stream_text(spark, scratch + "/lines")),
                               sinks.batch_folders(out), out + "-ckpt", "complete")
    assert last is not None
    got = {r.word: r["count"] for r in sinks.latest_snapshot(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}
    _write(scratch + "/acc", "1.csv", "Smith,Al,10.5,addr,X,01/01/1983,Bank A\n,,2.5,,,,\n")
    stream = stream_csv(spark, scratch + "/acc", D.ACCOUNT_SCHEMA)
    out2 = scratch + "/tot"
    sinks.run_available(agg.bank_totals(stream), sinks.batch_folders(out2), out2 + "-ckpt",
                        "complete")
    got = {r.bank_name: (r.n, r.total) for r in sinks.latest_snapshot(spark, out2).collect()}
    assert got == {"Bank A": (1, 10.5), None: (1, 2.5)}


def test_unquoted_read_splits_quoted_commas_and_single_file_write(spark, scratch):
    # A made-up delimited line with a quoted comma, read without quote handling.
    _write(scratch + "/plain", "a.csv", 'x,"y,z",1.5\n')
    from pyspark.sql.types import StringType, StructField, StructType
    schema = StructType([StructField(c, StringType()) for c in ("a", "b", "c")])
    row = D.read_delimited(spark, scratch + "/plain", schema, quoted=False).first()
    assert (row.a, row.b, row.c) == ("x", '"y', 'z"')
    from quarry.sources.sinks import write_delimited
    write_delimited(spark.range(50).repartition(4), scratch + "/one", single_file=True)
    parts = [f for f in os.listdir(scratch + "/one") if f.startswith("part-")]
    assert len(parts) == 1
