"""Operators used across jobs: readers, filters, join forms, pair checks, classify."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.functions import columns as C
from quarry.operators import graph as g
from quarry.operators import ml
from quarry.operators import relational as R
from quarry.plans import census, sales
from quarry.sources import delimited as D
from quarry.sources import text as T


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_read_skip_header_anywhere(spark, scratch):
    # A small feed file made up for the test, with a header repeated mid-file and a stray "\r".
    _write_lines(scratch + "/feed", "a.csv", ["Store,Date,Sales", "1,w1,5.5", "Store,Date,Sales",
                                             "2,w2,NA\r"])
    schema = StructType([StructField("store", StringType()), StructField("date", StringType()),
                         StructField("sales", DoubleType())])
    rows = sorted(tuple(r) for r in D.read_skip_header(spark, scratch + "/feed", schema).collect())
    assert rows == [("1", "w1", 5.5), ("2", "w2", None)]


def test_filter_well_formed_counts_raw_fields(spark):
    # Made-up lines: trailing empty fields, a quoted comma and a short line.
    lines = spark.createDataFrame([("a,b,c,d,e,f,g",), ("a,b,c,d,e,f,g,,",), ('a,"b,c",d,e,f,g,h',),
                                   ("a,b",)], "line string")
    assert [r.line for r in D.filter_well_formed(lines, 7).collect()] == ["a,b,c,d,e,f,g",
                                                                         "a,b,c,d,e,f,g,,"]


def test_read_adjacency_list(spark, scratch):
    _write_lines(scratch + "/adj", "g.txt", ["a\tb c  b", "b\t3;a", "c"])
    nodes, edges = T.read_adjacency_list(spark, scratch + "/adj", with_distance=True)
    assert sorted(r.id for r in nodes.collect()) == ["a", "b", "c"]
    assert sorted(tuple(r) for r in edges.collect()) == [("a", "b"), ("a", "c"), ("b", "a")]


def test_key_value_round_trip(spark, scratch):
    df = spark.createDataFrame([("x", "d 1", 3, None)], "term string, doc string, n long, m long")
    from quarry.sources.sinks import write_key_value
    write_key_value(df, ["term", "doc"], ["n", "m"], scratch + "/kv")
    back = T.read_key_value(spark, scratch + "/kv").collect()
    assert [(r.key, r.value) for r in back] == [("x;d 1", "3;")]
    assert C.unpack_field(F.lit("x;d 1"), 2) is not None


def test_filters_by_year_and_attribute(spark):
    df = spark.createDataFrame([("01/02/1983",), ("1983-01-02",), (None,)], "last_transaction string")
    assert R.filter_by_year(df, "1983").count() == 2
    assert R.filter_by_year(df, "1983", "position").count() == 1
    biz = spark.createDataFrame([({"RestaurantsTakeOut": "True"},), ({"RestaurantsTakeOut": "None"},),
                                 (None,)], "attributes struct<RestaurantsTakeOut:string>")
    assert R.filter_by_attribute(biz, "RestaurantsTakeOut").count() == 1


def test_join_forms_attach_one_price(spark):
    s = spark.createDataFrame([(1, "w", 10.0), (1, "w", 20.0), (2, "w", 5.0)],
                              "store long, week string, weekly_sales double")
    f = spark.createDataFrame([(1, "w", 3.1), (1, "w", 3.4), (3, "w", 9.0)],
                              "store long, week string, fuel_price double")
    for broadcast in (False, True):
        got = sorted(tuple(r) for r in sales.attach_fuel_price(s, f, broadcast).collect())
        assert got == [(1, "w", 10.0, 3.4), (1, "w", 20.0, 3.4)]


def test_pairs_without_edge(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "a")], "u1 string, u2 string")
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    assert sorted(tuple(r) for r in g.pairs_without_edge(pairs, edges).collect()) == [("a", "a"), ("b", "a")]


def test_split_by_label_pattern(spark):
    df = spark.createDataFrame([(" 50000+.",), (" - 50000.",), ("x",)], "income string")
    pos, neg = ml.split_by_label_pattern(df)
    assert pos.count() == 1 and neg.count() == 1


def test_classify_generic_pipeline(spark, sf01):
    data = census.load_census(spark, sf01 + "/census_income.parquet").drop("instance_weight")
    train, test = census.split_sets(data)
    strings, integers = ml.feature_columns(data.drop(ml.ROW_ID))
    scored = ml.classify(train, test, ml.naive_bayes(1.0), strings, integers, select=[0, 1, 28])
    assert scored.select("label", "prediction").count() > 0


def test_ratio_metrics_and_format(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 0.0)], "a double, b double")
    m = C.ratio_metrics("a", "b")
    rows = df.select(m["ratio"], m["percent"], C.format_stats([("a", "a")]).alias("line")).collect()
    assert rows[0][0] == 0.25 and rows[0][1] == 25.0 and rows[1][0] is None
    assert rows[0].line == "a=1.0"


def test_spread_keeps_rows(spark):
    df = spark.range(100).coalesce(1)
    out = R.spread(df, 4)
    assert out.rdd.getNumPartitions() == 4 and out.count() == 100


def test_scale_conf_sizes_partitions():
    from quarry.session import scale_conf
    conf = scale_conf(input_bytes=100 << 40, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert int(scale_conf(input_bytes=1 << 20, cores=8)["spark.sql.shuffle.partitions"]) == 16


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, 3.0), ("b", 2, 1.0), ("a", 1, 3.0), ("c", 3, None)],
                               "k string, n long, v double")
    proj = R.project_columns(df, {"key": "k", "value": "v"}, constants={"type": "user"}, drop=["value"])
    assert proj.columns == ["key", "type"] and proj.first().type == "user"
    assert R.union_all(df, df).count() == 8
    assert R.distinct_rows(df, ["k", "n"]).count() == 3
    assert {(r.k, r.n) for r in R.class_counts(df, "k").collect()} == {("a", 2), ("b", 1), ("c", 1)}
    assert R.class_counts(df).first().n == 4
    top = [r.k for r in R.top_k(df, [F.col("v").desc_nulls_last(), F.col("k")], 2).collect()]
    assert top == ["a", "a"]
    ranked = R.top_k_per_group(df, ["k"], [F.col("v").desc_nulls_last()], 1).collect()
    assert sorted((r.k, r["rank"]) for r in ranked) == [("a", 1), ("b", 1), ("c", 1)]
    assert R.filter_rows(df, "n >= 2").count() == 2


def test_column_helpers(spark):
    df = spark.createDataFrame([("02/17/1983", "2018-05-01 10:00:00", "x", None, 7)],
                               "d1 string, d2 string, a string, b string, c long")
    row = df.select(C.date_part("d1", "year").alias("y"), C.date_part("d2", "month").alias("m"),
                    C.pack_fields("a", "b", "c").alias("p")).first()
    assert (row.y, row.m, row.p) == ("1983", "2018-05", "x;;7")
    back = df.select(C.pack_fields("a", "b", "c").alias("p")).select(
        C.unpack_field("p", 1).alias("a"), C.unpack_field("p", 2).alias("b"),
        C.unpack_field("p", 3, as_type="bigint").alias("c")).first()
    assert (back.a, back.b, back.c) == ("x", None, 7)
    nested = spark.createDataFrame([(1, ("u", 2.5))], "id long, s struct<name:string,score:double>")
    assert C.flatten_struct(nested, "s").columns == ["id", "name", "score"]
