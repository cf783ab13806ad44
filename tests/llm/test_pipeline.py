"""The corpus pipeline on a small table: each stage removes what it should and nothing else."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.staging import BATCH_CONF
from tests.llm.conftest import prose


def test_stages_on_a_small_table(spark, sf001):
    docs, seen = spark.read.parquet(f"{sf001}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "stage")
        seen[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns
    total = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert seen["language"] >= 0.97 * total
    assert total * 0.5 < seen["benchmark_leaks"] < seen["near_duplicates"] < total
    assert docs.selectExpr("count(distinct doc_id)").first()[0] == seen["benchmark_leaks"]


def test_odd_rows(spark, odd_documents, sf001):
    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "odd")
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2, 3, 5, 7, 8, 9]


def test_different_texts_under_one_id_stay(spark, sf001):
    leak = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    texts = [(1, prose(1, 90)), (4, prose(1, 90)), (4, prose(2, 90)), (4, prose(3, 90)),
             (4, prose(3, 90)), (6, leak), (6, prose(4, 90))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs = corpus_pipeline.keep_one_of_each_group(spark, docs, sf001)
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001)
    assert sorted(tuple(r) for r in docs.collect()) == sorted(
        [(1, prose(1, 90)), (4, prose(2, 90)), (4, prose(3, 90)), (6, prose(4, 90))])


def test_extra_columns_survive_all_stages_before_packing(spark, sf001):
    extra = {"first": 1, "row_id": 2, "score": 3, "rejected": 4, "row": 5, "component_id": 6}
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total = docs.count()
    docs = docs.withColumns({name: F.lit(value) for name, value in extra.items()})
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "clash")
        assert docs.columns == columns
        assert docs.select(*extra).distinct().collect() == [tuple(extra.values())]
    assert total * 0.5 < docs.count() < total


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "empty")
        assert docs.count() == 0


@pytest.mark.parametrize("name", ["language", "near_duplicates", "repeated_passages", "packing"])
def test_long_texts_reach_python_in_small_batches(spark, sf001, name):
    spark.conf.unset(BATCH_CONF)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    dict(corpus_pipeline.STAGES)[name](spark, docs, sf001)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 > 4 * max(found)
