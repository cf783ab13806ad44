"""Prepare a corpus for training: from the documents table to packed token windows.

The stages drop documents without a recognisable language, keep one document
of each group of near copies, cut passages that earlier documents hold, drop
documents with benchmark passages, and pack what is left. Each stage's result
is written as Parquet, and the next one reads that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_matches
from quarry.llm.encoding import tokenizer_file
from quarry.llm.jaccard_groups import similar_groups
from quarry.llm.language_id import (identify_languages, language_training_rows,
                                    train_language_model)
from quarry.llm.packing import pack_documents
from quarry.llm.staging import saved
from quarry.llm.substring_dedup import remove_repeated_passages
from quarry.operators.relational import checked_broadcast
from quarry.session import read_table

CACHED_WORDS = 200_000  # in each Python worker that encodes texts

def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one column ``row`` beside its ``doc_id`` and ``text``, so no other name can clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def _told_apart(docs: DataFrame) -> DataFrame:
    """One row of each id and text, packed, with ``row_id``: the id, or a hash for further texts under it."""
    rows = _packed(docs)
    repeated = rows.groupBy("doc_id").count().where("count > 1 and doc_id is not null")
    repeated, _ = checked_broadcast(repeated.select("doc_id"))
    several = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    first = several.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("first"))
    row_id = (F.when(F.xxhash64("text") == F.col("first"), F.col("doc_id").cast("long"))
              .otherwise(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)))
    several = several.join(first, "doc_id").withColumn("row_id", row_id).drop("first")
    return rows.join(repeated, "doc_id", "left_anti").withColumn(
        "row_id", F.col("doc_id").cast("long")).unionByName(several)


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose ``row_id`` is no ``doc_id`` of ``ids``."""
    ids, _ = checked_broadcast(ids.select(F.col("doc_id").alias("row_id")).distinct())
    return rows.join(ids, "row_id", "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language model rejects, null and empty texts among them.

    The model learns from the labelled documents. Repeated rows stay.
    """
    model = train_language_model(language_training_rows(docs))
    return identify_languages(_packed(docs), model).where("not rejected").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; texts that share an id are compared too.

    Repeated rows become one. Null and empty texts are in no group and stay.
    """
    rows = _told_apart(docs)
    later = similar_groups(rows, doc_id="row_id").where("component_id < doc_id")
    return _without(rows, later)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs, keep_spacing=True)
    return (cut.where("n_removed = 0 or n_removed < n_words")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table. Null and empty texts stay."""
    rows = _told_apart(docs)
    leaks = benchmark_matches(rows, read_table(spark, sf_dir, "benchmark"), doc_id="row_id")
    return _without(rows, leaks)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into windows of 4096 tokens with a steady mix of sources."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2,
                          max_cached=CACHED_WORDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
