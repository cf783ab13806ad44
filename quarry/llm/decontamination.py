"""Find passages of a benchmark inside documents, with built-in functions only.

Windows as long as a benchmark item are cut where a document shares a word
shingle with that item. Their shingles are joined with those of the items, so
every window and item with a common shingle is compared by the weight they share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import saved, text_or_empty
from quarry.operators.relational import checked_broadcast
from quarry.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each word on."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(
        word, *[F.get(words, i + k) for k in range(1, size)]))


def _starts_between(windows: DataFrame) -> DataFrame:
    """Add the starts between neighbouring ones that are less than a window apart.

    Where words were put in or left out, the parts of a passage ask for different
    starts, and the best window may begin between them.
    """
    text = ["doc_id", "text_hash", "n_words"]
    following = F.lead("start").over(Window.partitionBy(*text).orderBy("start"))
    last = F.when(following - F.col("start") < F.col("n_words"), following - 1)
    return (windows.withColumn("last", F.coalesce(last, F.col("start")))
            .select(*text, F.explode(F.sequence("start", "last")).alias("start")))


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
                      shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Where documents hold a benchmark item: ``doc_id``, ``item_id``, ``start``, ``n_words``,
    ``similarity``; the best window of each document and item.

    Words are runs of letters and digits in any letter case; ``start`` counts
    them. The similarity is the weight of the shared distinct shingles over that of all
    shingles of window and item. A shingle weighs one over the number of items
    that hold it. An item shorter than a shingle is one shingle. Null and empty
    texts match nothing, and rows without an id are left out.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    rows = rows.where("doc_id is not null").withColumn("text_hash", F.xxhash64("text"))
    wanted = (items.select(F.col(item_id).alias("item_id"), words_of(item_text).alias("words"))
              .where("size(words) > 0 and item_id is not null")
              .withColumn("n_words", F.size("words")))
    wanted = saved(wanted, "benchmark-words")
    short = F.least("n_words", F.lit(shingle_words)).alias("size")
    sizes = sorted(r[0] for r in wanted.select(short).distinct().collect())  # at most shingle_words

    def shingled(frame: DataFrame, *keep: str) -> DataFrame:
        parts = [frame.where(F.size("words") >= size).select(
            *keep, F.lit(size).alias("size"), F.posexplode(_shingles(F.col("words"), size))
            .alias("place", "shingle")) for size in sizes]
        out = parts[0]
        for part in parts[1:]:
            out = out.union(part)
        return out

    if not sizes:
        return spark_empty(docs.sparkSession)
    item_shingles = saved(shingled(wanted, "item_id", "n_words")
                          .where(f"size = least(n_words, {shingle_words})"), "benchmark-shingles")
    places, _ = checked_broadcast(item_shingles.select("size", "shingle", "n_words",
                                                       F.col("place").alias("item_place")).distinct())
    texts = rows.select("doc_id", "text_hash", words_of("text").alias("words"))
    windows = saved(shingled(texts, "doc_id", "text_hash").join(places, ["size", "shingle"])
                    .select("doc_id", "text_hash", "n_words",
                            F.greatest(F.col("place") - F.col("item_place"), F.lit(0)).alias("start"))
                    .distinct(), "window-places")
    holders, _ = checked_broadcast(windows.select("doc_id", "text_hash").distinct())
    windows = _starts_between(windows)
    held = rows.join(holders, ["doc_id", "text_hash"], "left_semi").dropDuplicates(
        ["doc_id", "text_hash"]).select("doc_id", "text_hash", words_of("text").alias("all_words"))
    key = ["doc_id", "text_hash", "start", "n_words"]
    windows = saved(held.join(windows, ["doc_id", "text_hash"])
                    .select(*key, F.slice("all_words", F.col("start") + 1, F.col("n_words"))
                            .alias("words")), "windows")

    weights = item_shingles.groupBy("size", "shingle").agg(
        (1 / F.count_distinct("item_id")).alias("weight"))
    weights, _ = checked_broadcast(weights)
    own = item_shingles.select("item_id", "n_words", "size", "shingle").distinct().join(
        weights, ["size", "shingle"])
    own, _ = checked_broadcast(own)
    totals = own.groupBy("item_id", "n_words").agg(F.sum("weight").alias("item_weight"))
    size = F.least("n_words", F.lit(shingle_words))
    inside = reduce(DataFrame.union, [
        windows.where((size == n) & (F.size("words") >= n)).select(
            *key, F.lit(n).alias("size"),
            F.explode(F.array_distinct(_shingles(F.col("words"), n))).alias("shingle"))
        for n in sizes])
    # The similarity is at most the shared part of the item's own weight.
    near = saved(inside.join(own, ["n_words", "size", "shingle"]).groupBy(*key, "item_id")
                 .agg(F.sum("weight").alias("both")).join(totals, ["item_id", "n_words"])
                 .where(F.col("both") >= similarity * F.col("item_weight") - 1e-9), "near-windows")
    scored = (inside.join(near.select(*key).distinct(), key)
              .join(weights, ["size", "shingle"], "left").fillna(1.0, ["weight"])
              .groupBy(*key).agg(F.sum("weight").alias("all")).join(near, key)
              .withColumn("similarity", F.col("both") / (F.col("all") + F.col("item_weight")
                                                         - F.col("both"))))
    return (scored.where(F.col("similarity") >= similarity - 1e-9).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("start", "n_words", "similarity"),
                          F.struct("similarity", -F.col("start"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def spark_empty(spark: SparkSession) -> DataFrame:
    """The result for a benchmark without words."""
    return spark.createDataFrame([], "doc_id long, item_id long, start int, n_words int, "
                                     "similarity double")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the documents table that holds a benchmark passage, with the passage."""
    return benchmark_matches(read_table(spark, tables, "documents"),
                             read_table(spark, tables, "benchmark"))
