"""Words that differ by one letter, and the common spelling that each rare one stands for.

A word's letters form a multiset: a binary vector with one place for the first
``a``, one for the second, and so on. One inserted, deleted or replaced letter
changes at most two places. The places are divided into groups by letter. For
two near words all but two groups are equal, so they share a signature if each
word gets one for every choice of all groups but two. Equal signatures are joined and the
words behind them compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import saved, shuffle_partitions, text_or_empty
from quarry.session import read_table

# Places that one edit changes at most.
_CHANGES = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters of a text in order, with only A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def with_slips(run: Column, doc_id: Column, every: int = 31) -> Column:
    """The run without one letter if its checksum with the document's id is divisible by ``every``.

    Such slips give a corpus of clean words rare misspellings that are the same in every run.
    """
    checksum = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run))
    at = (checksum % F.length(run)).cast("int")
    return F.when(checksum % every == 0, F.concat(F.substring(run, F.lit(1), at),
                                                  F.substring(run, at + 2, F.length(run)))).otherwise(run)


def signatures(letters: Column, groups: int) -> Column:
    """One number for each choice of all letter groups but two, from a word's sorted ``letters``."""
    alphabet = _LOWER + "".join(map(chr, range(0xC0, 0x100)))
    left_out = ["".join(x for x in alphabet if ord(x) % groups in chosen)
                for chosen in combinations(range(groups), _CHANGES)]
    return F.array(*[F.xxhash64(F.lit(i), F.translate(letters, out, "")) for i, out in enumerate(left_out)])


def near_pairs(words: DataFrame, groups: int = 8) -> DataFrame:
    """``word, near``: every two words one inserted, deleted or replaced letter apart, both ways.

    ``words`` holds distinct ``word``. More ``groups`` give more signatures, each
    shared by fewer words.
    """
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    signed = (words.select("word", letters.alias("letters")).repartition(shuffle_partitions(words), "word")
              .select("word", F.explode(signatures(F.col("letters"), groups)).alias("signature")))
    # Packed on disk, the words look small enough to broadcast with their signatures, which they are not.
    other = signed.toDF("near", "signature").hint("merge")
    close = F.levenshtein(F.col("word"), F.col("near"), 1) == 1
    pairs = (signed.join(other, "signature").where((F.col("word") < F.col("near")) & close)
             .select("word", "near").distinct())
    return pairs.union(pairs.select("near", "word"))


def group_variants(words: DataFrame, times: int = 10, groups: int = 8) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``word`` with their number ``n``.

    ``n_near`` counts the words one letter apart. The most frequent of them (of equal ones the
    first) is the word's ``form`` if it is at least ``times`` as frequent. ``root`` is the last
    word reached from form to form, the word itself if it has none. ``times`` must be over 1,
    so that the steps end. An empty table gives no rows.
    """
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = (saved(near_pairs(words, groups), "near-words").join(words.toDF("near", "near_n"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    common = -F.col("best.less") >= times * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "word-forms")
    steps = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        # Each round doubles the number of steps taken.
        further = steps.toDF("root", "further")
        joined = steps.join(further, "root", "left")
        if joined.where("further is not null").isEmpty():
            break
        steps = saved(joined.select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return forms.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_word_forms(spark: SparkSession, tables: str, shortest: int = 7, least: int = 2) -> DataFrame:
    """Spelling variants among the words of the documents table, with slips added.

    Words have at least ``shortest`` letters and ``least`` occurrences.
    """
    docs = read_table(spark, tables, "documents")
    runs = docs.select("doc_id", F.explode(letter_runs(text_or_empty("text"))).alias("run"))
    words = (runs.where(F.length("run") >= shortest)
             .select(with_slips(F.col("run"), F.col("doc_id")).alias("word"))
             .where(F.length("word") >= shortest)
             .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    return group_variants(words)
