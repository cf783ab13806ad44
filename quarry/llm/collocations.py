"""Phrases whose words occur together far more often than by chance.

Phrase counts come from a weighted de Bruijn graph: every text position gives
one edge, its longest gram of up to five words, and equal edges are added up
once. An edge leads from its first words to its last words. What flows out of a
node is the count of that shorter phrase, once the grams cut short by the end of
a piece are added. A phrase that always continues the same way lies on an unary
path, and only the path's whole phrase is kept.

Pairs of neighbouring words are counted first, because a frequent phrase has
only frequent pairs: grams end before a rare pair as they do at a piece's end.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import saved, small_batches, text_or_empty
from quarry.operators.relational import top_k_per_group
from quarry.session import read_table

# Bits of the map that marks frequent pairs: at most 16 MB however many pairs there are.
_PAIR_BITS = 1 << 27
# Text bytes taken at once in a task.
_BLOCK = 4 << 20
# Grams that a task passes on at once.
_GRAMS = 1 << 15
# The products pass 64 bits.
SCORE = "1000 * cast({a} as decimal(19)) * {n} div (cast({l} as decimal(19)) * {r})"
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
# A-Z become a-z, tabs spaces, and the characters that end a piece line feeds.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Words:
    """The words of some texts, ``number`` telling equal ones, in one buffer of single-spaced text.

    ``joined`` says of each word whether the next one belongs to the same piece.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n" + b"\n".join(texts).translate(_PLAIN) + b"\n", np.uint8)
        blank = (data == 32) | (data == 10)
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        pieces = np.cumsum(data == 10, dtype=np.int32)[ends - 1]
        self.joined = np.append(pieces[1:] == pieces[:-1], False)[:len(ends)]
        blank[ends] = False
        spaced = np.where(data == 10, np.uint8(32), data)[~blank]
        self.ends = np.flatnonzero(spaced == 32)
        self.starts = np.append(0, self.ends + 1)[:len(ends)]
        self.text = spaced.tobytes()
        offsets = np.append(self.starts, len(spaced)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), len(ends),
                                      [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(self.text)])
        coded = words.dictionary_encode()
        self.number, self.distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _parts(text: bytes):
    """The text, cut behind the ends of pieces if it is longer than a block."""
    at = 0
    while len(text) - at > _BLOCK:
        end = _PIECE_END.search(text, at + _BLOCK)
        if not end:
            break
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


def _words_by_language(batches):
    """``language, Words`` for blocks of texts of an Arrow table ``lang, text``."""
    for batch in batches:
        texts = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            block, size = [], 0
            for part in (part for text in own for part in _parts(text)):
                block.append(part)
                size += len(part)
                if size > _BLOCK:
                    yield lang, Words(block)
                    block, size = [], 0
            yield lang, Words(block)


def _pair_keys(lang: str, words: Words) -> np.ndarray:
    """A 63-bit key for each word and its successor."""
    hashes = pd.util.hash_array(np.array([lang.encode(), *words.distinct], object), categorize=False)
    own = hashes[1:][words.number]
    mixed = (own[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[0]) + own[1:]
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(1)).astype(np.int64)


def _count_words(batches):
    for lang, words in _words_by_language(batches):
        n = np.bincount(words.number, minlength=len(words.distinct))
        yield pa.RecordBatch.from_pydict({
            "lang": [lang] * len(n), "phrase": [w[:-1].decode() for w in words.distinct], "n": n})


def _count_pairs(batches):
    for lang, words in _words_by_language(batches):
        keys, n = np.unique(_pair_keys(lang, words)[words.joined[:-1]], return_counts=True)
        yield pa.RecordBatch.from_pydict({"pair": keys, "n": n})


def _longest_grams(frequent: np.ndarray, longest: int):
    """Arrow function for the longest gram at each position that goes on with a frequent pair."""
    def grams(batches):
        for lang, words in _words_by_language(batches):
            keys = _pair_keys(lang, words) & (_PAIR_BITS - 1)
            goes_on = words.joined.copy()
            goes_on[:-1] &= (frequent[keys >> 3] >> (keys & 7).astype(np.uint8) & 1).astype(bool)
            last, alive = np.arange(len(goes_on)), goes_on.copy()
            for _ in range(longest - 1):
                last += alive
                alive &= goes_on[np.minimum(last, len(last) - 1)]
            first = np.flatnonzero(goes_on)
            text, starts, ends = words.text, words.starts[first], words.ends[last[first]]
            for at in range(0, len(starts), _GRAMS):
                found = [text[a:b] for a, b in zip(starts[at:at + _GRAMS].tolist(),
                                                   ends[at:at + _GRAMS].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(found), pa.string()),
                    "gram": pa.array(found, pa.binary()).cast(pa.string())})
    return grams


def phrase_counts(texts: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``lang, phrase, n``: of all words, and of phrases found ``least`` times or more.

    ``texts`` holds ``lang`` and ``text``, neither null. Phrases have two to ``longest`` words.
    """
    small_batches(texts.sparkSession)
    words = saved(texts.mapInArrow(_count_words, "lang string, phrase string, n long")
                  .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    pairs = (texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).select((F.col("pair") % _PAIR_BITS).alias("bit")))
    # Positions in Spark's bitmaps count from 1.
    marks = (pairs.groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("at"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits")))
    frequent = np.zeros(_PAIR_BITS // 8 + 4096, np.uint8)
    for at, bits in marks.collect():
        frequent[(at - 1) * 4096:at * 4096] = np.frombuffer(bits, np.uint8)
    edges = (texts.mapInArrow(_longest_grams(frequent, longest), "lang string, gram string")
             .groupBy("lang", "gram").agg(F.count("*").alias("n")))
    parts = F.split("gram", " ", -1)
    prefixes = F.transform(F.sequence(F.lit(2), F.size(parts)),
                           lambda k: F.array_join(F.slice(parts, 1, k), " "))
    phrases = (edges.select("lang", F.explode(prefixes).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return words, saved(phrases, "phrase-counts")


def collocations(texts: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases that belong together, per language.

    ``texts`` holds ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are ignored and repeated rows count again. A-Z are lower-cased.
    Pieces end at ``. , ; : ! ?`` and line breaks, and words at spaces and tabs.
    ``n`` counts the language's words and ``a`` the phrase. A cut
    gives its first part (``l`` occurrences) and the rest (``r``), and
    ``floor(1000 * a * n / (l * r))`` compares their meeting with chance. The
    cut that scores lowest counts, and of equal ones the first. Phrases with
    fewer than ``least`` occurrences, or always part of the same longer one, are
    left out. An empty table gives no rows.
    """
    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty("text").alias("text"))
    words, phrases = phrase_counts(texts, longest, least)
    parts = F.split("phrase", " ", -1)

    def joined(start, length):
        return F.array_join(F.slice(parts, start, length), " ")

    # A longer phrase holds this one in all its places exactly if one longer by a word does.
    longer = (phrases.where(F.size(parts) > 2)
              .select("lang", F.explode(F.array(joined(1, F.size(parts) - 1), joined(2, F.size(parts) - 1)))
                      .alias("phrase"), F.col("n").alias("within"))
              .groupBy("lang", "phrase").agg(F.max("within").alias("within")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left").where("within is null or within < n")
            .select("lang", "phrase", F.col("n").alias("a")))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k")).select(
        "*", joined(1, F.col("k")).alias("first"), joined(F.col("k") + 1, F.size(parts)).alias("rest"))
    known = phrases.unionByName(words.where(F.col("n") >= least))
    scored = (cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"])
              .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
              .withColumn("score", F.expr(SCORE.format(a="a", n="n", l="l", r="r"))))
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return worst.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, tables: str, k: int = 2000) -> DataFrame:
    """The ``k`` strongest collocations of each language in the documents table."""
    found = collocations(read_table(spark, tables, "documents"))
    return top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
