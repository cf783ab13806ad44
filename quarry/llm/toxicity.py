"""Toxicity scores from compression: which of two dictionaries shortens a text more.

One zstandard dictionary holds ordinary text, the other the same and the
wording of toxic texts. Short windows, one for each word, are compressed with
both. A window that only the toxic dictionary shortens counts as a hit, and a
calibrated model turns the share of hits into a score.
"""

from __future__ import annotations

import warnings
from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import text_or_empty
from quarry.session import read_table

SAMPLE_PER_CLASS = 3000  # labelled rows that the dictionaries and the model are fitted on
LEVEL = 3
MAX_CACHED = 1_000_000
# Zstandard only uses a dictionary when that pays for a whole block. Both ends of
# every window are known to both dictionaries, so each window is such a block.
_HEAD, _TAIL = bytes(range(1, 31)), bytes(range(200, 231))


def held_out(doc_id: str | Column) -> Column:
    """Rows kept from training: crc32 of the id as text leaves 1 when divided by 3."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


class CompressionDistance:
    """Bytes that the toxic dictionary saves on each word's window, against the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._texts, self._compressors, self._known = (ordinary, toxic), None, {}

    def __getstate__(self):
        return self._texts

    def __setstate__(self, state):
        self.__init__(*state)

    def saved(self, text: str) -> np.ndarray:
        """One number per word of ``text``."""
        known = self._known
        return np.array([known[w] if w in known else self._measure(w)
                         for w in text.lower().split()], np.int16)

    def _measure(self, word: str) -> int:
        if self._compressors is None:
            ends = _HEAD + _TAIL
            both = [zstandard.ZstdCompressionDict(t + ends, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                    for t in self._texts]
            for d in both:
                d.precompute_compress(LEVEL)
            self._compressors = [zstandard.ZstdCompressor(level=LEVEL, dict_data=d,
                                                          write_content_size=False)
                                 for d in both]
        if len(self._known) >= MAX_CACHED:
            self._known.clear()
        window = _HEAD + f" {word} ".encode() + _TAIL
        ordinary, toxic = (len(c.compress(window)) for c in self._compressors)
        self._known[word] = ordinary - toxic
        return ordinary - toxic


def train_dictionaries(ordinary: list[str], toxic: list[str]) -> CompressionDistance:
    """Dictionaries of the usual ordinary words and of words typical of toxic texts.

    A word is usual if one in fifty ordinary texts has it. It is typical if several
    toxic texts have it, five in a large sample, and it is ten times as frequent there.
    The most frequent come last, where matches are shortest.
    """
    several = min(5, 2 + len(toxic) // 100)
    usual, suspect = (Counter(w for t in texts for w in set(t.lower().split()))
                      for texts in (ordinary, toxic))
    typical = [w for w, n in suspect.items() if n >= several and n * (len(ordinary) + 1)
               >= 10 * (usual[w] + 1) * len(toxic)]
    typical.sort(key=lambda w: (suspect[w], w))
    base = sorted((w for w, n in usual.items() if 50 * n >= len(ordinary)),
                  key=lambda w: (usual[w], w))
    base = f" {' '.join(base)} "
    return CompressionDistance(base.encode(), (base + f"{' '.join(typical)} ").encode())


def _features(distance: CompressionDistance, text: str) -> tuple:
    saved = distance.saved(text)
    if not len(saved):
        return (1.0, 0.0, 0.0, 0.0)
    share = [np.sqrt((saved >= least).mean()) for least in (5, 6)]
    return (1.0, *share, max(int(saved.max()), 0) / 8)


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (p - labels) + 0.1 * weights
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    else:
        warnings.warn("the toxicity model had not settled after 50 steps", stacklevel=2)
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, toxic, text`` of at most ``per_class`` labels of each class, drawn by a hash of the id.

    Only ids and labels are shuffled. The drawn ids are then sent to the texts.
    """
    known = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .join(docs.select(F.col(doc_id).alias("doc_id")), "doc_id", "left_semi"))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for label in (0, 1)]
    return (docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "toxic", "text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                    text: str = "text", sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the whole text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of ``docs``. At most
    ``sample_per_class`` labels of each class are used, drawn by a hash of the id:
    half of them fill the dictionaries and half calibrate the score. Null and empty texts
    have no hits and get the lowest score. Rows that repeat get the same score. Without labelled
    rows of both classes every score is 0. A column named ``score`` is replaced.
    """
    sample = (labelled_sample(docs, labels, sample_per_class, doc_id, text).toPandas()
              .sort_values(["doc_id", "toxic", "text"]))
    if sample["toxic"].nunique() < 2:
        return docs.withColumn("score", F.lit(0.0))
    by_class = [sample.loc[sample["toxic"] == label, "text"].tolist() for label in (0, 1)]
    distance = train_dictionaries(*(texts[::2] for texts in by_class))
    rest = [(_features(distance, t), label) for label in (0, 1) for t in by_class[label][1::2]]
    if {label for _, label in rest} != {0, 1}:
        return docs.withColumn("score", F.lit(0.0))
    weights = _fit(np.array([x for x, _ in rest]), np.array([y for _, y in rest], float))
    shared = docs.sparkSession.sparkContext.broadcast((distance, weights))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        distance, weights = shared.value
        rows = np.array([_features(distance, t) for t in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-rows @ weights)))

    return docs.drop("score").withColumn("score", score(text_or_empty(text)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; a third of the labelled ones is held out of the training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    scored = toxicity_scores(docs, labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
