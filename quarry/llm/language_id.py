"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed to a
fixed number of places. Each language has a few centroids, found by clustering
sample vectors. The text gets the language of the centroid with the highest
cosine, and is rejected if even that is too far away for a text of its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import small_batches, text_or_empty
from quarry.llm.toxicity import held_out
from quarry.operators.relational import top_k_per_group
from quarry.session import read_table

SAMPLE_PER_LANGUAGE = 500  # texts whose vectors are clustered
CENTROIDS = 4
CALIBRATED_PER_LANGUAGE = 150  # texts whose beginnings show what cosines to expect
BEGINNINGS = [1 << k for k in range(4, 14)]  # characters
PLACES = 4096
UNKNOWN = "und"
_CHUNK_BYTES = 1 << 18
# Bytes of ASCII other than letters count as one kind of gap.
_GAP = np.arange(256, dtype=np.uint32)
_GAP[[b for b in range(128) if not chr(b).isalpha()]] = 32


def trigram_counts(texts: pa.Array):
    """Counts of hashed byte trigrams, some texts at a time: first text, matrix of counts."""
    texts = pc.utf8_lower(texts)
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + _CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts), first + 128)
        data = "".join(texts.slice(first, last - first).to_pylist()).encode()
        data = _GAP[np.frombuffer(data, np.uint8)]
        grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> 20
        row = np.repeat(np.arange(last - first), lengths[first:last])[:len(grams)]
        inside = np.repeat(ends[first + 1:last + 1] - ends[first], lengths[first:last])
        inside = np.arange(len(grams)) + 3 <= inside[:len(grams)]
        places = row[inside] * PLACES + grams[inside]
        yield first, np.bincount(places, minlength=(last - first) * PLACES).reshape(-1, PLACES)
        first = last


@dataclass
class LanguageModel:
    """Centroids with their languages, trigram weights, and the least accepted cosine by length.

    ``least`` has a value for each of ``sizes``, numbers of different trigrams.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of damped, weighted counts; texts without trigrams stay zero."""
        rows = np.log1p(counts).astype(np.float32) * self.weights
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


    def accepted(self, counts: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Whether the best cosine of each text is enough for its number of different trigrams."""
        sizes = np.log1p((counts > 0).sum(1))
        return cosines >= np.interp(sizes, np.log1p(self.sizes), self.least)


def _calibrate(model: LanguageModel, texts: dict[str, list[str]]):
    """Set the least accepted cosines from the beginnings of labelled texts.

    Short texts are far from every centroid, so each length has its own limit:
    half-way between what nearly all texts reach and what hardly any reaches
    with the other languages. Where these overlap, it is half of the first.
    """
    sizes, least = [0.0], [0.0]
    languages = np.array(model.languages)
    for length in BEGINNINGS:
        found = []
        for lang, own in texts.items():
            cut = [t[:length] for t in own if len(t) >= length]
            for _, counts in trigram_counts(pa.array(cut, pa.string())):
                cosines = model.vectors(counts) @ model.centroids.T
                others = cosines[:, languages != lang].max(1, initial=0.0)
                found.append(np.stack([(counts > 0).sum(1), cosines.max(1), others]))
        if found:
            n, best, others = np.concatenate(found, 1)
            low, high = np.quantile(best, 0.01), np.quantile(others, 0.99)
            if np.median(n) > sizes[-1]:
                sizes.append(float(np.median(n)))
                least.append(float((low + high) / 2 if high < low else low / 2))
    model.sizes, model.least = np.array(sizes), np.array(least)


def _clusters(rows: np.ndarray, size: int) -> np.ndarray:
    """Unit centroids by k-means under the cosine, started from spread-out rows."""
    chosen = [rows[0]]
    while len(chosen) < min(size, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(1))])
    centroids = np.array(chosen)
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.array([rows[nearest == i].sum(0) if (nearest == i).any() else centroids[i]
                         for i in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def train_language_model(training: DataFrame, sample: int = SAMPLE_PER_LANGUAGE,
                         centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on ``training`` (``doc_id``, ``text``, ``lang``, without nulls).

    Trigram weights come from all its rows, centroids from at most ``sample``
    texts per language, drawn by a hash of the id.
    """
    small_batches(training.sparkSession)

    def document_frequencies(batches):
        total = np.zeros(PLACES + 1, np.int64)
        for batch in batches:
            for _, counts in trigram_counts(batch.column(0)):
                total[:-1] += (counts > 0).sum(0)
                total[-1] += len(counts)
        yield pa.RecordBatch.from_pydict({"place": np.arange(PLACES + 1), "n": total})

    found = (training.select("text").mapInArrow(document_frequencies, "place long, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    frequencies = np.zeros(PLACES + 1)
    frequencies[found["place"]] = found["n"]
    weights = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 0.1
    drawn = top_k_per_group(training.select("doc_id", "lang"), ["lang"],
                            [F.xxhash64("doc_id"), F.col("doc_id")], sample)
    texts = (training.join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id")
             .select("doc_id", "lang", "text").toPandas().sort_values(["lang", "doc_id"]))
    model = LanguageModel([], np.zeros((0, PLACES), np.float32), weights.astype(np.float32),
                          np.zeros(1), np.zeros(1))
    calibrated = {}
    for lang, own in texts.groupby("lang"):
        rows = np.concatenate([model.vectors(c) for _, c in
                               trigram_counts(pa.array(own["text"], pa.string()))])
        rows = rows[rows.any(1)]
        if len(rows):
            found = _clusters(rows, centroids)
            model.languages += [lang] * len(found)
            model.centroids = np.concatenate((model.centroids, found))
            calibrated[lang] = own["text"].iloc[::-(-len(own) // CALIBRATED_PER_LANGUAGE)].tolist()
    _calibrate(model, calibrated)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    A null text or one without a letter is ``und`` with score 0, and rejected.
    Other texts get the nearest centroid's language, and are rejected if the
    cosine is below the model's limit for their length. Columns of these names
    are replaced.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "rejected")
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0),
                               "rejected": F.lit(False)}).schema

    def identify(batches):
        model = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).fill_null("")
            named = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            near = np.zeros(len(texts), bool)
            if model.languages:
                for first, counts in trigram_counts(texts):
                    cosines = model.vectors(counts) @ model.centroids.T
                    best[first:first + len(counts)] = cosines.argmax(1)
                    score[first:first + len(counts)] = cosines.max(1)
                    near[first:first + len(counts)] = model.accepted(counts, cosines.max(1))
            else:
                named = np.zeros(len(texts), bool)
            names = np.array([*model.languages, UNKNOWN], object)
            score = np.where(named, np.clip(score, 0, 1), 0.0)
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "lang_pred": pa.array(names[np.where(named, best, -1)], pa.string()),
                "score": pa.array(score), "rejected": pa.array(~(named & near))}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(identify, schema)


def language_training_rows(docs: DataFrame) -> DataFrame:
    """Documents with text and language that are not held out."""
    return docs.where(~held_out("doc_id")).where("text is not null and lang is not null").select(
        "doc_id", "text", "lang")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document; a third is held out of the training."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = train_language_model(language_training_rows(docs))
    return identify_languages(docs.select("doc_id", text_or_empty("text").alias("text")), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
