"""Remove long passages that an earlier document already holds, word for word.

Two documents share a window of words if and only if they share a shorter
anchor inside it that starts at cover positions of both: positions whose
remainder by a period lies in a difference cover, a set whose differences give
every remainder. So only a fifth of all positions are hashed to find where
texts repeat at all; whole windows are compared only around such anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import saved, small_batches, text_or_empty
from quarry.llm.word_hashes import WordBatch, mixed, window_hashes, word_batches
from quarry.session import read_table

WINDOW_WORDS = 50
# Perfect difference sets by period: the differences give every other remainder once.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9),
                     31: (1, 5, 11, 24, 25, 27)}
# Size of the sieve of repeated anchors that every task gets. When it fills up, more
# windows are compared than needed; the result stays the same.
SIEVE_BITS = 28


def _period(window: int) -> int:
    return max(p for p in DIFFERENCE_COVERS if p == 1 or p - 1 <= 0.65 * window)


def _anchors(batch: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors at the cover positions of each text."""
    period = _period(window)
    places, hashes = batch.windows(window - period + 1)
    inside = places - batch.bounds[batch.text_of()[places]]
    cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    chosen = cover[inside % period]
    return places[chosen], hashes[chosen]


def _repeated_anchors(rows: DataFrame, window: int) -> DataFrame:
    """Hashes of anchors that occur in documents with different ids."""
    def emit(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_batches(batch.column(1)):
                places, hashes = _anchors(words, window)
                yield pa.RecordBatch.from_pydict({
                    "anchor": hashes.view(np.int64),
                    "doc_id": ids[words.text_of()[places] + words.first]})

    return (rows.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(emit, "anchor long, doc_id long").groupBy("anchor")
            .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
            .where("least < most").select("anchor"))


def _sieve(anchors: DataFrame, bits: int) -> np.ndarray:
    """Bit map of the anchors' first ``bits`` bits; its size does not depend on their number."""
    place = F.shiftrightunsigned("anchor", 64 - bits)
    filled = (anchors.groupBy(F.shiftright(place, 6).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - bits})"
                                   " & 63 as int))")).alias("bits")).toArrow())
    sieve = np.zeros(1 << bits - 6, np.int64)
    sieve[filled.column(0).to_numpy()] = filled.column(1).to_numpy()
    return sieve.view(np.uint64)


def _repeats(rows: DataFrame, window: int, sieve_bits: int) -> DataFrame:
    """Starts of the windows that also start in a document with a smaller id."""
    shared = rows.sparkSession.sparkContext.broadcast(
        _sieve(_repeated_anchors(rows, window), sieve_bits))
    reach = _period(window)

    def emit(batches):
        sieve = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for words in word_batches(batch.column(2)):
                places, anchors = _anchors(words, window)
                at = anchors >> np.uint64(64 - sieve_bits)
                hit = sieve[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)
                hits = np.zeros(len(words.hashes) + reach + 1, np.int32)
                hits[places + 1] = hit
                hits = np.cumsum(hits)
                starts, hashes = words.windows(window)
                near = hits[starts + reach] > hits[starts]
                starts, hashes = starts[near], hashes[near]
                if not len(starts):
                    continue
                # A second, different hash makes chance matches impossible in practice.
                second = window_hashes(mixed(words.hashes + np.uint64(1)), window)[starts]
                text = words.text_of()[starts]
                yield pa.RecordBatch.from_pydict({
                    "hash": hashes.view(np.int64), "second": second.astype(np.uint32).view(np.int32),
                    "doc_id": ids[text + words.first], "text_hash": keys[text + words.first],
                    "start": (starts - words.bounds[text]).astype(np.int32)})

    windows = (rows.where("doc_id is not null").select("doc_id", "text_hash", "text")
               .mapInArrow(emit, "hash long, second int, doc_id long, text_hash long, start int"))
    first = F.min("doc_id").over(Window.partitionBy("hash", "second"))
    return (windows.withColumn("first", first).where("doc_id > first")
            .groupBy("doc_id", "text_hash").agg(F.collect_list("start").alias("_starts")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id",
                             text: str = "text", sieve_bits: int = SIEVE_BITS,
                             keep_spacing: bool = False) -> DataFrame:
    """``docs`` without the words of windows that start in a document with a smaller id too.

    Words are runs of anything but space, tab and line ends. Windows are judged
    on the input texts. Adds ``n_words`` and ``n_removed``; a column of that
    name is replaced. The words that stay are joined by single spaces; with
    ``keep_spacing``, texts that lose nothing stay as they are. Null text has no words and
    becomes empty. Rows with the same id do not remove each other's words, and
    a row without an id stays whole and removes nothing.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       text_or_empty(text).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    found = saved(_repeats(rows, window, sieve_bits), "repeated-windows")
    full = (docs.drop("n_words", "n_removed").withColumn(text, text_or_empty(text))
            .withColumns({"_doc": F.col(doc_id).cast("long"), "_hash": F.xxhash64(text)})
            .join(found.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"),
                               "_starts"), ["_doc", "_hash"], "left").drop("_doc", "_hash"))
    schema = full.drop("_starts").withColumns({"n_words": F.lit(0).cast("long"),
                                               "n_removed": F.lit(0).cast("long")}).schema

    def keep(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts, n_words, n_removed = [], [], []
            for content, starts in zip(batch.column(at), batch.column("_starts")):
                words = content.as_py().encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    starts = starts.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                whole = keep_spacing and n_removed[-1] == 0
                texts.append(content.as_py().encode() if whole else b" ".join(words))
            columns = dict(zip(batch.schema.names, batch.columns))
            del columns["_starts"]
            columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(n_words, pa.int64()),
                                                        "n_removed": pa.array(n_removed, pa.int64())})

    return full.mapInArrow(keep, schema)


def passage_removal_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated 50-word passages from the documents table; one digest per document."""
    kept = remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
