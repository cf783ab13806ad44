"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes picks the chunk borders, so an edit
moves only the borders near it. A fingerprint is the set of the chunks'
digests with their lengths; how much length two sets share says how much of
one document is in the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import saved, shuffle_partitions, text_or_empty
from quarry.llm.word_hashes import byte_run_hashes, mixed
from quarry.session import read_table

# Borders need 7 zero bits up to the usual size and 4 from there on.
LEAST, USUAL, MOST = 32, 80, 256
_STRICT, _EASY = np.uint32(0x7F << 25), np.uint32(0x0F << 28)
_GEAR = (mixed(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_BATCH_BYTES = 1 << 18


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' values, each shifted by its distance."""
    out = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        out[step:] += out[:-step] << np.uint32(step)
    return out


def _borders(ends: list[int], strict: list[int], easy: list[int]) -> list[int]:
    """Ends of all chunks of texts that end at ``ends``; the lists hold possible borders."""
    out, start = [], 0
    for end in ends:
        while start < end:
            border = min(start + MOST, end)
            at = bisect_left(strict, start + LEAST)
            if at < len(strict) and strict[at] < start + USUAL:
                border = min(strict[at], border)
            else:
                at = bisect_left(easy, start + USUAL)
                if at < len(easy):
                    border = min(easy[at], border)
            out.append(border)
            start = border
    return out


def chunk_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Per text the sorted set of its chunks: 48 bits of digest and 16 of length each."""
    out, first = [], 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= _BATCH_BYTES):
            size += len(texts[last])
            last += 1
        data = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        ends = np.cumsum([len(t) for t in texts[first:last]])
        hashes = _gear_hashes(data) if len(data) else np.zeros(0, np.uint32)
        # A chunk has at least 32 bytes before its border, all of its own text.
        borders = np.array(_borders(ends.tolist(), (np.flatnonzero(hashes & _STRICT == 0) + 1).tolist(),
                                    (np.flatnonzero(hashes & _EASY == 0) + 1).tolist()), np.int64)
        starts = np.concatenate(([0], borders[:-1]))[:len(borders)]
        chunks = (byte_run_hashes(data, starts, borders) & np.uint64(0xFFFFFFFFFFFF0000)
                  | (borders - starts).astype(np.uint64))
        cuts = np.searchsorted(borders, ends, "right")
        out += [np.unique(x) for x in np.split(chunks, cuts[:-1])]
        first = last
    return out


def as_text(chunks: np.ndarray) -> str:
    """The fingerprint as hexadecimal digits, 16 for each chunk."""
    return chunks.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared length over the length of the smaller set; equal sets give 1, empty ones else 0."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    length = np.uint64(0xFFFF)
    shared = int((np.intersect1d(a, b, assume_unique=True) & length).sum())
    return shared / min(int((a & length).sum()), int((b & length).sum()))


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``; null text counts as empty, whose fingerprint is empty.

    A column named ``fingerprint`` is replaced.
    """
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(x) for x in chunk_sets([t.encode() for t in texts])])

    return docs.drop("fingerprint").withColumn("fingerprint", fingerprint(text_or_empty(text)))


def _compared(ids: list, texts: list[str], following: list[str]) -> dict:
    """Result columns for some documents and the texts that follow them."""
    edited = [(t[:len(t) - len(t) // 2] + n[:len(t) // 2]).encode()
              for t, n in zip(texts, following)]
    own, changed, after = (chunk_sets(x) for x in (
        [t.encode() for t in texts], edited, [t.encode() for t in following]))
    return {"doc_id": ids, "n_chars": [len(t) for t in texts],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
            "fingerprint": [as_text(x) for x in own],
            "edited_fingerprint": [as_text(x) for x in changed],
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, after)]}


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                     ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                     ("near_next", pa.float64())])
_EDGE = pa.schema([("part", pa.int32()), ("text", pa.string()), ("first", pa.string())])
_RESULT_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document (``doc_id``, ``text``) and an edited form of it.

    The edit replaces the second half of the characters by the beginning of the
    next document in descending order of the id; after the last comes the
    first. ``near_edited`` and ``near_next`` are the likeness to the edited text
    and to the next document. Null text counts as empty. Rows that share an id
    follow each other by a hash of the text, so equal ones stand together.

    Texts are sorted into ranges of ids and hashes once, so no text is sampled for the ranges. Each task compares the neighbours in its
    range and saves its first and last text, and the last ones meet their
    successors in a join of one row per task.
    """
    schema = pa.schema([*_RESULT, *_EDGE])

    def within(batches):
        first, ids, texts = None, [], []
        for batch in batches:
            for at in range(0, len(batch), 200):
                ids += batch.column(0)[at:at + 200].to_pylist()
                texts += batch.column(1)[at:at + 200].to_pylist()
                first = texts[0] if first is None else first
                yield pa.RecordBatch.from_pydict(
                    _compared(ids[:-1], texts[:-1], texts[1:])
                    | {name: [None] * (len(ids) - 1) for name in _EDGE.names}, schema=schema)
                ids, texts = ids[-1:], texts[-1:]
        if ids:
            edge = {"doc_id": ids, "part": [TaskContext.get().partitionId()], "text": texts,
                    "first": [first]}
            yield pa.RecordBatch.from_pydict(
                {name: edge.get(name, [None]) for name in schema.names}, schema=schema)

    def across(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                _compared(*(c.to_pylist() for c in batch.columns)), schema=_RESULT)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       text_or_empty("text").alias("text"))
    order = [F.desc("doc_id"), F.xxhash64("text").asc()]
    found = saved(rows.repartitionByRange(shuffle_partitions(docs), *order)
                  .sortWithinPartitions(*order, "text")
                  .mapInArrow(within, f"{_RESULT_COLUMNS}, part int, text string, first string"),
                  "fingerprints")
    edges = found.where("part is not null").select("doc_id", "part", "text", "first")
    parts = edges.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")),
        F.min("part").over(Window.orderBy("part"))).alias("next"))
    joined = (edges.join(parts, "part")
              .join(edges.select(F.col("part").alias("next"), F.col("first").alias("following")), "next")
              .select("doc_id", "text", "following"))
    return (found.where("part is null").drop("part", "text", "first")
            .unionByName(joined.mapInArrow(across, _RESULT_COLUMNS)))


def edited_document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of the documents table, held against half-replaced texts and neighbours."""
    return compare_edits(read_table(spark, tables, "documents"))
