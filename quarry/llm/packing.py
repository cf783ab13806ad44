"""Pack tokenized documents into fixed windows with a steady mix of sources.

Every source is a queue of tokens, served in turns by deficit round-robin: a
turn takes at most ``quantum`` tokens of one document from the source that is
furthest behind its target share. The turn of a piece follows from its place
in its queue and the queue's weight alone, so all turns are found by sorting,
and deficits carry over windows and partitions without a sequential pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import MAX_CACHED_WORDS, text_encoder, tokenizer_file
from quarry.llm.staging import running_totals, saved, small_batches, text_or_empty
from quarry.session import read_table

WINDOW = 4096
QUANTUM = 512
PIECE_SCHEMA = ("doc_id long, source string, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str, text: str,
             source: str, max_cached: int) -> DataFrame:
    """One saved row per document with its ids; ``row`` tells repeated rows apart."""
    def encode(batches):
        encoder, row = text_encoder(tokenizer, max_cached), TaskContext.get().partitionId() << 33
        width = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            ids = [np.append(np.frombuffer(encoder.encode(x.as_py()), "<u4"), end_id)
                   for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(ids)), pa.int64()), batch.column(0),
                 batch.column(1), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([x.astype(width).tobytes() for x in ids], pa.binary())],
                ["row", "doc_id", "source", "n_tokens", "ids"])
            row += len(ids)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       text_or_empty(source).alias("source"), text_or_empty(text).alias("text"))
    return saved(rows.mapInArrow(encode, "row long, doc_id long, source string, n_tokens long, "
                                         "ids binary"), "encoded")


def _turns(encoded: DataFrame, weights: dict[str, float] | None, quantum: int) -> DataFrame:
    """Pieces of at most ``quantum`` tokens with their place in the packed token stream."""
    queued = running_totals(encoded.select("row", "source", "n_tokens")
                            .withColumn("drawn", F.xxhash64("row")),
                            "n_tokens", ["drawn", "row"], group="source", out="queued")
    shares = encoded.groupBy("source").agg(F.sum("n_tokens").cast("double").alias("weight"))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        shares = shares.withColumn("weight", F.coalesce(given[F.col("source")].cast("double"),
                                                        F.lit(min(weights.values()))))
    start = F.col("turn") * quantum
    pieces = (queued.join(shares, "source")
              .select("row", "source", "n_tokens", "queued", "weight",
                      F.explode(F.expr(f"sequence(0L, (n_tokens - 1) div {quantum})")).alias("turn"))
              .select("row", start.alias("start"),
                      F.least(F.lit(quantum), F.col("n_tokens") - start).alias("length"),
                      ((F.col("queued") + start + quantum / 2) / F.col("weight")).alias("due")))
    return running_totals(pieces, "length", ["due", "row", "start"], out="place")


def window_starts(total: int, window: int) -> list[int]:
    """Where the last, incomplete window is cut: into lengths that are powers of two."""
    place, rest = total - total % window, total % window
    starts = []
    while rest:
        starts.append(place)
        place, rest = place + (1 << rest.bit_length() - 1), rest - (1 << rest.bit_length() - 1)
    return starts


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW,
                   quantum: int = QUANTUM, weights: dict[str, float] | None = None,
                   doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", max_cached: int = MAX_CACHED_WORDS) -> DataFrame:
    """Pieces of all documents, each with its sequence, its offset there and its ids.

    ``weights`` are the target shares of the sources; a source without one gets
    the smallest given, and by default every source gets its share of all
    tokens, which keeps the mix steady to the end. When a queue is empty the others go
    on in proportion. All tokens are packed: full windows first, then what is
    left in sequences of 2048, 1024, ... tokens, so nothing needs padding.
    Null text counts as empty and gives the end id alone; a null source is
    served as the empty source; rows that repeat are packed again.
    ``ids`` holds little-endian unsigned 32-bit integers. A smaller ``max_cached``
    saves memory in the Python workers and costs time; the ids are the same.
    """
    small_batches(docs.sparkSession)
    encoded = _encoded(docs, tokenizer, end_id, doc_id, text, source, max_cached)
    turns = _turns(encoded, weights, quantum)
    total = encoded.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    tail = np.array(window_starts(total, window), np.int64)
    full = total // window

    def cut(batches):
        for batch in batches:
            out = {name: [] for name in ("doc_id", "source", "start", "length", "doc_tokens",
                                         "sequence_id", "offset", "ids")}
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_tokens']}")
                ids = ids.astype("<u4")
                for turn in row["turns"]:
                    start, place, left = turn["start"], turn["place"], turn["length"]
                    while left:
                        sequence = place // window
                        first, stop = sequence * window, (sequence + 1) * window
                        if sequence == full:
                            nth = int(np.searchsorted(tail, place, "right")) - 1
                            sequence, first = full + nth, int(tail[nth])
                            stop = int(tail[nth + 1]) if nth + 1 < len(tail) else total
                        length = min(left, stop - place)
                        for name, value in zip(out, (
                                row["doc_id"], row["source"], start, length, row["n_tokens"],
                                sequence, place - first, ids[start:start + length].tobytes())):
                            out[name].append(value)
                        start, place, left = start + length, place + length, left - length
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()),
                 ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                 ("offset", pa.int64()), ("ids", pa.binary())]))

    by_row = turns.groupBy("row").agg(
        F.collect_list(F.struct("start", "length", "place")).alias("turns"))
    return (encoded.join(by_row, "row").select("doc_id", "source", "n_tokens", "ids", "turns")
            .mapInArrow(cut, PIECE_SCHEMA))


def packed_piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the documents table into windows of 4096 tokens; one row per piece."""
    pieces = pack_documents(read_table(spark, tables, "documents"),
                            tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
