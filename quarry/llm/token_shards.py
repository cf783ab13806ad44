"""Token ids of a corpus as wavelet-matrix shards.

Documents are sorted by id, encoded and cut into shards of bounded size. A
shard is one row of a compressed Parquet table: its documents, their ends, and
the ids as bit planes. The planes answer what token stands at a place, how
often a token occurs and where, without decoding the shard.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import text_encoder, tokenizer_file
from quarry.llm.staging import shuffle_partitions, text_or_empty
from quarry.session import new_output_dir, read_table

SHARD_TOKENS = 2_000_000
_BLOCK = 512  # bits between two entries of a plane's rank table
SHARD_SCHEMA = ("part int, shard int, first_token long, n_tokens long, doc_ids array<long>, "
                "ends array<long>, planes binary")


class WaveletMatrix:
    """A sequence of ids below ``2 ** levels`` as one bit plane per level.

    The first plane holds the ids' highest bits. Each next plane holds the next
    bit after all ids with a 0 in the plane before have moved to the front, in
    order. Every plane carries its running number of ones per 512 bits.
    """

    def __init__(self, size: int, planes: np.ndarray, ranks: np.ndarray, zeros: np.ndarray):
        self.size, self._planes, self._ranks, self._zeros = size, planes, ranks, zeros
        self.levels = len(planes)

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> WaveletMatrix:
        """Planes of ``ids``."""
        blocks = -(-len(ids) // _BLOCK)
        planes = np.zeros((levels, blocks * _BLOCK // 8), np.uint8)
        ranks = np.zeros((levels, blocks + 1), np.uint32)
        zeros = np.zeros(levels, np.uint64)
        row = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels):
            ones = (row >> (levels - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[level, :len(packed)] = packed
            counts = np.bitwise_count(planes[level]).reshape(blocks, _BLOCK // 8).sum(1, dtype="u4")
            np.cumsum(counts, out=ranks[level, 1:])
            zeros[level] = len(row) - int(ranks[level, -1])
            row = np.concatenate((row[~ones], row[ones]))
        return cls(len(ids), planes, ranks, zeros)

    def to_bytes(self) -> bytes:
        """Header, zeros per plane, rank tables and planes, all little-endian."""
        head = np.array([self.size, self.levels], "<u8")
        return b"".join(x.tobytes() for x in (head, self._zeros, self._ranks, self._planes))

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        """The matrix that :meth:`to_bytes` wrote."""
        size, levels = (int(x) for x in np.frombuffer(data, "<u8", 2))
        blocks = -(-size // _BLOCK)
        at = 16 + 8 * levels
        zeros = np.frombuffer(data, "<u8", levels, 16)
        ranks = np.frombuffer(data, "<u4", levels * (blocks + 1), at).reshape(levels, -1)
        planes = np.frombuffer(data, np.uint8, offset=at + ranks.nbytes).reshape(levels, -1)
        return cls(size, planes, ranks, zeros)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        row = np.zeros(self.size, np.uint16 if self.levels <= 16 else np.uint32)
        for level in reversed(range(self.levels)):
            ones = np.unpackbits(self._planes[level], count=self.size,
                                 bitorder="little").astype(bool)
            zeros, above = int(self._zeros[level]), np.empty_like(row)
            above[~ones] = row[:zeros]
            above[ones] = row[zeros:] | row.dtype.type(1 << (self.levels - 1 - level))
            row = above
        return row

    def _ones_before(self, level: int, place: int) -> int:
        block = place // _BLOCK
        start = block * _BLOCK // 8
        bits = int.from_bytes(self._planes[level, start:start + _BLOCK // 8].tobytes(), "little")
        return int(self._ranks[level, block]) + (bits & (1 << place % _BLOCK) - 1).bit_count()

    def _follow(self, level: int, bit: int, place: int) -> int:
        ones = self._ones_before(level, place)
        return int(self._zeros[level]) + ones if bit else place - ones

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        out = 0
        for level in range(self.levels):
            bit = self._planes[level, place // 8] >> place % 8 & 1
            out, place = out << 1 | int(bit), self._follow(level, bit, place)
        return out

    def _range(self, token: int, stop: int) -> tuple[int, int]:
        first, last = 0, stop
        for level in range(self.levels):
            bit = token >> (self.levels - 1 - level) & 1
            first, last = self._follow(level, bit, first), self._follow(level, bit, last)
        return first, last

    def count(self, token: int, stop: int | None = None) -> int:
        """Occurrences of ``token`` before ``stop``, by default in the whole sequence."""
        if token >> self.levels:
            return 0
        first, last = self._range(token, self.size if stop is None else stop)
        return last - first

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Place of the ``nth`` such bit, counted from 0."""
        ranks = self._ranks[level].astype(np.int64)
        if not bit:
            ranks = np.arange(len(ranks)) * _BLOCK - ranks
        block = int(np.searchsorted(ranks, nth, "right")) - 1
        start = block * _BLOCK // 8
        bits = np.unpackbits(self._planes[level, start:start + _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[nth - ranks[block]])

    def places(self, token: int) -> list[int]:
        """All places of ``token``, ascending."""
        if token >> self.levels:
            return []
        out = []
        for place in range(*self._range(token, self.size)):
            for level in reversed(range(self.levels)):
                bit = token >> (self.levels - 1 - level) & 1
                place = self._select(level, bit, place - bit * int(self._zeros[level]))
            out.append(place)
        return sorted(out)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       doc_id: str = "doc_id", text: str = "text",
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the shards, in ascending document order, to ``path``.

    Each document's ids end with ``end_id``; null text counts as empty, rows
    that repeat are kept, and a null id sorts first. A shard closes after the
    document that fills it. ``part`` and ``shard`` give the shards' order.
    """
    def encode(batches):
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        levels = max(1, (max(encoder.vocabulary_size - 1, end_id)).bit_length())
        end = end_id.to_bytes(4, "little")
        shard, first, ids, docs_in, ends, size = 0, 0, [], [], [], 0

        def close():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"), levels)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                 "first_token": pa.array([first], pa.int64()),
                 "n_tokens": pa.array([size], pa.int64()),
                 "doc_ids": pa.array([docs_in], pa.list_(pa.int64())),
                 "ends": pa.array([ends], pa.list_(pa.int64())),
                 "planes": pa.array([matrix.to_bytes()], pa.binary())})

        for batch in batches:
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = encoder.encode(content.as_py()) + end
                ids.append(data)
                size += len(data) // 4
                docs_in.append(doc)
                ends.append(size)
                if size >= shard_tokens:
                    yield close()
                    shard, first, ids, docs_in, ends, size = shard + 1, first + size, [], [], [], 0
        if docs_in:
            yield close()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    (rows.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards in ``path``; ``first_token`` counts from the start of the corpus."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
             .select("part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    # One row per range partition of the writing job: few, however large the corpus.
    return (shards.join(F.broadcast(parts), "part")
            .withColumn("first_token", F.col("first_token") + F.col("_carried")).drop("_carried"))


def document_tokens(shards: DataFrame) -> DataFrame:
    """Per document of the shards: its start in the corpus, its number of ids, and the
    crc32 of the ids as little-endian unsigned 32-bit integers."""
    def decode(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(shard["planes"]).ids().astype("<u4")
                ends = np.array(shard["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": pa.array(starts + shard["first_token"], pa.int64()),
                    "n_tokens": pa.array(ends - starts, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                                          pa.int64())})

    return (shards.select("first_token", "doc_ids", "ends", "planes")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents table as token shards and report each document as read back."""
    path = new_output_dir(spark, "token-shards")
    write_token_shards(read_table(spark, tables, "documents"), path,
                       tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return document_tokens(read_token_shards(spark, path))
