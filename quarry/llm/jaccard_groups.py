"""Groups of documents with nearly the same word shingles, by a token-group matrix.

Documents with equal shingle sets count once. The others first form groups:
each joins the first document that shares one of a few minimum hashes, if the
two are roughly alike. Links inside a group are sought block by block. For
those between groups a matrix holds, for every shingle, the groups whose
members have it among their leading shingles. Two linked documents always share
some leading shingles, so a group is opened for a document only if the group's
union holds that many of its leading shingles, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import saved, small_batches, text_or_empty
from quarry.llm.word_hashes import WordBatch, mixed, window_hashes, word_batches
from quarry.operators.relational import checked_broadcast
from quarry.session import read_table

SHINGLE_WORDS = 5
PERCENT = 80
HITS = 3  # leading shingles that a document and a group must share
KEYS = 4  # minimum hashes that a document is grouped by
GROUP_PERCENT = 40  # similarity to a group's first document that is enough to join it
BLOCK_SHINGLES = 1 << 17  # a group is compared in blocks of about so many shingles
# Shingles met in this many documents of one small batch are common. They come last in
# every document's order, which saves comparisons; any order gives the same links.
COMMON_IN_BATCH = 3
MAX_COMMON = 1 << 17
SIEVE_BITS = 28


def shingle_sets(batch: WordBatch, size: int):
    """The sorted distinct shingle hashes of each text of a batch."""
    runs = window_hashes(batch.hashes, size)
    for first, last in zip(batch.bounds[:-1], batch.bounds[1:]):
        if last - first >= size:
            yield np.unique(runs[first:last - size + 1])
        else:
            yield window_hashes(batch.hashes[first:last], last - first)[:last - first]


def _profiles(rows: DataFrame, size: int) -> DataFrame:
    """Per document: the size and digest of its set, and its minimum hashes."""
    seeds = mixed(np.arange(1, KEYS + 1, dtype=np.uint64))

    def profile(batches):
        for batch in batches:
            for words in word_batches(batch.column(1), lower=True):
                sets = list(shingle_sets(words, size))
                seen, times = np.unique(np.concatenate(sets), return_counts=True)
                common = seen[times >= COMMON_IN_BATCH].view(np.int64)
                digests = np.array([(mixed(s).sum(), mixed(s + np.uint64(1)).sum()) for s in sets],
                                   np.uint64).view(np.int64)
                keys = [[int(mixed(s ^ seed).min().view(np.int64)) for seed in seeds]
                        if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(words.first, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": digests[:, 0], "set_b": digests[:, 1],
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "common": pa.array([common] + [[]] * (len(sets) - 1), pa.list_(pa.int64()))})

    return saved(rows.mapInArrow(profile, "doc_id long, n_shingles long, set_a long, set_b long, "
                                          "keys array<long>, common array<long>"), "shingle-profiles")


def _leading(s: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that come first: any linked set shares ``HITS`` of them."""
    needed = -(-percent * len(s) // 100)
    size = min(len(s), len(s) - needed + HITS)
    if len(common):
        at = np.searchsorted(common, s)
        is_common = common[np.minimum(at, len(common) - 1)] == s
        s = np.concatenate((s[~is_common], s[is_common]))
    return s[:size]


def _matrix_rows(rows: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """Leading shingles that several documents have: ``token``, ``doc_id``, ``n``."""
    context = rows.sparkSession.sparkContext
    shared_common = context.broadcast(common)

    def leading(texts):
        for words in word_batches(texts, lower=True):
            sets = list(shingle_sets(words, size))
            tokens = [_leading(s, shared_common.value, percent) for s in sets]
            counts = [len(t) for t in tokens]
            yield (words.first + np.repeat(np.arange(len(sets)), counts), np.concatenate(tokens),
                   np.repeat([len(s) for s in sets], counts))

    def emit(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for text, tokens, _ in leading(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"token": tokens.view(np.int64),
                                                  "doc_id": ids[text]})

    repeated = (rows.mapInArrow(emit, "token long, doc_id long").groupBy("token")
                .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                .where("least < most"))
    # A bit map of fixed size; when it fills up, more rows pass and the joins below drop them.
    place = F.expr(f"shiftrightunsigned(token, {64 - SIEVE_BITS})")
    filled = (repeated.groupBy(F.shiftright(place, 6).alias("at"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(token, {64 - SIEVE_BITS})"
                                   " & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    bits[filled.column(0).to_numpy()] = filled.column(1).to_numpy()
    sieve = context.broadcast(bits.view(np.uint64))

    def sift(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for text, tokens, sizes in leading(batch.column(1)):
                at = tokens >> np.uint64(64 - SIEVE_BITS)
                hit = (sieve.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) == 1
                yield pa.RecordBatch.from_pydict({"token": tokens[hit].view(np.int64),
                                                  "doc_id": ids[text[hit]],
                                                  "n": sizes[hit].astype(np.int64)})

    return rows.mapInArrow(sift, "token long, doc_id long, n long")


def _compared(pairs: DataFrame, rows: DataFrame, size: int, percent: int,
              least_percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are at least ``least_percent`` alike.

    ``linked`` tells whether they are ``percent`` alike.
    """
    pairs = saved(pairs, "candidate-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(rows.join(checked_broadcast(nodes)[0], "doc_id", "left_semi"), "candidate-texts")

    def compare(batches):
        for batch in batches:
            sets = []
            for column in (2, 3):
                sets.append([s for words in word_batches(batch.column(column), lower=True)
                             for s in shingle_sets(words, size)])
            same = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
            both = np.array([len(x) + len(y) for x, y in zip(*sets)]) - same
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(100 * same >= percent * both)],
                ["a", "b", "linked"]).filter(pa.array(100 * same >= least_percent * both))

    return saved(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                 .select("a", "b", "text_a", "text_b")
                 .mapInArrow(compare, "a long, b long, linked boolean"), "compared-pairs")


def _parity_maps(sets: list[np.ndarray]) -> np.ndarray:
    """One bit map per set: a bit is 1 if an odd number of the set's hashes fall on it.

    Two maps differ in no more bits than their sets differ in shingles.
    """
    width = 1 << max(10, (4 * sum(map(len, sets)) // len(sets)).bit_length())
    maps = np.zeros((len(sets), width // 64), np.uint64)
    for row, s in zip(maps, sets):
        odd = np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
        row[:] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return maps


def joining_links(sets: list[np.ndarray], labels: np.ndarray, side: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links between sets of side 0 and side 1 that join sets with different labels.

    Each link found merges two labels, so there are fewer links than sets, and
    every further link lies inside one of the merged labels.
    """
    labels, sizes, maps = labels.copy(), np.array([len(s) for s in sets]), _parity_maps(sets)
    right, found = np.flatnonzero(side == 1), []
    for x in np.flatnonzero(side == 0):
        near = right[labels[right] != labels[x]]
        apart = np.bitwise_count(maps[near] ^ maps[x]).sum(1, dtype=np.int64)
        near = near[apart * (100 + percent) <= (100 - percent) * (sizes[near] + sizes[x])]
        for y in near:
            if labels[y] == labels[x]:
                continue
            same = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * same >= percent * (sizes[x] + sizes[y] - same):
                found.append((int(x), int(y)))
                labels[labels == labels[y]] = labels[x]
    return found


def _links_inside(members: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join different ``part`` of one ``grp``; ``members`` has ``doc_id, n, grp, part``.

    A group with several parts is dealt into blocks, and each two blocks meet in
    a task of their own, so neither a task nor the pairs written grow with the group.
    """
    groups = (members.groupBy("grp").agg(F.min("part").alias("low"), F.max("part").alias("high"),
                                         F.sum("n").alias("total"))
              .where("low < high")
              .select("grp", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    dealt = (members.join(groups, "grp")
             .withColumn("block", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")))
    # Rows of one block also meet each other.
    met = (rows.join(checked_broadcast(dealt)[0], "doc_id")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("grp", F.least("block", "other").alias("low"),
                   F.greatest("block", "other").alias("high"), "block", "doc_id", "part", "text"))

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part, block = (table[c].to_numpy() for c in ("doc_id", "part", "block"))
        sets = [s for words in word_batches(table["text"].chunk(0), lower=True)
                for s in shingle_sets(words, size)]
        low, high = block.min(), block.max()
        if low < high:
            found = joining_links(sets, part, (block == high).astype(int), percent)
        elif table["low"][0].as_py() < table["high"][0].as_py():
            found = []  # the other block is empty
        else:
            found = joining_links(sets + sets, np.tile(part, 2), np.repeat([0, 1], len(sets)), percent)
        pairs = np.array(found, np.int64).reshape(-1, 2) % len(sets)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return saved(met.groupBy("grp", "low", "high").applyInArrow(link, "a long, b long"),
                 "links-inside-groups")


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if at least ``percent`` of the union of their word
    shingles is in both; A to Z count as a to z. The component is the smallest
    id reachable by links. A text with fewer words than a shingle is one
    shingle; a null text or one without words has none and is linked with
    nothing. Texts under one repeated id may share its component; a row without
    an id has none.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       text_or_empty(text).alias("text"))
    profiles = _profiles(rows, shingle_words)
    rows = rows.where("doc_id is not null")
    classes = saved(profiles.where("n_shingles > 0 and doc_id is not null")
                    .groupBy("set_a", "set_b", "n_shingles")
                    .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")), "equal-sets")

    keyed = classes.select("node", "n_shingles", F.posexplode("keys").alias("slot", "key"))
    leaders = saved(keyed.groupBy("slot", "key").agg(
        F.min_by(F.struct("node", "n_shingles"), "node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1").select("slot", "key", F.col("leader.node").alias("b"),
                                  F.col("leader.n_shingles").alias("n_b")), "leaders")
    near_size = f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    led = (keyed.toDF("a", "n_a", "slot", "key").join(leaders, ["slot", "key"])
           .where(f"a <> b and {near_size}").select("a", "b").distinct())
    alike = _compared(led, rows, shingle_words, percent, min(percent, GROUP_PERCENT))
    groups = connected_components(alike)
    first_links = alike.where("linked").select("a", "b")
    parts = connected_components(first_links).toDF("doc_id", "part")

    common = np.sort(profiles.select(F.explode("common").alias("token")).groupBy("token").count()
                     .orderBy(F.desc("count"), "token").limit(MAX_COMMON).select("token")
                     .toArrow().column(0).to_numpy().view(np.uint64))
    members = classes.select(F.col("node").alias("doc_id"), "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.col("n_shingles").alias("n"), F.coalesce("component", "doc_id").alias("grp"))
    inside = _links_inside(members.join(parts, "doc_id", "left")
                           .withColumn("part", F.coalesce("part", "doc_id")),
                           rows, shingle_words, percent)
    matrix = saved(_matrix_rows(rows, common, shingle_words, percent)
                   .join(members, ["doc_id", "n"]), "leading-shingles")
    several = (matrix.groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high"))
               .where("low < high").select("token"))
    matrix = saved(matrix.join(several, "token"), "token-groups")
    unions = saved(matrix.groupBy("token", "grp").agg(F.min("n").alias("n_low"),
                                                      F.max("n").alias("n_high")), "group-unions")
    needed = f"least({HITS}, ceil({percent} * n / 100))"
    opened = saved(matrix.join(unions.withColumnRenamed("grp", "other"), "token")
                   .where(f"grp < other and 100 * n_high >= {percent} * n "
                          f"and 100 * n >= {percent} * n_low")
                   .groupBy("doc_id", "n", "other").count().where(f"count >= {needed}")
                   .select("doc_id", "other"), "opened-groups")
    pairs = (matrix.join(opened, "doc_id").select("token", F.col("doc_id").alias("a"),
                                                  F.col("n").alias("n_a"), F.col("other").alias("grp"))
             .join(matrix.withColumnsRenamed({"doc_id": "b", "n": "n_b"}), ["token", "grp"])
             .where(near_size).groupBy("a", "b", "n_a").count()
             .where(f"count >= {needed.replace('* n ', '* n_a ')}").select("a", "b"))
    between = _compared(pairs, rows, shingle_words, percent, percent).select("a", "b")
    links = first_links.union(inside).union(between)
    found = connected_components(links)
    firsts = classes.select("set_a", "set_b", "n_shingles", "node")
    return (profiles.join(firsts, ["set_a", "set_b", "n_shingles"], "left")
            .join(found, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
                    .alias("component_id")))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of the documents table linked by 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, tables, "documents"), shingle_words=4, percent=85)
