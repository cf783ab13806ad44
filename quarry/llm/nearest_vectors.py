"""Approximate nearest neighbours by inner product, over stable projections in a kd-tree.

Gaussian projections to a few dimensions keep distances in a known way: the
squared projected distance of two points, divided by their squared distance,
follows a chi-square law. A kd-tree over the projected points cuts them into
cells. A query looks at its nearest cells first and goes on until that law says
that a point nearer than the neighbours found would hardly lie so far out.

The largest inner product is the smallest distance once every vector gets one
more component that makes all lengths equal, and every query is scaled to that
length.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import saved, shuffle_partitions
from quarry.operators.relational import top_k_per_group
from quarry.session import read_table

# Cells that a query visits grow by this factor from one round to the next.
WIDER = 8
# Scores computed at once in a task, which bounds its memory.
_BLOCK = 4_000_000


def usable(vector: Column) -> Column:
    """Whether a vector is not null, holds finite components only, and is not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def chi_square_bound(probability: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with ``probability`` (Wilson-Hilferty)."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(probability) * spread ** 0.5) ** 3


def split_points(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A kd-tree with ``2 ** depth`` leaves: the dimension and the value that split each node.

    Each node is split at the median of its widest dimension; the children of
    node ``i`` are ``2 * i + 1`` and ``2 * i + 2``.
    """
    dims, values = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    own = {0: points}
    for node in range(len(dims)):
        rows = own.pop(node)
        if len(rows):
            dims[node] = np.ptp(rows, axis=0).argmax()
            values[node] = np.median(rows[:, dims[node]])
        right = rows[:, dims[node]] > values[node]
        own[2 * node + 1], own[2 * node + 2] = rows[~right], rows[right]
    return dims, values


def leaf_numbers(points: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The leaf, counted from 0, that each point falls into."""
    dims, values = tree
    node = np.zeros(len(points), np.int64)
    while len(node) and node[0] < len(dims):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] > values[node])
    return node - len(dims)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    """The vectors of an Arrow column as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _projected(vectors: np.ndarray, plane: np.ndarray, length: float, query: bool) -> np.ndarray:
    """Project vectors, extended to equal length, or queries, scaled to it."""
    norms = np.linalg.norm(vectors, axis=1)
    if query:
        return vectors / norms[:, None] * length @ plane[:-1]
    return np.column_stack([vectors, np.sqrt(np.maximum(length ** 2 - norms ** 2, 0))]) @ plane


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Keep the smallest vector of each repeated ``vec_id``; only those rows are shuffled whole."""
    again = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    return rows.join(again, "vec_id", "left_anti").unionByName(
        rows.join(again, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _best_in_cell(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  floor: np.ndarray, k: int):
    """``query position, vec_id, score`` of each query's ``k`` best points of a cell, with ties.

    Points that score below the query's ``floor`` are left out.
    """
    for at in range(0, len(queries), max(1, _BLOCK // len(points))):
        some = slice(at, at + max(1, _BLOCK // len(points)))
        scores = queries[some] @ points.T
        scores[query_ids[some, None] == ids[None]] = -np.inf
        least = floor[some]
        if len(points) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        # Rounding in the product of matrices must not part equal scores.
        row, col = np.nonzero((scores >= (least - 1e-9 * (1 + abs(least)))[:, None]) & (scores > -np.inf))
        for part in range(0, len(row), 100_000):
            r, c = row[part:part + 100_000], col[part:part + 100_000]
            yield at + r, ids[c], (queries[at + r] * points[c]).sum(axis=1)


def _distinct_points(parts: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a cell. Of equal vectors the ``k + 1`` smallest ids suffice for any query."""
    ids, points = (np.concatenate(x) for x in zip(*parts))
    copies = pd.Series(range(len(ids))).groupby([p.tobytes() for p in points]).cumcount().to_numpy()
    return ids[copies <= k], points[copies <= k]


def _search_cells(k: int, dim: int):
    """Arrow function over rows sorted by cell, the points of a cell before its queries."""
    def search(batches):
        cell, parts, held = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            borders = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *borders], [*borders, len(keys)]):
                ids, vectors = (batch.column(i)[start:end] for i in (3, 4))
                ids, vectors = ids.to_numpy(), _matrix(vectors, dim)
                if cell != tuple(keys[start][:2]):
                    cell, parts, held = tuple(keys[start][:2]), [], None
                if not keys[start][2]:
                    parts.append((ids, vectors))
                    continue
                held = held or _distinct_points(parts, k)
                floor = np.nan_to_num(batch.column(5)[start:end].to_numpy(zero_copy_only=False), nan=-np.inf)
                for row, near, score in _best_in_cell(*held, ids, vectors, floor, k):
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": ids[row], "vec_id": near, "score": score})
    return search


def _place_points(tree, plane: np.ndarray, length: float, slices: np.ndarray | None = None):
    """Arrow function that finds the cell of each point.

    Without ``slices``, the number of them that each cell is divided into, the
    result is one row per cell with the number and extent of its points.
    """
    def place(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            points = _projected(_matrix(vectors, len(plane) - 1), plane, length, query=False)
            cell = leaf_numbers(points, tree)
            if slices is None:
                found, at = np.unique(cell, return_inverse=True)
                own = [points[at == i] for i in range(len(found))]
                yield pa.RecordBatch.from_pydict(
                    {"cell": found, "n": [len(x) for x in own],
                     "low": [x.min(axis=0) for x in own], "high": [x.max(axis=0) for x in own]})
            else:
                mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                yield pa.RecordBatch.from_pydict(
                    {"cell": cell, "slice": mixed.astype(np.int64) % slices[cell],
                     "is_query": np.zeros(len(ids), np.int64), "id": ids, "vector": vectors,
                     "floor": np.full(len(ids), np.nan)})
    return place


def _route_queries(boxes: np.ndarray, slices: np.ndarray, plane: np.ndarray, length: float,
                   first: int, last: int, bound: float):
    """Arrow function that sends each query to its ``first`` to ``last`` nearest cells.

    Cells without points, and those that the chi-square test rules out, are skipped.
    """
    def route(batches):
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), len(plane) - 1)
            floor = batch.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
            points = _projected(vectors, plane, length, query=True)
            # Squared distance to the worst neighbour so far; equal vectors differ by rounding.
            reach = 2 * length * (length - floor / np.linalg.norm(vectors, axis=1))
            reach = np.where(np.isnan(floor), np.inf, np.maximum(reach, 1e-9 * length ** 2))
            step = max(1, _BLOCK // len(slices))
            for some in (slice(at, at + step) for at in range(0, len(ids), step)):
                far = sum(np.maximum(np.maximum(low - x[:, None], x[:, None] - high), 0) ** 2
                          for x, low, high in zip(points[some].T, *boxes))
                far[:, slices == 0] = np.inf
                order = np.argsort(far, axis=1, kind="stable")[:, first:last]
                near = np.take_along_axis(far, order, axis=1)
                row, rank = np.nonzero((near <= bound * reach[some, None]) & (near < np.inf))
                cell = order[row, rank]
                times = slices[cell]
                row, cell = np.repeat(row + some.start, times), np.repeat(cell, times)
                before = np.repeat(np.cumsum(times) - times, times)
                yield pa.RecordBatch.from_pydict(
                    {"cell": cell, "slice": np.arange(len(row)) - before,
                     "is_query": np.ones(len(row), np.int64), "id": ids[row],
                     "vector": batch.column(1).take(pa.array(row)), "floor": floor[row]})
    return route


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, dims: int = 10,
                    probability: float = 0.95, cell_rows: int = 50_000, sample_rows: int = 100_000,
                    seed: int = 7) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest inner product with each query.

    Both inputs hold ``vec_id long`` and ``vector`` (an array of numbers). Every
    row of ``vectors`` is indexed and a candidate, but for the query's own
    ``vec_id``. Scores are exact; ties go to the smaller ``vec_id``. A true
    neighbour is missed with at most about ``1 - probability``.

    Null vectors, all-zero ones, those with null or non-finite components and
    those of another length than the most common one take no part. Of different
    vectors under one id the smallest counts. Empty inputs give no rows.

    The tree is fitted on about ``sample_rows`` points. It has at least as many
    cells as the session has shuffle partitions, and cells of more than
    ``cell_rows`` points are searched in slices of that size, whatever they hold.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    shape = (good.groupBy(F.size("vector").alias("dim"))
             .agg(F.count("*").alias("n"), F.max(norm).alias("length"))
             .orderBy(F.desc("n"), "dim").first())
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, n, length = shape
    plane = np.random.default_rng(seed).standard_normal((dim + 1, dims))
    rows = _one_per_id(good.where(F.size("vector") == dim).select("vec_id", "vector"))
    asked = _one_per_id(queries.where(usable(F.col("vector")) & (F.size("vector") == dim))
                        .select("vec_id", "vector"))

    sample = rows.select("vector").sample(min(1.0, sample_rows / n), seed).toPandas()["vector"]
    points = np.array(sample.tolist(), np.float64).reshape(-1, dim)
    cells = min(max(shuffle_partitions(vectors), n // cell_rows), max(1, len(points) // 16))
    tree = split_points(_projected(points, plane, length, query=False), int(np.ceil(np.log2(cells))))
    extents = (rows.mapInArrow(_place_points(tree, plane, length),
                               "cell long, n long, low array<double>, high array<double>")
               .groupBy("cell").agg(F.sum("n"), *[f(F.get(side, i)) for side, f in
                                                  (("low", F.min), ("high", F.max)) for i in range(dims)]))
    boxes, slices = np.zeros((2, dims, len(tree[0]) + 1)), np.zeros(len(tree[0]) + 1, np.int64)
    for cell, size, *sides in extents.collect():
        boxes[:, :, cell], slices[cell] = np.reshape(sides, (2, dims)), -(-size // cell_rows)

    kind = rows.schema["vector"].dataType.simpleString()
    placed = f"cell long, slice long, is_query long, id long, vector {kind}, floor double"
    points = rows.mapInArrow(_place_points(tree, plane, length, slices), placed)
    best, first, last = None, 0, 1
    while first < len(slices):
        state = asked.withColumn("floor", F.lit(None).cast("double"))
        if best is not None:
            worst = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"),
                                                          F.col("score").alias("floor"))
            state = asked.join(worst, "vec_id", "left")
        visits = state.select("vec_id", "vector", "floor").mapInArrow(
            _route_queries(boxes, slices, plane, length, first, last,
                           chi_square_bound(probability, dims)), placed)
        keys = ["cell", "slice", "is_query"]
        found = (points.unionByName(visits).repartition(shuffle_partitions(vectors), "cell", "slice")
                 .sortWithinPartitions(*keys, "id")
                 .mapInArrow(_search_cells(k, dim), "query_id long, vec_id long, score double"))
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = saved(top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k),
                     "nearest-vectors")
        first, last = last, last * WIDER
    return best.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is divisible by ``every``."""
    vectors = read_table(spark, tables, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k)
