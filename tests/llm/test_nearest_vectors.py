"""Nearest vectors against every pair's inner product, on made-up vectors."""

import numpy as np

from quarry.llm.nearest_vectors import chi_square_bound, nearest_embeddings, nearest_vectors

COLUMNS = "vec_id long, vector array<double>"


def brute_force(rows: dict, queries, k: int) -> dict:
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(df) -> dict:
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_with_lengths_that_differ(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 3
    rows = {i: (centres[i % 12] + rng.normal(size=16)) * rng.uniform(0.5, 2) for i in range(3000)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], COLUMNS)
    got = found(nearest_vectors(df, df.where("vec_id % 20 = 0"), 10, cell_rows=100))
    want = brute_force(rows, range(0, 3000, 20), 10)
    assert set(got) == set(want)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]),
            (5, [None, 1.0]), (6, [1.0, 2.0, 3.0]), *[(i, [0.5, 0.5]) for i in range(60, 7, -1)], (99, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, COLUMNS)
    got = found(nearest_vectors(df, df.where("vec_id < 8"), 5))
    assert got == {0: [(i, 0.5) for i in range(8, 13)]}
    everything = found(nearest_vectors(df, df.where("vec_id = 0"), 100))
    assert [i for i, _ in everything[0]] == [*range(8, 61), 99]
    assert nearest_vectors(df.limit(0), df, 5).count() == 0
    assert nearest_vectors(df, df.limit(0), 5).count() == 0


def test_embeddings_table(spark, odd):
    rows = {r.vec_id: np.array(r.embedding, np.float64)
            for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if r.embedding is not None}
    got = found(nearest_embeddings(spark, odd))
    want = brute_force(rows, [i for i in rows if i % 20 == 0], 20)
    assert np.mean([[i for i, _ in got[q]] == [i for i, _ in want[q]] for q in want]) >= 0.9


def test_chi_square_bound():
    # Table values of the 95 % quantile with 5 and 10 degrees of freedom.
    assert abs(chi_square_bound(0.95, 5) - 11.07) < 0.05
    assert abs(chi_square_bound(0.95, 10) - 18.31) < 0.05
