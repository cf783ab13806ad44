"""Influence in a graph against the exact solution of its linear system."""

import numpy as np
import pytest

from quarry.operators.influence import influence
from quarry.plans.graph import friend_influence
from quarry.session import checkpointed


def exact(nodes: list, edges: list, damping: float = 0.85) -> dict:
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    flow = np.zeros((n, n))
    for a, b in edges:
        flow[at[b], at[a]] += 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    solution = np.linalg.solve(np.eye(n) - damping * flow, np.full(n, (1 - damping) / n))
    return dict(zip(nodes, solution))


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("a", "b"), ("a", "c"), ("b", "b"), ("c", "a"), ("d", "a")],  # parallel edges and a loop
    [("a", "b"), ("b", "a"), ("c", "a")],  # two nodes that swap their influence for ever
    [],
])
def test_small_graphs(spark, edges):
    nodes = ["a", "b", "c", "d", "e"]
    got = influence(spark.createDataFrame([(x,) for x in nodes], "id string"),
                    spark.createDataFrame(edges, "src string, dst string"))
    want = exact(nodes, edges)
    assert {r.id: r.influence for r in got.collect()} == pytest.approx(want, rel=0.01)


def test_no_nodes(spark):
    nodes, edges = spark.createDataFrame([], "id string"), spark.createDataFrame([], "src string, dst string")
    assert influence(nodes, edges).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reviewers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    users = spark.read.parquet(f"{tables}/reviewers.parquet").collect()
    known = {u.user_id for u in users}
    edges = [(u.user_id, f) for u in users for f in (u.friends or "").split(", ") if f in known]
    got = {r.user_id: r.influence for r in friend_influence(spark, tables).collect()}
    assert got == pytest.approx(exact(sorted(known), edges), rel=0.01)
    assert sum(got.values()) == pytest.approx(1, rel=0.01)


def test_rounds_do_not_wait_for_the_last_bit_of_influence(spark, monkeypatch):
    saved = []
    monkeypatch.setattr("quarry.operators.influence.checkpointed", lambda df: saved.append(1) or checkpointed(df))
    nodes = list(range(200))
    edges = [(a, (a * m + 1) % 200) for a in nodes for m in (3, 7, 11)]
    got = influence(spark.createDataFrame([(x,) for x in nodes], "id int"),
                    spark.createDataFrame(edges, "src int, dst int"))
    assert {r.id: r.influence for r in got.collect()} == pytest.approx(exact(nodes, edges), rel=0.01)
    assert len(saved) < 35
