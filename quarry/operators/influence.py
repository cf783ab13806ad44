"""Influence in a directed graph: who is named by influential nodes is influential."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import numbered
from quarry.session import checkpointed


def influence(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``id, influence`` for distinct ``nodes(id)``; the values add up to 1.

    Each node hands its influence on along its ``edges(src, dst)``, parallel
    ones and loops included. Nodes without edges share theirs among all nodes, and
    every node has a base of ``(1 - damping) / n``. Edges need both ends in
    ``nodes``.

    The influence of a node is a sum over rounds: what reaches it along one edge, two
    edges and so on. Once every node's gain shrinks by nearly the same factor from
    round to round, the smallest and the largest factor enclose all that is still to
    come. The rounds end when each value is proven to lie within ``tolerance`` of
    the solution, by these bounds or because the sum of all later gains is too small.
    """
    names = checkpointed(numbered(nodes, "node"))
    known = edges.join(names.toDF("src", "node"), "src").join(names.toDF("dst", "target"), "dst")
    links = checkpointed(known.groupBy("node").agg(F.collect_list("target").alias("targets")))
    n = names.count()
    start = F.lit((1 - damping) / max(n, 1))
    state = checkpointed(names.join(links.select("node", F.lit(False).alias("ends")), "node", "left").select(
        "node", F.coalesce("ends", F.lit(True)).alias("ends"), start.alias("gain"), start.alias("total")))
    ending = F.coalesce(F.sum(F.when(F.col("ends"), F.col("gain"))), F.lit(0.0))
    factor = F.when(F.col("old") > 0, F.col("gain") / F.col("old"))
    shared, rest = state.agg(ending).first()[0], 0.0
    while n:
        given = (links.join(state, "node")
                 .select(F.explode("targets").alias("node"), F.lit(None).cast("boolean").alias("ends"),
                         (F.col("gain") * damping / F.size("targets")).alias("gain"),
                         F.lit(None).cast("double").alias("old"), F.lit(None).cast("double").alias("total")))
        base = state.select("node", "ends", F.lit(damping * shared / n).alias("gain"), F.col("gain").alias("old"),
                            "total")
        state = checkpointed(base.union(given).groupBy("node").agg(
            F.max("ends").alias("ends"), F.sum("gain").alias("gain"), F.max("old").alias("old"),
            (F.max("total") + F.sum("gain")).alias("total")))
        shared, gained, low, high, part = state.agg(
            ending, F.sum("gain"), F.min(factor), F.max(factor), F.max(F.col("gain") / F.col("total"))).first()
        if gained * damping / (1 - damping) <= tolerance * (1 - damping) / n:
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) / 2 * part <= tolerance:
                rest = (least + most) / 2
                break
    return state.join(names, "node").select("id", (F.col("total") + F.col("gain") * rest).alias("influence"))
