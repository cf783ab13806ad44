"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (``a long, b long``).

    The component is its smallest node. Each round every node takes the least
    label next to it, then the label of that label, so long chains shrink
    quickly; rounds go on until no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = checkpointed(both.toDF("node", "next"))
    labels = checkpointed(edges.groupBy("node").agg(F.least(F.min("next"), F.first("node"))
                                                    .alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "next"), "next")
                .select("node", "component").union(labels)
                .groupBy("node").agg(F.min("component").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = checkpointed(near.join(jump, "component")
                           .select("node", F.least("component", "further").alias("component")))
        changed = new.join(labels.withColumnRenamed("component", "old"), "node")
        if not changed.where("component < old").limit(1).count():
            return new
        labels = new
