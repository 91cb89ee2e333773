"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import staged


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; component = smallest node reachable.

    Every round takes the smallest label among a node and its neighbours and
    then follows that label to its own label, which halves long chains. Labels
    and links stay distributed; the driver only sees the count of changes. A
    node with very many links is folded before the shuffle by the minimum, and
    the join on it can be split at run time.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = staged(pairs.union(pairs.select("b", "a")).distinct(), "component-links")
    labels = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
                    "component-labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy("a").agg(F.min("component").alias("_near")))
        lower = (labels.join(near, labels.node == near.a)
                 .select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("_low")))
        goal = labels.select(F.col("node").alias("_at"), F.col("component").alias("_jump"))
        step = staged(lower.join(goal, F.col("_low") == F.col("_at"), "left")
                      .select("node", "_old", F.least("_low", "_jump").alias("component")), "component-labels")
        labels = step.select("node", "component")
        if step.where("component < _old").isEmpty():
            return labels
