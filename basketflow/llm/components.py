"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for edges (a, b) of whole numbers; a component is named by its smallest node.

    Each step takes the smallest label among a node's neighbours and then the
    label of that label, so chains shorten by more than half; it ends when no
    label changes. Nodes without edges don't appear.
    """
    pairs = stored(edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                                .alias("e")).select("e.a", "e.b").distinct())
    labels = stored(pairs.groupBy("a").agg(F.min("b").alias("least"))
                    .select(F.col("a").alias("node"), F.least("a", "least").alias("component")))
    while True:
        near = (pairs.join(labels, F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, F.col("node") == F.col("a"))
                 .select("node", "component", F.least("component", "near").alias("low")))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        moved = stored(lower.join(target, "low")
                       .select("node", F.least("low", "jump").alias("component"),
                               (F.least("low", "jump") < F.col("component")).alias("changed")))
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels
