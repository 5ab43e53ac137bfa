"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``. Each round takes the smallest label
    among a node's neighbours, then the label of that label, so long chains
    shorten quickly. Minima are combined before they are shuffled, and every
    round is written out, so nothing depends on the largest component fitting
    into one task.
    """
    both = store(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "component-edges")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        heard = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("heard"))
        )
        nearer = labels.join(heard, "node").select("node", "component", F.least("component", "heard").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = store(
            nearer.join(jump, "near").select("node", F.least("near", "far").alias("after"), F.col("component").alias("before")),
            "components",
        )
        labels = after.select("node", F.col("after").alias("component"))
        if after.where("after <> before").isEmpty():
            return labels
