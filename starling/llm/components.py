"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable. Every round takes the
    smallest label among a node's neighbours and then the label of that
    label, which halves the distance left; labels only ever pass through
    minima, which combine before the shuffle, so a node with very many links
    is no heavy group.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels, "node")
            .select("node", F.least("near", "component").alias("near"), F.col("component").alias("old"))
        )
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = saved(near.join(jump, "near", "left").select("node", F.least("near", "far").alias("component"), "old"), "labels")
        labels = new.select("node", "component")
        if new.where("component <> old").isEmpty():
            return labels
