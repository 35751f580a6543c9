"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Each turn every node takes the smallest label among its neighbours and then
    that label's own label, so distances halve and few turns are needed.  Minima
    are aggregated before they are shuffled and every turn is written to the
    shared folder, so a node with very many links burdens no single task.
    Returns (node, label); an empty link table gives an empty result.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = saved(both.distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                   .select("node", F.least("node", "low").alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        low = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        up = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        turn = saved(low.join(up, "label").select("node", "old", F.least("label", "up").alias("label")), "labels")
        labels = turn.select("node", "label")
        if turn.where("label <> old").isEmpty():
            return labels
