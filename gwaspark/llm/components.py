"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in an edge.

    ``edges`` has the long columns ``a`` and ``b``. Each step gives a node the smallest
    label among its neighbours and then the label of its label, which halves long chains;
    labels are stored after each step. Neighbours are reduced to a minimum before they
    are shuffled, so a hub with very many edges is no hot group.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    both = materialize(both.distinct(), "edges")
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = materialize(lower, "labels")
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = lower.join(jump, "label", "left").select(
            "node", "old", F.coalesce(F.least("label", "next"), "label").alias("label")
        )
        moved = materialize(moved, "labels")
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
