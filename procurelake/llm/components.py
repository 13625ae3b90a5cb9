"""Connected components of a graph of links between texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.common import materialize


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) for every node of ``links`` (``a``, ``b``); the label is
    the smallest node reachable.

    Each round a node takes the smallest label around it, then that label's own
    label, so long chains settle in few rounds. Neighbours are only ever combined
    by grouped minimums; a node with very many links costs no more than its links."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        around = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("nearest"))
        )
        better = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "nearest").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = materialize(
            better.join(jump, "label").select("node", F.least("label", "further").alias("label"), "old"), "labels"
        )
        if new.where("label != old").isEmpty():
            return new.drop("old")
        labels = new.drop("old")
