"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Each round takes the smallest label among neighbours and then the label's own label, so long
    chains shrink by more than half a round. Rounds end when no label changes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.where("a != b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        lower = stored(lower, "labels")
        jumps = lower.select(F.col("a").alias("label"), F.col("label").alias("next"))
        after = stored(lower.join(jumps, "label").select("a", F.col("next").alias("label"), "old"), "labels")
        if after.where("label != old").isEmpty():
            return after.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels = after.drop("old")
