"""Groups of things connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); component is the smallest node.

    Every node takes the smallest label of its neighbours, then the label of the node that its
    own label names, which doubles the distance labels travel each round. Labels are only reduced
    to their minimum, never gathered. Each round is written to the checkpoint folder.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint(eager=True)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
    changed = True
    while changed:
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("label")
        )
        named = nearer.select(F.col("node").alias("_node"), F.col("label").alias("further"))
        step = nearer.join(named, nearer["label"] == named["_node"]).select(
            "node", "before", F.least("label", "further").alias("component")
        ).checkpoint(eager=True)
        changed = not step.where("component != before").isEmpty()
        labels = step.select("node", "component")
    return labels
