"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b: long); component is the smallest node.

    Alternating star steps: every node ties its larger, then its smaller neighbours to the
    smallest one it knows, until all links of a component point at its smallest node. The number
    of rounds grows with the logarithm of a component's size, each round is two shuffles, and a
    node's neighbours are only reduced to their minimum, never gathered. Links of a node to
    itself give no row; no links give an empty result.
    """
    links = staged(_ordered(links.select("a", "b")))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _ordered(larger)
        smaller = _star(links)
        links = staged(
            _ordered(
                smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                    smaller.select("a", F.col("least").alias("b"))
                )
            )
        )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _star(links: DataFrame) -> DataFrame:
    """``links`` with the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("nearest"))
    return links.join(least, "a").select("a", "b", F.least("a", "nearest").alias("least"))
