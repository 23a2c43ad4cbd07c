"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm import corpus


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Connects each node's neighbours, the larger or the other ones, to the least of them and itself."""
    ways = edges.select("a", "b")
    if large:
        ways = ways.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = ways.join(least, "a")
    moved = joined.filter(F.col("b") > F.col("a")) if large else joined.unionByName(least.select("a", F.col("a").alias("b"), "least"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)`` that is not its component's least node.

    Alternates between linking larger and smaller neighbours to the least one, which needs few turns
    even for long chains and never gathers a component in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        edges = corpus.saved(star(star(edges, large=True), large=False), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
