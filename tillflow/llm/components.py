"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with.

    Returns (node, component) for every node of an edge. Each round links a node's
    larger neighbours, then its smaller ones, to the smallest of them, until
    nothing changes; the number of rounds grows with the logarithm of the graph.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both).filter("b > a").selectExpr("b AS a", "low AS b").distinct()
        near = _to_smallest(links)
        links = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(links.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.selectExpr("a AS node", "b AS component").unionAll(
        roots.selectExpr("node", "node AS component")
    )


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``low``, the smallest of ``a`` and all nodes it is linked to."""
    low = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(low, "a")
