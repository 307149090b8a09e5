"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step: neighbours of a node are linked to its smallest one.

    ``larger`` moves the neighbours above the node, otherwise those below it.
    The smallest neighbour is an aggregate joined back to the links, so a node
    with very many links is never gathered in one place.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = edges.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.filter("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``component``: the smallest node that each linked node reaches.

    Nodes without links to others have no row. Null ends are ignored. Large
    and small star steps alternate until every node points at its root; the
    number of rounds grows with the logarithm of the longest chain.
    """
    a, b = F.col(a).cast("long"), F.col(b).cast("long")
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .filter((a != b)).distinct(), "links")
    state = None
    while True:
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
