"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Nodes may be of any type that has an order.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    steps grows with the logarithm of the longest path, and the edges never
    become more.  Each step is written to shared storage, so a lost executor
    costs one step at most.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = _to_smallest(larger)
        links = materialize(smaller.select(F.explode(F.array(
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` with ``m``: the smallest of node ``a`` and its neighbours.

    The smallest are written first: of a join between two scans, Spark can
    split the links of a node that has very many.
    """
    smallest = materialize(links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("m")))
    return links.join(smallest, "a")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
