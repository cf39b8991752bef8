"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.plans.catalog import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node reachable from it.

    Alternates two rewirings until nothing changes: each node hands its larger
    neighbours to the smallest node next to it, then its smaller ones.  Every
    component ends as a star around its smallest node after a number of
    rounds that grows with the logarithm of its diameter.  A round groups and
    joins by node and never pairs a node's neighbours with each other, so a
    node that holds a large share of all links stays cheap.  Each round is
    checkpointed.  Links with a null end and links of a node to itself are
    ignored, so a node without any other link is not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct().checkpoint()
    seen = None
    while (state := _fingerprint(edges)) != seen:
        seen = state
        edges = _towards_smallest(_larger_neighbours(edges)).distinct().checkpoint()
    return edges.select("node", F.col("to").alias("component")).unionByName(
        edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum, equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where(F.col("to") > F.col("node")).join(smallest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("low"))
    moved = edges.join(smallest, "node").where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
    return moved.unionByName(smallest.select("node", F.col("low").alias("to")))
