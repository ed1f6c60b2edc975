"""Connected components of graphs of any size and shape."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.sources.storage import checkpoint_dir

log = logging.getLogger(__name__)


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    With ``larger_only``, the node's larger neighbours are linked; otherwise the
    node itself and its smaller ones.
    """
    if larger_only:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
    linked = sides.join(smallest, "a")
    if larger_only:
        found = linked.where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        found = linked.select("b", "_low").unionByName(smallest.select(F.col("a").alias("b"), "_low"))
        found = found.select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return found.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an undirected graph.

    ``edges`` has the columns ``a`` and ``b``. Large-star and small-star steps
    take turns until each component is one star around its smallest node. Their
    number grows with the logarithm of the longest chain, whatever the order of
    the nodes, and no task holds the neighbours of a node. Each round is
    checkpointed, so a lost executor costs one round at most. Edges with a null
    end are ignored; an edge from a node to itself makes it a node of its own.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    stars, rounds, before = edges.where("a != b"), 0, None
    while True:
        stars = _stars(_stars(stars, larger_only=True), larger_only=False).checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        rounds += 1
        if state == before:
            break
        before = state
    log.info("connected components settled in %d rounds", rounds)
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
