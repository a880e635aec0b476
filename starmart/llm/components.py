"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, beside all its neighbours."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(links: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest of them, which at least halves long chains. A hot node's links are
    combined before the shuffle and split by adaptive joins. Nodes without a
    link to another node do not appear. Links with a null end are ignored.
    ``save`` stores the links after each round.
    """
    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _closest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        near = _closest(large)
        small = near.select("a", F.col("low").alias("b")).union(near.select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = save(small.where("a <> b").distinct())
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
