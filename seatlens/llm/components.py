"""Connected components of a links table by alternating stars.

Every step is a grouped minimum and a join, so no component or list of links
is ever held by one task or the driver, and the number of steps grows with
the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """links (a, b) of any orderable type -> (node, component).

    `component` is the smallest node reachable.  Self-links, repeated links
    and links with a null end are ignored; nodes without links are left out.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    mark = _fingerprint(edges)
    while mark[0]:
        edges = stored(_link_lower_neighbours(_link_higher_neighbours(edges)), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            break
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _link_higher_neighbours(edges: DataFrame) -> DataFrame:
    """Point each node's higher neighbours at the lowest node around it."""
    around = edges.select(F.col("hi").alias("at"), F.col("lo").alias("to")).unionByName(
        edges.select(F.col("lo").alias("at"), F.col("hi").alias("to"))
    )
    lowest = around.groupBy("at").agg(F.min("to").alias("least")).select("at", F.least("at", "least").alias("least"))
    return (
        around.where("to > at").join(lowest, "at").select(F.col("to").alias("hi"), F.col("least").alias("lo")).distinct()
    )


def _link_lower_neighbours(edges: DataFrame) -> DataFrame:
    """Point each node and its lower neighbours at the lowest of them."""
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(lowest, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(lowest.select("hi", F.col("least").alias("lo"))).distinct()
