"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (src, dst); a component is
    named after its smallest node.

    Each pass links every node's larger neighbours to its smallest neighbour,
    then does the same for the smaller ones. Long chains so fold up in a number
    of passes that grows with the logarithm of their length. Nodes with very
    many links are reduced by partial aggregates and skew-split joins. Every
    pass is checkpointed. Links with a null end are ignored.
    """
    stars = materialize(
        links.filter("src is not null and dst is not null and src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")).distinct())
    state = _fingerprint(stars)
    while state[0]:
        stars = materialize(_to_smaller(_to_larger(stars)))
        before, state = state, _fingerprint(stars)
        if before == state:
            break
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)


def _to_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of it and its neighbours."""
    both = links.union(links.select("root", "node")).toDF("hub", "node")
    smallest = both.groupBy("hub").agg(F.least("hub", F.min("node")).alias("root"))
    return both.join(smallest, "hub").filter("node > hub").select("node", "root").distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("least_root"))
    others = links.join(smallest, "node").filter("root > least_root").select("root", "least_root")
    return smallest.union(others).toDF("node", "root").distinct()


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("h")).first()
    return row.n, row.h or 0
