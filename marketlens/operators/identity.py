"""Listing URLs that are the same advert, linked through shared listing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import PLACEHOLDER_ID
from .components import connected_components


def listing_identity_clusters(fact: DataFrame, placeholder: str = PLACEHOLDER_ID) -> DataFrame:
    """One row per listing_url: the smallest URL of its component and the
    number of URLs in it. The placeholder id links nothing.

    Every URL is linked to the smallest URL that shares one of its ids, so an
    id on many URLs adds one link each and no pairs.
    """
    ids = (
        fact.where(F.col("listing_id").isNotNull() & (F.col("listing_id") != placeholder))
        .select("listing_url", "listing_id").distinct()
    )
    smallest = ids.groupBy("listing_id").agg(F.min("listing_url").alias("dst"))
    links = ids.join(smallest, "listing_id").select(F.col("listing_url").alias("src"), "dst")
    labels = (
        fact.select("listing_url").distinct()
        .join(connected_components(links).withColumnRenamed("node", "listing_url"), "listing_url", "left")
        .select("listing_url", F.coalesce("component", "listing_url").alias("cluster_id"))
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("listing_url", "cluster_id", "cluster_size")
