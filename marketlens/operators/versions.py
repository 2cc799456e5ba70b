"""What adverts said from when to when, and how many were online each day.

A listing has one fact row per day at most, so its rows fit into one window
partition or array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("listing_id", "title", "price_kes", "location", "category", "condition", "description_snippet")


def listing_versions(fact: DataFrame) -> DataFrame:
    """One row per longest run of a listing's successive rows with equal values.

    Days on which the listing was missed do not end a version; values that come
    back later start a new one. A past day's values are those of the version with
    valid_from <= day and day < valid_to, or no valid_to."""
    days = Window.partitionBy("listing_url").orderBy("scrape_date")
    rows = fact.select("listing_url", "scrape_date", F.struct(*VALUES).alias("said"))
    starts = ~F.lag("said").over(days).eqNullSafe(F.col("said"))
    numbered = rows.withColumn("starts", starts.cast("long")).withColumn("version", F.sum("starts").over(days))
    runs = numbered.groupBy("listing_url", "version").agg(
        F.min("scrape_date").alias("valid_from"), F.max("scrape_date").alias("last_seen"),
        F.count("*").alias("days_seen"), F.min_by("said", "scrape_date").alias("said"))
    following = F.lead("valid_from").over(Window.partitionBy("listing_url").orderBy("version"))
    return runs.select("listing_url", "version", "valid_from", following.alias("valid_to"), "last_seen", "days_seen", "said.*")


def online_adverts_daily(fact: DataFrame) -> DataFrame:
    """Per category and calendar day: listings online, those of them seen, and the
    share seen.

    A listing is online from its first to its last day and belongs to the category
    of its first row. Each adds a few events (it appears, is seen, is gone), which
    are summed per day before a running sum gives the number online."""
    bounds = fact.agg(F.min("scrape_date").alias("begin"), F.date_add(F.max("scrape_date"), 1).alias("end"))  # one row
    listings = fact.groupBy("listing_url").agg(
        F.min_by("category", "scrape_date").alias("category"), F.collect_list("scrape_date").alias("days"))

    def event(day, seen=0, change=0):
        return F.struct(day.alias("day"), F.lit(seen).alias("seen"), F.lit(change).alias("change"))

    events = F.concat(
        F.transform("days", lambda day: event(day, seen=1)),
        F.array(event(F.array_min("days"), change=1), event(F.date_add(F.array_max("days"), 1), change=-1),
                event(F.col("begin")), event(F.col("end"))))
    daily = listings.crossJoin(F.broadcast(bounds)).select("category", F.explode(events).alias("e")).groupBy(
        "category", "e.day").agg(F.sum("e.seen").alias("seen"), F.sum("e.change").alias("change"))
    # One row per category and day from here on; days without events are filled in.
    days = Window.partitionBy("category").orderBy("day")
    filled = daily.select(
        "category", F.col("day").alias("at"), "seen", F.sum("change").over(days).alias("online_count"),
        F.date_sub(F.lead("day").over(days), 1).alias("until")).where("until is not null").withColumn(
        "day", F.explode(F.sequence("at", "until")))
    seen = F.when(F.col("day") == F.col("at"), F.col("seen")).otherwise(0)
    return filled.select("category", "day", "online_count", seen.alias("seen_count"),
                         (seen / F.nullif("online_count", F.lit(0))).alias("coverage"))
