"""Keeping the published fact table current, load by load.

A refresh takes the loads that came in since the last one and rewrites only the
days that their rows touch. Each refresh is a version of its own: its days, and a
log of what every load changed. Publishing it completes its loads. Readers take
each day from the latest version that holds it, so nothing is overwritten, and a
stopped refresh leaves no trace in what they see.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import local_date, price_tier
from ..operators.staging import FACT_FIELDS, clean_rows, survivor_order
from ..schemas import LISTING, LISTING_FIELDS
from ..session import materialize
from ..sources.pages import CRAWLER_UTC_OFFSET
from .build import MartStore

LOADS_AT_ONCE = 400
FACT = T.StructType([*LISTING.fields, T.StructField("price_category", T.StringType())])
LOG = ("load_date", "scrape_date", "added_count", "changed_count", "fact_rows")


def load_date() -> Column:
    """The local date (UTC+3) on which a raw row was loaded."""
    return local_date("loaded_at", CRAWLER_UTC_OFFSET)


def read_log(store: MartStore) -> DataFrame | None:
    """What each completed load changed, per day; None before the first one."""
    paths = [store.version_path(v, "changes") for v in store.published_versions()]
    return store.spark.read.parquet(*paths) if paths else None


def read_facts(store: MartStore, days: list[datetime.date] | None = None) -> DataFrame:
    """The current fact table, or only some days of it."""
    log, paths = read_log(store), []
    if log is not None:
        kept = log.where("fact_rows > 0").groupBy("scrape_date").agg(F.max("version").alias("version"))
        # One row per day.
        paths = [f"{store.version_path(r.version, 'fct_listings')}/day={r.scrape_date}" for r in kept.collect()
                 if days is None or r.scrape_date in days]
    return store.spark.read.schema(FACT).parquet(*paths) if paths else store.spark.createDataFrame([], FACT)


def fact_steps(before: DataFrame, rows: DataFrame) -> DataFrame:
    """How each (URL, day) changes with the loads of `rows`: one row per load that
    holds it, with its fact row before (`old`) and after (`new`), and whether that
    is the `last` one. Rows of `before` belong to no load and come first."""
    every = before.select(*LISTING_FIELDS, F.lit(None).cast("date").alias("load")).unionByName(
        clean_rows(rows.withColumn("load", load_date()), "load"))
    values = F.struct(*LISTING_FIELDS, price_tier("price_kes", "category").alias("price_category"))
    listing = Window.partitionBy("listing_url", "scrape_date")
    loads = listing.orderBy("load")
    best = (
        every.withColumn("place", F.row_number().over(listing.orderBy(*survivor_order())))
        .groupBy("listing_url", "scrape_date", "load").agg(F.min_by(F.struct("place", values.alias("row")), "place").alias("best")))
    return (
        best.withColumn("best", F.min("best").over(loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("load", "scrape_date", F.lag("best.row").over(loads).alias("old"), F.col("best.row").alias("new"),
                F.lead(F.lit(True)).over(loads).isNull().alias("last")))


def change_log(steps: DataFrame, rows: DataFrame) -> DataFrame:
    """Per load and day with raw rows: listings added and changed, and the day's
    fact rows afterwards."""
    changed = F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    counts = steps.select("load", "scrape_date", F.col("old").isNull().cast("long").alias("added"), changed.cast("long").alias("changed"))
    # Days on which a load brought no usable row are in the log, too.
    touched = rows.select(load_date().alias("load"), "scrape_date", F.lit(0).cast("long").alias("added"), F.lit(0).cast("long").alias("changed"))
    daily = counts.unionByName(touched).groupBy("load", "scrape_date").agg(
        F.sum("added").alias("added_count"), F.sum("changed").alias("changed_count"))
    so_far = Window.partitionBy("scrape_date").orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("fact_rows", F.sum("added_count").over(so_far)).where("load is not null").withColumnRenamed("load", "load_date").select(*LOG)


def refresh_facts(raw: DataFrame, store: MartStore, loads_at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Applies all loads later than the last completed one, in date order, and
    returns the log of all completed loads.

    Run it when a day's load is complete: rows that are added to a completed load
    are not looked for. Several loads are applied in one pass, `loads_at_once` at
    most, with the same log as one by one."""
    spark, done = raw.sparkSession, read_log(store)
    last = done.agg(F.max("load_date")).first()[0] if done is not None else None
    dates = [r.d for r in raw.where(_loaded_from(last, 1)).select(load_date().alias("d")).distinct().orderBy("d").collect()]
    for k in range(0, len(dates), loads_at_once):
        some = dates[k:k + loads_at_once]
        rows = raw.where(_loaded_from(some[0]) & ~_loaded_from(some[-1], 1))
        days = [r.scrape_date for r in rows.select("scrape_date").distinct().collect()]
        steps = materialize(fact_steps(read_facts(store, days), rows))
        version = f"{some[-1]}-{store.new_version()}"
        steps.where("last").select("new.*", F.col("scrape_date").alias("day")).select(*FACT_FIELDS, "day").hint("rebalance", "day").write.partitionBy(
            "day").parquet(store.version_path(version, "fct_listings"))
        change_log(steps, rows).withColumn("version", F.lit(version)).coalesce(1).write.parquet(store.version_path(version, "changes"))
        store.publish(version)
    log = read_log(store)
    return log.select(*LOG) if log is not None else spark.createDataFrame(
        [], "load_date date, scrape_date date, added_count long, changed_count long, fact_rows long")


def _loaded_from(day: datetime.date | None, later: int = 0) -> Column:
    """Whether a row was loaded on a local day or after it, `later` days on. It
    compares the stored column, so that scans can skip what is older."""
    if day is None:
        return F.col("loaded_at").isNotNull()
    start = datetime.datetime.combine(day + datetime.timedelta(days=later), datetime.time(), datetime.timezone.utc)
    start -= datetime.timedelta(hours=CRAWLER_UTC_OFFSET)
    return F.col("loaded_at") >= F.lit(start)
