"""Rebuilding the whole listing history from the archive of captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import CATEGORIES, DEFAULT_ORIGIN
from ..operators import pages, staging
from ..operators.feed import surrogate_id
from ..sources.raw_store import _hadoop_path
from . import build
from .load import RunLog

BATCH_DAYS = 31


def rebuild_raw_store(spark: SparkSession, captures: DataFrame, folder: str, origin: str = DEFAULT_ORIGIN,
                      batch_days: int = BATCH_DAYS) -> DataFrame:
    """The first-seen listings of every run, stored by scrape date and category.

    Days are decoded in batches, each in one job, and logged once stored. A run
    that was stopped goes on with the days missing from the log; those it had half
    written are replaced. Pages of unknown categories give no rows and are listed
    under `unknown_pages`. `has_key` tells whether the site gave the listing its id."""
    store, log = f"{folder}/raw_store", RunLog(spark, f"{folder}/completed_days")
    known = captures.where(F.col("category").isin(list(CATEGORIES)))
    days = sorted(r.run_date for r in known.select("run_date").distinct().collect())
    done = log.completed()
    pending = [day for day in days if day not in done]
    if not done:
        unknown = captures.where(~F.col("category").isin(list(CATEGORIES)) | F.col("category").isNull())
        unknown.groupBy("run_date", "category", "page_num").agg(F.count("*").alias("captures")).write.mode("overwrite").parquet(
            f"{folder}/unknown_pages")
    for start in range(0, len(pending), batch_days):
        batch = pending[start:start + batch_days]
        listings = pages.extract_runs(known.where(F.col("run_date").isin(batch) & F.col("html").isNotNull()), origin)
        listings.hint("rebalance", "scrape_date", "category").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("scrape_date", "category").parquet(store)
        log.record(batch)
    kind = pages.extract_runs(known.limit(0), origin).schema
    path, fs = _hadoop_path(spark, store)
    return spark.read.schema(kind).parquet(store) if fs.exists(path) else spark.createDataFrame([], kind)


def fact_of_pages(raw: DataFrame) -> DataFrame:
    """The fact table of rebuilt listings. An id made up for a listing without one
    does not decide between rows of one URL and day; the survivor gets its own."""
    own = raw.withColumn("listing_id", F.when(F.col("has_key"), F.col("listing_id")))
    fact = staging.fct_listings(staging.stage_listings(own))
    return fact.withColumn("listing_id", F.coalesce("listing_id", surrogate_id("listing_url", "scrape_date")))


def rebuild_from_pages(spark: SparkSession, captures: DataFrame, folder: str, store: build.MartStore,
                       origin: str = DEFAULT_ORIGIN, raise_on_failure: bool = True) -> build.BuildResult:
    """Rebuilds the raw store under `folder`, then fact table, marts and checks."""
    return build.build_marts(rebuild_raw_store(spark, captures, folder, origin), store, raise_on_failure, fact_of_pages)
