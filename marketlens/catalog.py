"""Named jobs over a data folder: each takes (spark, data_dir) and returns a
DataFrame.

`data_dir` holds the stored tables as `<name>.parquet`. Jobs that write
(staging files, the raw store, published marts, stream sinks) write under a
fresh run folder inside the session's shared work folder (see `session`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.rules import CATEGORIES
from .operators import approx, feed, history, identity, loads, marts, pages, quality, reports, staging, tagged
from .operators import condition_model as cond_model
from .operators import market_cube as cube
from .operators import price_checks, price_estimates, price_levels, versions
from .plans import backfill, build, daily, extract, load, refresh
from .schemas import LISTING_FIELDS
from .session import new_run_folder
from .sources import pages as pages_source
from .sources import staging_csv
from .sources.raw_store import OverlayStore, RawStore
from .sources.tables import read_table, table_path


# ---------------------------------------------------------------- inputs

def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_listings(raw_listings(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table; built by the first job that asks for it."""
    return build.stored_fact(spark, table_path(data_dir, "raw_listings"))


def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return daily.build_models(_fact(spark, data_dir))


def _latest_day(df: DataFrame, column: str):
    """The greatest value of a date column (one scalar on the driver)."""
    return df.agg(F.max(column)).first()[0]


# ---------------------------------------------------------------- staging and marts

def stage_listings(spark, data_dir):
    return _staged(spark, data_dir)


def fct_listings(spark, data_dir):
    return staging.fct_listings(_staged(spark, data_dir))


def price_tier(spark, data_dir):
    return staging.price_tier_rows(_staged(spark, data_dir))


def cars_by_make(spark, data_dir):
    return marts.cars_by_make(_fact(spark, data_dir))


def category_volume(spark, data_dir):
    return marts.category_volume(_fact(spark, data_dir))


def price_by_location(spark, data_dir):
    return marts.price_by_location(_fact(spark, data_dir))


# ---------------------------------------------------------------- tags

def car_make_open(spark, data_dir):
    return tagged.car_make_open_rows(_fact(spark, data_dir))


def car_make_closed(spark, data_dir):
    return tagged.car_make_closed_rows(_fact(spark, data_dir))


def phone_brand_full(spark, data_dir):
    return tagged.phone_brand_full_rows(_fact(spark, data_dir))


def phone_brand_report(spark, data_dir):
    return tagged.phone_brand_report_rows(_fact(spark, data_dir))


def price_band(spark, data_dir):
    return reports.price_band_rows(_fact(spark, data_dir))


def make_tagger_disagreement(spark, data_dir):
    return tagged.make_tagger_disagreement(_fact(spark, data_dir))


def brand_tagger_disagreement(spark, data_dir):
    return tagged.brand_tagger_disagreement(_fact(spark, data_dir))


def make_daily_volume(spark, data_dir):
    return tagged.make_daily_volume(_fact(spark, data_dir))


def car_make_city_prices(spark, data_dir):
    return tagged.car_make_city_prices(_fact(spark, data_dir))


# ---------------------------------------------------------------- reports

def category_summary(spark, data_dir):
    return reports.category_summary(_fact(spark, data_dir))


def daily_volume(spark, data_dir):
    return reports.daily_volume(marts.category_volume(_fact(spark, data_dir)))


def total_stats(spark, data_dir):
    return reports.total_stats(_fact(spark, data_dir))


def price_tiers(spark, data_dir):
    return reports.price_tiers(_fact(spark, data_dir))


def cars_overview(spark, data_dir):
    return reports.cars_overview(_fact(spark, data_dir))


def cars_price_buckets(spark, data_dir):
    return reports.cars_price_buckets(_fact(spark, data_dir))


def top_makes(spark, data_dir):
    return reports.top_makes(marts.cars_by_make(_fact(spark, data_dir)))


def cars_by_city(spark, data_dir):
    return reports.cars_by_city(marts.price_by_location(_fact(spark, data_dir)))


def cars_price_tiers(spark, data_dir):
    return reports.cars_price_tiers(_fact(spark, data_dir))


def phones_overview(spark, data_dir):
    return reports.phones_overview(_fact(spark, data_dir))


def brand_prices(spark, data_dir):
    return reports.brand_prices(_fact(spark, data_dir))


def condition_breakdown(spark, data_dir):
    return reports.condition_breakdown(_fact(spark, data_dir))


def phones_by_city(spark, data_dir):
    return reports.phones_by_city(marts.price_by_location(_fact(spark, data_dir)))


def phones_tiers(spark, data_dir):
    return reports.phones_tiers(_fact(spark, data_dir))


# ---------------------------------------------------------------- checks

def check_not_null(spark, data_dir):
    return quality.check_not_null(_models(spark, data_dir))


def check_accepted_values(spark, data_dir):
    return quality.check_accepted_values(_models(spark, data_dir))


def check_unique(spark, data_dir):
    return quality.check_unique(marts.cars_by_make(_fact(spark, data_dir)), ("rank",))


def quality_report(spark, data_dir):
    return quality.quality_checks(_models(spark, data_dir))


# ---------------------------------------------------------------- history

def listing_lifetimes(spark, data_dir):
    return history.listing_lifetimes(_fact(spark, data_dir))


def price_changes(spark, data_dir):
    return history.price_changes(_fact(spark, data_dir))


def price_drop_listings(spark, data_dir):
    return history.price_drop_listings(_fact(spark, data_dir))


def new_listings_daily(spark, data_dir):
    return history.new_listings_daily(_fact(spark, data_dir))


def snapshot_diff(spark, data_dir):
    """Compares the latest day with the day before it."""
    fact = _fact(spark, data_dir)
    day_b = _latest_day(raw_listings(spark, data_dir), "scrape_date")
    day_a = day_b - datetime.timedelta(days=1) if day_b is not None else None
    return history.snapshot_diff(fact, day_a, day_b)


def listing_identity_clusters(spark, data_dir):
    return identity.listing_identity_clusters(_fact(spark, data_dir))


def stale_reload_duplicates(spark, data_dir):
    return history.stale_reload_duplicates(raw_listings(spark, data_dir))


# ---------------------------------------------------------------- approximate

def approx_median_price_by_make(spark, data_dir):
    return approx.approx_median_price_by_make(_fact(spark, data_dir))


def approx_distinct_listings(spark, data_dir):
    return approx.approx_distinct_listings(_fact(spark, data_dir))


def approx_price_quantiles(spark, data_dir):
    return approx.approx_price_quantiles(_fact(spark, data_dir))


# ---------------------------------------------------------------- advert feed

def _feed(spark, data_dir):
    return read_table(spark, data_dir, "advert_feed")


def adverts_to_listings(spark, data_dir):
    return feed.adverts_to_listings(_feed(spark, data_dir))


def dedup_first_seen(spark, data_dir):
    return feed.dedup_first_seen(_feed(spark, data_dir))


def feed_to_listings(spark, data_dir):
    return feed.feed_to_listings(_feed(spark, data_dir))


def canonical_url(spark, data_dir):
    return feed.canonical_url_rows(_feed(spark, data_dir))


def id_from_url(spark, data_dir):
    return feed.id_from_url_rows(_feed(spark, data_dir))


def listing_key(spark, data_dir):
    return feed.listing_key_rows(_feed(spark, data_dir))


def condition_from_attrs(spark, data_dir):
    return feed.condition_rows(_feed(spark, data_dir))


def description_snippet(spark, data_dir):
    return feed.description_snippet_rows(_feed(spark, data_dir))


def normalize_location(spark, data_dir):
    return feed.location_rows(_feed(spark, data_dir))


def parse_price(spark, data_dir):
    return feed.parse_price_rows(_feed(spark, data_dir))


def resolve_price(spark, data_dir):
    return feed.resolve_price_rows(_feed(spark, data_dir))


# ---------------------------------------------------------------- staging files and loads

def _files(spark, data_dir):
    return read_table(spark, data_dir, "drop_files")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "drop_rows")


def _latest_run(spark, data_dir):
    return _latest_day(_files(spark, data_dir), "run_date")


def type_raw(spark, data_dir):
    return loads.type_raw(_lines(spark, data_dir))


def load_rejects(spark, data_dir):
    return loads.load_rejects(_files(spark, data_dir), _lines(spark, data_dir))


def read_staging_csv(spark, data_dir):
    """The staging lines the latest run reads."""
    return loads.read_staging_lines(_files(spark, data_dir), _lines(spark, data_dir), _latest_run(spark, data_dir))


def daily_load_raw(spark, data_dir):
    """Loads the latest run into a new raw store and counts what it stored."""
    run = new_run_folder(spark, "daily_load_raw")
    store = RawStore(spark, f"{run}/raw_store")
    return load.daily_load_raw(
        spark, _files(spark, data_dir), _lines(spark, data_dir), _latest_run(spark, data_dir),
        store, rejects_path=f"{run}/rejects",
    )


def replace_partition(spark, data_dir):
    """Applies the latest run's attempts in order to a new raw store and shows
    that run's slices afterwards."""
    run = new_run_folder(spark, "replace_partition")
    store = RawStore(spark, f"{run}/raw_store")
    files, lines = _files(spark, data_dir), _lines(spark, data_dir)
    day = _latest_run(spark, data_dir)
    day_files = files.where(F.col("run_date") == F.lit(day).cast("date"))
    attempts = sorted({r["attempt"] for r in day_files.select("attempt").distinct().collect()})
    for attempt in attempts:
        load.load_runs(spark, day_files.where(F.col("attempt") <= attempt), lines, [day], store)
    stored = store.read().where(F.col("scrape_date") == F.lit(day).cast("date"))
    return stored.select("file_id", "line_no", "shard", *LISTING_FIELDS)


def replay_staging_loads(spark, data_dir):
    run = new_run_folder(spark, "replay_staging_loads")
    store = RawStore(spark, f"{run}/raw_store")
    log = load.RunLog(spark, f"{run}/completed_runs")
    out = load.replay_staging_loads(
        spark, _files(spark, data_dir), _lines(spark, data_dir), store, log, rejects_path=f"{run}/rejects",
        lines_folder=f"{run}/lines_by_run",
    )
    return out.select("file_id", "line_no", *LISTING_FIELDS)


def load_counts(spark, data_dir):
    """Rows stored on the latest scrape date."""
    raw = raw_listings(spark, data_dir)
    return loads.load_counts(raw, _latest_day(raw, "scrape_date"))


def write_staging_csv(spark, data_dir):
    """Writes the latest fetch date's first-seen feed listings as staging CSV
    files and reads them back."""
    advert_feed = _feed(spark, data_dir)
    day = _latest_day(advert_feed, "fetch_date")
    listings = feed.feed_to_listings(advert_feed).where(F.col("scrape_date") == F.lit(day).cast("date"))
    run = new_run_folder(spark, "write_staging_csv")
    paths = staging_csv.write_staging_csv(listings, f"{run}/staging")
    back, _ = staging_csv.read_staging_csv(spark, paths)
    return back


# ---------------------------------------------------------------- captured pages

def _pages_path(data_dir):
    return table_path(data_dir, "ad_pages")


def _usable_pages(spark, data_dir):
    return pages_source.read_pages(spark, _pages_path(data_dir))


def _latest_capture_day(spark, data_dir):
    captures = pages_source.read_captures(spark, _pages_path(data_dir))
    return _latest_day(captures.where(F.col("category").isin(list(CATEGORIES))), "run_date")


def read_pages(spark, data_dir):
    return _usable_pages(spark, data_dir).select(
        "capture_id", "category", "page_num", "capture_mode", "run_date", "html"
    )


def page_coverage(spark, data_dir):
    return pages.coverage(pages_source.read_captures(spark, _pages_path(data_dir)))


def pick_capture(spark, data_dir):
    return pages.pick_capture(_usable_pages(spark, data_dir)).select(
        "run_date", "category", "page_num", "capture_id", "capture_mode", "preference"
    )


def extract_state(spark, data_dir):
    return pages.extract_state(_usable_pages(spark, data_dir))


def explode_adverts(spark, data_dir):
    return pages.explode_adverts(_usable_pages(spark, data_dir))


def resolve_refs(spark, data_dir):
    return pages.resolve_refs(_usable_pages(spark, data_dir))


def daily_extract_listings(spark, data_dir):
    """Extracts the latest run date's captures and writes its staging files."""
    run = new_run_folder(spark, "daily_extract_listings")
    captures = pages_source.read_captures(spark, _pages_path(data_dir))
    result = extract.daily_extract_listings(captures, _latest_capture_day(spark, data_dir), f"{run}/staging")
    return result.listings


# ---------------------------------------------------------------- builds, publishing and the daily run

def build_marts(spark, data_dir):
    """Builds, checks and (when every check passes) publishes the marts of
    the whole raw store into a new mart store; returns this build's fact table."""
    run = new_run_folder(spark, "build_marts")
    result = build.build_marts(raw_listings(spark, data_dir), build.MartStore(spark, f"{run}/marts"),
                               raise_on_failure=False)
    return result.fact


def publish_marts(spark, data_dir):
    """Publishes the marts regardless of check results and reports the row
    counts of the published objects as read back."""
    run = new_run_folder(spark, "publish_marts")
    store = build.MartStore(spark, f"{run}/marts")
    result = build.build_marts(raw_listings(spark, data_dir), store, raise_on_failure=False)
    if not result.published:
        store.publish(result.version)
    return build.publish_counts(store)


def publish_reports(spark, data_dir):
    run = new_run_folder(spark, "publish_reports")
    store = build.MartStore(spark, f"{run}/marts")
    result = build.build_marts(raw_listings(spark, data_dir), store, raise_on_failure=False)
    if not result.published:
        store.publish(result.version)
    return build.publish_reports(store, f"{run}/reports")


def run_summary(spark, data_dir):
    """Summary of the latest scrape date over the stored raw listings."""
    raw = raw_listings(spark, data_dir)
    return daily.run_summary(raw, _latest_day(raw, "scrape_date"), fact=_fact(spark, data_dir))


def daily_run(spark, data_dir):
    """Runs the latest capture date end to end. Its slices are laid over the raw
    listings, which stay as they are; failed checks are reported in the summary."""
    run = new_run_folder(spark, "daily_run")
    history = raw_listings(spark, data_dir).select(
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), "*",
        F.lit(daily.DAILY_SHARD).alias("shard"),
    )
    store = OverlayStore(spark, f"{run}/raw_store", history)
    captures = pages_source.read_captures(spark, _pages_path(data_dir))
    return daily.daily_run(
        spark, captures, _latest_capture_day(spark, data_dir), store,
        build.MartStore(spark, f"{run}/marts"), f"{run}/staging", raise_on_failure=False,
    )


# ---------------------------------------------------------------- learned condition

def condition_model(spark, data_dir):
    """Fills N/A conditions of the fact table from a model trained on the
    labelled rows; carries the model's held-out accuracy."""
    fact = _fact(spark, data_dir)
    trained = cond_model.train_condition_model(fact)
    return cond_model.fill_conditions(fact, trained)


def make_price_trend(spark, data_dir):
    return tagged.make_price_trend(_fact(spark, data_dir))


def seller_activity(spark, data_dir):
    return pages.seller_activity(_usable_pages(spark, data_dir))


# ---------------------------------------------------------------- prices and the market

def suspect_prices(spark, data_dir):
    return price_checks.suspect_prices(_fact(spark, data_dir))


def price_index(spark, data_dir):
    return price_checks.price_index(_fact(spark, data_dir))


def market_cube(spark, data_dir):
    return cube.market_cube(_fact(spark, data_dir))


def time_on_market(spark, data_dir):
    return history.time_on_market(_fact(spark, data_dir))


def town_price_levels(spark, data_dir):
    return price_levels.town_price_levels(_fact(spark, data_dir))


def sale_speed_by_price(spark, data_dir):
    return price_levels.sale_speed_by_price(_fact(spark, data_dir))


def listing_versions(spark, data_dir):
    return versions.listing_versions(_fact(spark, data_dir))


def online_adverts_daily(spark, data_dir):
    return versions.online_adverts_daily(_fact(spark, data_dir))


def incremental_refresh(spark, data_dir):
    """Applies every load of the raw listings to a new fact table and returns the
    log of what each changed."""
    run = new_run_folder(spark, "incremental_refresh")
    return refresh.refresh_facts(raw_listings(spark, data_dir), build.MartStore(spark, f"{run}/facts"))


def estimate_prices(spark, data_dir):
    """Estimated prices of all listings; their error per category is written
    beside them."""
    run = new_run_folder(spark, "estimate_prices")
    price_estimates.estimate_prices(_fact(spark, data_dir)).write.parquet(f"{run}/estimates")
    estimates = spark.read.parquet(f"{run}/estimates")
    price_estimates.estimate_errors(estimates).write.parquet(f"{run}/errors")
    return estimates


def dealer_share_by_category(spark, data_dir):
    return feed.dealer_share_by_category(_feed(spark, data_dir), read_table(spark, data_dir, "feed_sellers"))


def rent_premium_by_area(spark, data_dir):
    return feed.rent_premium_by_area(_feed(spark, data_dir))


def rebuild_from_pages(spark, data_dir):
    """Rebuilds history and marts from all captured pages into a new folder;
    returns the fact table."""
    run = new_run_folder(spark, "rebuild_from_pages")
    captures = pages_source.read_captures(spark, _pages_path(data_dir))
    return backfill.rebuild_from_pages(spark, captures, run, build.MartStore(spark, f"{run}/marts"), raise_on_failure=False).fact
