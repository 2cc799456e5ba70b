"""Each query over the stored tables against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from marketlens import catalog
from marketlens.operators import reference_sql as ref

from .frames import assert_same_rows, duckdb_frame

# Query name -> reference SQL; results must match row for row.
EXACT = {
    "stage_listings": ref.STAGE_LISTINGS_SQL,
    "fct_listings": ref.FCT_LISTINGS_SQL,
    "price_tier": ref.PRICE_TIER_SQL,
    "cars_by_make": ref.CARS_BY_MAKE_SQL,
    "category_volume": ref.CATEGORY_VOLUME_SQL,
    "price_by_location": ref.PRICE_BY_LOCATION_SQL,
    "car_make_closed": ref.CAR_MAKE_CLOSED_SQL,
    "car_make_open": ref.CAR_MAKE_OPEN_SQL,
    "phone_brand_full": ref.PHONE_BRAND_FULL_SQL,
    "phone_brand_report": ref.PHONE_BRAND_REPORT_SQL,
    "price_band": ref.PRICE_BAND_SQL,
    "make_tagger_disagreement": ref.MAKE_TAGGER_DISAGREEMENT_SQL,
    "brand_tagger_disagreement": ref.BRAND_TAGGER_DISAGREEMENT_SQL,
    "make_daily_volume": ref.MAKE_DAILY_VOLUME_SQL,
    "car_make_city_prices": ref.CAR_MAKE_CITY_PRICES_SQL,
    "make_price_trend": ref.MAKE_PRICE_TREND_SQL,
    "category_summary": ref.CATEGORY_SUMMARY_SQL,
    "daily_volume": ref.DAILY_VOLUME_SQL,
    "total_stats": ref.TOTAL_STATS_SQL,
    "price_tiers": ref.PRICE_TIERS_SQL,
    "cars_overview": ref.CARS_OVERVIEW_SQL,
    "cars_price_buckets": ref.CARS_PRICE_BUCKETS_SQL,
    "top_makes": ref.TOP_MAKES_SQL,
    "cars_by_city": ref.CARS_BY_CITY_SQL,
    "cars_price_tiers": ref.CARS_PRICE_TIERS_SQL,
    "phones_overview": ref.PHONES_OVERVIEW_SQL,
    "brand_prices": ref.BRAND_PRICES_SQL,
    "condition_breakdown": ref.CONDITION_BREAKDOWN_SQL,
    "phones_by_city": ref.PHONES_BY_CITY_SQL,
    "phones_tiers": ref.PHONES_TIERS_SQL,
    "check_not_null": ref.CHECK_NOT_NULL_SQL,
    "check_accepted_values": ref.CHECK_ACCEPTED_VALUES_SQL,
    "check_unique": ref.CHECK_UNIQUE_SQL,
    "quality_report": ref.QUALITY_REPORT_SQL,
    "listing_lifetimes": ref.LISTING_LIFETIMES_SQL,
    "price_changes": ref.PRICE_CHANGES_SQL,
    "price_drop_listings": ref.PRICE_DROP_LISTINGS_SQL,
    "new_listings_daily": ref.NEW_LISTINGS_DAILY_SQL,
    "snapshot_diff": ref.SNAPSHOT_DIFF_LATEST_SQL,
    "stale_reload_duplicates": ref.STALE_RELOAD_DUPLICATES_SQL,
}

# Reports whose rows come out in a defined order.
ORDERED = {"daily_volume", "cars_by_make", "top_makes", "cars_price_buckets"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(catalog, name)(spark, data_dir)
    expected = duckdb_frame(EXACT[name], data_dir)
    assert_same_rows(got, expected, ordered=name in ORDERED)
