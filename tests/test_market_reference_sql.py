"""Price and market queries against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from marketlens import catalog
from marketlens.operators import market_reference_sql as ref

from .frames import assert_same_rows, duckdb_frame

EXACT = {
    "suspect_prices": ref.SUSPECT_PRICES_SQL,
    "price_index": ref.PRICE_INDEX_SQL,
    "market_cube": ref.MARKET_CUBE_SQL,
    "time_on_market": ref.TIME_ON_MARKET_SQL,
    "dealer_share_by_category": ref.DEALER_SHARE_BY_CATEGORY_SQL,
    "rent_premium_by_area": ref.RENT_PREMIUM_BY_AREA_SQL,
    "town_price_levels": ref.TOWN_PRICE_LEVELS_SQL,
    "sale_speed_by_price": ref.SALE_SPEED_BY_PRICE_SQL,
    "listing_versions": ref.LISTING_VERSIONS_SQL,
    "online_adverts_daily": ref.ONLINE_ADVERTS_DAILY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, name)(spark, data_dir), duckdb_frame(EXACT[name], data_dir), tol=1e-8)
