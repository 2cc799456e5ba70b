"""Advert-feed cleaning rules and listing jobs against their reference SQL."""

from __future__ import annotations

import pytest

from marketlens import catalog
from marketlens.operators import feed_reference_sql as ref

from .frames import assert_same_rows, duckdb_frame

EXACT = {
    "canonical_url": ref.CANONICAL_URL_SQL,
    "id_from_url": ref.ID_FROM_URL_SQL,
    "listing_key": ref.LISTING_KEY_SQL,
    "condition_from_attrs": ref.CONDITION_FROM_ATTRS_SQL,
    "description_snippet": ref.DESCRIPTION_SNIPPET_SQL,
    "normalize_location": ref.NORMALIZE_LOCATION_SQL,
    "parse_price": ref.PARSE_PRICE_SQL,
    "resolve_price": ref.RESOLVE_PRICE_SQL,
    "adverts_to_listings": ref.ADVERTS_TO_LISTINGS_SQL,
    "dedup_first_seen": ref.DEDUP_FIRST_SEEN_SQL,
    "feed_to_listings": ref.FEED_TO_LISTINGS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_feed_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(catalog, name)(spark, data_dir)
    expected = duckdb_frame(EXACT[name], data_dir)
    assert_same_rows(got, expected)
