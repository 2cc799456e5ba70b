"""Column functions: cleaning and classification rules as Spark expressions."""

from .cleaning import (
    canonical_url,
    clean_category,
    condition_from_attrs,
    description_snippet,
    id_from_url,
    listing_key,
    location_source,
    normalize_location,
    parse_price,
    resolve_price,
    standard_condition,
)
from .tagging import (
    car_make_closed,
    car_make_open,
    phone_brand_full,
    phone_brand_report,
    price_band,
    price_tier,
)
from .text import (
    iso_date,
    local_date,
    plain_number,
    round_half_away,
    rounded_ratio,
    strip,
    title_case,
    utc_iso_text,
)

__all__ = [
    "canonical_url",
    "car_make_closed",
    "car_make_open",
    "clean_category",
    "condition_from_attrs",
    "description_snippet",
    "id_from_url",
    "iso_date",
    "listing_key",
    "local_date",
    "location_source",
    "normalize_location",
    "parse_price",
    "phone_brand_full",
    "phone_brand_report",
    "plain_number",
    "price_band",
    "price_tier",
    "resolve_price",
    "round_half_away",
    "rounded_ratio",
    "standard_condition",
    "strip",
    "title_case",
    "utc_iso_text",
]
