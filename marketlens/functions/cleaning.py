"""Cleaning rules for advert fields, as native column expressions.

Each function maps columns to a column, so a whole table is cleaned in one
projection: price text, machine price, area name, link, id, condition and
description snippet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules
from .text import col, empty_to_null, first_match, plain_number, strip, title_case


def parse_price(view: Column | str) -> Column:
    """Shown price text to a number in KES, or NULL.

    Blank text and "no fixed price" wording give NULL even when a number is
    present; "free" gives 0. Currency markers are removed, anything from the
    first `/` or `-` is cut (so a range gives its lower end and a negative
    number gives NULL), commas go, and the first integer or decimal is read.
    """
    s = strip(view)
    lower = F.lower(s)
    no_price = None
    for word in rules.NO_PRICE_WORDS:
        hit = lower.contains(word)
        no_price = hit if no_price is None else (no_price | hit)
    cleaned = s
    for marker in rules.CURRENCY_MARKERS:
        letters = "".join(f"[{ch.upper()}{ch.lower()}]" for ch in marker)
        cleaned = F.regexp_replace(cleaned, rf"(?U){letters}\.?\s*", "")
    cleaned = F.regexp_replace(cleaned, r"(?s)[/\-].*$", "")
    cleaned = strip(F.regexp_replace(cleaned, ",", ""))
    number = F.regexp_substr(cleaned, F.lit(r"[0-9]+(\.[0-9]+)?")).try_cast("double")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("double"))
        .when(no_price, F.lit(None).cast("double"))
        .when(lower == "free", F.lit(0.0))
        .otherwise(number)
    )


def resolve_price(value: Column | str, view: Column | str) -> Column:
    """Machine price when usable, else the parsed shown price.

    A NULL machine value gives NULL even when the shown text holds a price;
    the shown text is only a fallback for a value that is present but not a
    plain finite number.
    """
    value, view = col(value), col(view)
    return F.when(value.isNotNull(), F.coalesce(plain_number(value), parse_price(view)))


def location_source(region_name: Column | str, region_parent_name: Column | str) -> Column:
    """The area name to normalise: region_name unless NULL or empty."""
    return F.coalesce(empty_to_null(region_name), col(region_parent_name))


def normalize_location(raw: Column | str, location_rules=rules.LOCATION_RULES) -> Column:
    """Raw area name to a town.

    Blank gives `Unknown`; an exact key gives its town; else the first key, in
    rule order, contained in the name; else the title-cased text before the
    first comma.
    """
    s = strip(raw)
    lower = F.lower(s)
    exact = None
    for key, town in location_rules:
        cond = lower == key
        exact = F.when(cond, F.lit(town)) if exact is None else exact.when(cond, F.lit(town))
    contained = first_match(lower, location_rules, None)
    fallback = title_case(strip(F.substring_index(s, ",", 1)))
    return F.when(s.isNull() | (s == ""), F.lit("Unknown")).otherwise(
        F.coalesce(exact, contained, fallback)
    )


def canonical_url(url: Column | str, origin: str = rules.DEFAULT_ORIGIN) -> Column:
    """Absolute link without its query string; `''` when unusable."""
    url = col(url)
    no_query = F.substring_index(url, "?", 1)
    return (
        F.when(url.startswith("/"), F.concat(F.lit(origin), no_query))
        .when(url.startswith("http"), no_query)
        .otherwise(F.lit(""))
    )


def id_from_url(canonical: Column | str) -> Column:
    """Listing id from a canonical link, or NULL.

    The leftmost run of 8+ hex digits with any `-` groups of 4+ hex digits, in
    lower case; else the last path segment (case kept) when longer than 3.
    """
    u = col(canonical)
    hex_id = F.regexp_substr(F.lower(u), F.lit(r"[0-9a-f]{8,}(-[0-9a-f]{4,})*"))
    segment = F.substring_index(F.regexp_replace(u, r"/+\z", ""), "/", -1)
    return F.coalesce(hex_id, F.when(F.length(segment) > 3, segment))


def listing_key(guid: Column | str, slug: Column | str, canonical: Column | str) -> Column:
    """guid, else slug, else the id in the link; NULL when none exists."""
    return F.coalesce(empty_to_null(guid), empty_to_null(slug), id_from_url(canonical))


def condition_from_attrs(attrs: Column | str) -> Column:
    """`New` or `Used` from the first attribute whose value is exactly one of
    them (ignoring case, not trimmed); else `N/A`. Names are ignored."""
    words = list(rules.CONDITION_WORDS)
    hits = F.filter(col(attrs), lambda a: F.lower(a["value"]).isin(words))
    return F.coalesce(F.initcap(F.lower(F.get(hits, 0)["value"])), F.lit("N/A"))


def description_snippet(short: Column | str, description: Column | str, length: int = 200) -> Column:
    """First `length` characters of the short description, else of the
    description, else `''`; not trimmed."""
    text = F.coalesce(empty_to_null(short), empty_to_null(description), F.lit(""))
    return F.substring(text, 1, length)


def clean_category(c: Column | str) -> Column:
    return F.lower(strip(c))


def standard_condition(c: Column | str) -> Column:
    """`New`, `Used`, or `N/A` for anything else (NULL included)."""
    lower = F.lower(strip(c))
    return F.when(lower == "new", F.lit("New")).when(lower == "used", F.lit("Used")).otherwise(F.lit("N/A"))
