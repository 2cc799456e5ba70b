"""Classification rules: car makes, phone brands, price tiers and bands.

Matching is a case-insensitive substring test with no word boundaries, and
the first rule in list order wins. The subject text is cased once and shared
by the whole `when` chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules
from .text import col, first_match, title_case


def car_make_open(title: Column | str, makes=rules.OPEN_CAR_MAKES) -> Column:
    """First listed make in the title, else its first word title-cased;
    `Unknown` for an empty title."""
    t = col(title)
    upper = F.upper(t)
    first_word = F.regexp_substr(t, F.lit(r"(?U)[^\s]+"))
    fallback = F.coalesce(title_case(first_word), F.lit("Unknown"))
    chain = first_match(upper, [(m.upper(), m) for m in makes], fallback)
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(chain)


def car_make_closed(title: Column | str, makes=rules.CLOSED_CAR_MAKES) -> Column:
    """One of the closed list's makes, else `Other`."""
    return first_match(F.upper(col(title)), makes, F.lit("Other"))


def phone_brand_full(title: Column | str, brands=rules.FULL_PHONE_BRANDS) -> Column:
    """Brand from the full keyword list (matched lower-cased), else `Other`."""
    return first_match(F.lower(col(title)), [(k.lower(), b) for k, b in brands], F.lit("Other"))


def phone_brand_report(title: Column | str, brands=rules.REPORT_PHONE_BRANDS) -> Column:
    """Brand from the report's list (matched upper-cased), else `Other`."""
    return first_match(F.upper(col(title)), brands, F.lit("Other"))


def price_tier(
    price: Column | str,
    category: Column | str,
    bounds=rules.PRICE_TIER_BOUNDS,
    default_bounds=rules.DEFAULT_TIER_BOUNDS,
) -> Column:
    """`unknown` for no price, else `budget`, `mid` or `premium` with
    inclusive upper bounds that depend on the category."""
    p, c = col(price), col(category)
    budget, mid = None, None
    for cat, (b, m) in bounds.items():
        budget = F.when(c == cat, F.lit(float(b))) if budget is None else budget.when(c == cat, F.lit(float(b)))
        mid = F.when(c == cat, F.lit(float(m))) if mid is None else mid.when(c == cat, F.lit(float(m)))
    budget = budget.otherwise(F.lit(float(default_bounds[0])))
    mid = mid.otherwise(F.lit(float(default_bounds[1])))
    return (
        F.when(p.isNull(), F.lit("unknown"))
        .when(p <= budget, F.lit("budget"))
        .when(p <= mid, F.lit("mid"))
        .otherwise(F.lit("premium"))
    )


def price_band(price: Column | str, bands=rules.PRICE_BANDS) -> Column:
    """Struct (price_range, sort_order) of the band holding the price; upper
    bounds are exclusive. NULL for no price."""
    p = col(price)
    expr = None
    for upper, label, order in bands:
        value = F.struct(F.lit(label).alias("price_range"), F.lit(order).alias("sort_order"))
        if upper is None:
            expr = expr.otherwise(value) if expr is not None else value
        else:
            cond = p < F.lit(float(upper))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(p.isNotNull(), expr)
