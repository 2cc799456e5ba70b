"""Column rules on small rows built here, boundaries and odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import functions as mf


def _one(spark, expr_builder, values, schema="a string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_builder(F.col("a"))).collect()]


PRICES = [
    ("KSh 15,000", 15000.0),
    ("KSh 1,500,000", 1500000.0),
    ("KES 45,000", 45000.0),
    ("KSh 25,000 / month", 25000.0),
    ("50000", 50000.0),
    ("Free", 0.0),
    ("free", 0.0),
    ("KSh 1,250,000.50", 1250000.5),
    ("Negotiable", None),
    ("Call for price", None),
    ("N/A", None),
    ("Contact seller", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("Ksh. 2,500/=", 2500.0),
    ("10,000 - 20,000", 10000.0),
    ("KSh 1.5M", 1.5),
    ("KSh 1 500", 1.0),
    ("-500", None),
    ("KSh 5,000 Negotiable", None),
    ("Free offer", None),
    ("ksh\t300", 300.0),
    ("price on request", None),
]


def test_parse_price(spark):
    got = _one(spark, mf.parse_price, [p for p, _ in PRICES])
    assert got == [e for _, e in PRICES]


def test_resolve_price(spark):
    rows = [("900", "KSh 1"), ("x", "KSh 900"), (None, "KSh 900"), ("0", "anything"), (" 1.2E3 ", None),
            ("", "KSh 70"), ("1_000", "KSh 5"), ("NaN", "KSh 6"), ("12d", None)]
    df = spark.createDataFrame(rows, "value string, view string")
    got = [r[0] for r in df.select(mf.resolve_price("value", "view")).collect()]
    assert got == [900.0, 900.0, None, 0.0, 1200.0, 70.0, 5.0, 6.0, None]


LOCATIONS = [
    ("Nairobi", "Nairobi"), ("Westlands, Nairobi", "Nairobi"), ("Karen", "Nairobi"), ("Kasarani", "Nairobi"),
    ("Kilimani", "Nairobi"), ("Mombasa", "Mombasa"), ("Nyali, Mombasa", "Mombasa"), ("Kisumu", "Kisumu"),
    ("Nakuru", "Nakuru"), ("", "Unknown"), (None, "Unknown"), ("  \t ", "Unknown"),
    ("Mombasa Road, Nairobi", "Nairobi"), ("Kisumu CBD", "Kisumu"), ("Naivasha CBD", "Nairobi"),
    ("Juja", "Thika"), ("taita-taveta, coast", "Taita-Taveta"), (", Voi", ""), ("murang'a", "Murang'A"),
    ("  Kilifi  ", "Kilifi"), ("ATHI RIVER", "Athi River"), ("Somewhere Unknown", "Somewhere Unknown"),
]


def test_normalize_location(spark):
    got = _one(spark, mf.normalize_location, [raw for raw, _ in LOCATIONS])
    assert got == [e for _, e in LOCATIONS]


def test_location_source_prefers_non_empty_region(spark):
    df = spark.createDataFrame([("", "Nyali"), (None, "Kisumu"), ("Karen", "Mombasa"), ("  ", "Nyali")],
                               "r string, p string")
    got = [r[0] for r in df.select(mf.normalize_location(mf.location_source("r", "p"))).collect()]
    assert got == ["Mombasa", "Kisumu", "Nairobi", "Unknown"]


def test_canonical_url(spark):
    origin = "https://o.example"
    urls = ["/a?x=1", "http://h/a?x#f", "http://h/a#f", "a/b", None, "HTTP://H/A", "javascript:void(0)", "/c#f?x"]
    got = _one(spark, lambda c: mf.canonical_url(c, origin), urls)
    assert got == [origin + "/a", "http://h/a", "http://h/a#f", "", "", "", "", origin + "/c#f"]


def test_id_from_url(spark):
    urls = ["/cars/toyota-land-cruiser-abc123def456", "/cars/ford-ranger-2019", "/x/ABCDEF12-3456-z",
            "/x/abc", "", None, "https://h/cars/slug-name/", "https://h/a/1234567-89ab"]
    got = _one(spark, mf.id_from_url, urls)
    assert got == ["abc123def456", "ford-ranger-2019", "abcdef12-3456", None, None, None, "slug-name",
                   "1234567-89ab"]


def test_listing_key(spark):
    rows = [("g", "s", "/x/abc"), ("", "s", "/x/abc"), (None, "", "https://h/cars/abcdef123456"),
            (None, None, ""), ("  ", "s", "")]
    df = spark.createDataFrame(rows, "guid string, slug string, url string")
    got = [r[0] for r in df.select(mf.listing_key("guid", "slug", "url")).collect()]
    assert got == ["g", "s", "abcdef123456", None, "  "]


def test_condition_from_attrs(spark):
    schema = "attrs array<struct<name:string,value:string>>"
    rows = [([("fuel", "Petrol"), ("c", "USED"), ("c", "new")],), ([("c", "Brand New")],), ([],), (None,),
            ([("c", "Foreign Used"), ("c", "NEW")],), ([("c", " used")],), ([("c", None)],)]
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(mf.condition_from_attrs("attrs")).collect()]
    assert got == ["Used", "N/A", "N/A", "N/A", "New", "N/A", "N/A"]


def test_description_snippet(spark):
    long_text = "é" * 250
    rows = [("short", "long"), ("", "desc"), (None, None), (long_text, None), ("  spaced\nline ", None)]
    df = spark.createDataFrame(rows, "s string, d string")
    got = [r[0] for r in df.select(mf.description_snippet("s", "d")).collect()]
    assert got == ["short", "desc", "", "é" * 200, "  spaced\nline "]


OPEN_MAKES = [
    ("Toyota Land Cruiser V8 2019", "Toyota"), ("Nissan X-Trail 2018", "Nissan"),
    ("Subaru Forester 2.0 XT", "Subaru"), ("BMW 3 Series 320i", "BMW"),
    ("Mercedes Benz C200 Kompressor", "Mercedes"), ("Land Rover Discovery 4", "Land Rover"), ("", "Unknown"),
    ("Some Unknown Brand XYZ", "Some"), ("VW Golf", "Vw"), ("Range Rover Sport", "Range Rover"),
    ("Dodge Ram", "Dodge"), ("Affordable Suzuki", "Ford"), ("4x4 pickup", "4X4"),
]


def test_car_make_open(spark):
    got = _one(spark, mf.car_make_open, [t for t, _ in OPEN_MAKES])
    assert got == [e for _, e in OPEN_MAKES]


def test_car_make_closed(spark):
    titles = ["VW Golf", "Range Rover Sport", "Dodge Ram", "Affordable Suzuki", "Nissan or Toyota",
              "Ssangyong Rexton", "", "mini cooper"]
    got = _one(spark, mf.car_make_closed, titles)
    assert got == ["Volkswagen", "Land Rover", "Other", "Ford", "Toyota", "SsangYong", "Other", "Mini"]


def test_phone_brands(spark):
    titles = ["Samsung Galaxy S23 Ultra 256GB", "iPhone 14 Pro Max 128GB", "Apple iPhone 13 Pro",
              "Tecno Spark 20 Pro+ 8GB/256GB", "Infinix Note 40 Pro 5G", "Huawei P40 Pro 8GB",
              "Generic Android Smartphone", "", "Redmi Note 12", "Xiaomi Redmi 9", "Google Pixel 7"]
    full = _one(spark, mf.phone_brand_full, titles)
    report = _one(spark, mf.phone_brand_report, titles)
    assert full == ["Samsung", "iPhone", "iPhone", "Tecno", "Infinix", "Huawei", "Other", "Other", "Redmi",
                    "Xiaomi", "Google"]
    assert report == ["Samsung", "iPhone", "iPhone", "Tecno", "Infinix", "Huawei", "Other", "Other", "Xiaomi",
                      "Xiaomi", "Other"]


TIERS = [
    (400000.0, "cars", "budget"), (1200000.0, "cars", "mid"), (5000000.0, "cars", "premium"),
    (8000.0, "phones", "budget"), (30000.0, "phones", "mid"), (80000.0, "phones", "premium"),
    (12000.0, "property", "budget"), (35000.0, "property", "mid"), (120000.0, "property", "premium"),
    (None, "cars", "unknown"), (500000.0, "cars", "budget"), (2000000.0, "cars", "mid"),
    (50000.0, "phones", "mid"), (100000.0, "laptops", "mid"), (100000.01, "laptops", "premium"),
    (-5.0, "cars", "budget"), (0.0, "phones", "budget"),
]


def test_price_tier(spark):
    df = spark.createDataFrame([(p, c) for p, c, _ in TIERS], "p double, c string")
    got = [r[0] for r in df.select(mf.price_tier("p", "c")).collect()]
    assert got == [e for _, _, e in TIERS]


def test_price_band(spark):
    prices = [199999.0, 200000.0, 500000.0, 999999.99, 1000000.0, 4999999.0, 5000000.0, None]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(mf.price_band("p")).collect()]
    assert got == [("Under 200K", 1), ("200K – 500K", 2), ("500K – 1M", 3), ("500K – 1M", 3), ("1M – 2M", 4),
                   ("2M – 5M", 5), ("Over 5M", 6), None]


def test_rounding_is_half_away_from_zero_on_the_scaled_value(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.005,), (0.125,), (None,)], "x double")
    got = [tuple(r) for r in df.select(mf.round_half_away("x"), mf.round_half_away("x", 2)).collect()]
    assert got == [(3.0, 2.5), (-3.0, -2.5), (1.0, 1.0), (0.0, 0.13), (None, None)]


@pytest.mark.parametrize("num,den,expected", [(1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (1, 0, None)])
def test_rounded_ratio(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(mf.rounded_ratio("n", "d", 100, 2)).first()[0] == expected


def test_strip_and_title_case(spark):
    got = _one(spark, lambda c: mf.title_case(mf.strip(c)), ["  taita-taveta\t", " nyeri\n", "o'BRIEN"])
    assert got == ["Taita-Taveta", "Nyeri", "O'Brien"]


def test_time_text_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1767225600123456,), (1767214800000000,)], "us long").select(
        F.timestamp_micros("us").alias("t"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in df.select(mf.utc_iso_text("t"), mf.local_date("t", 3).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [("2026-01-01T00:00:00.123456+00:00", "2026-01-01"), ("2025-12-31T21:00:00.000000+00:00", "2026-01-01")]


def test_plain_number_and_iso_date(spark):
    df = spark.createDataFrame([("1200000.0", "2026-02-28"), ("1.200000E6", "2026/02/30"), (" 4500 ", "2026-02-30"),
                                ("KSh 5,000", "05/02/2026"), ("12d", "2026-13-01"), ("1_000", "yesterday"),
                                ("NaN", ""), ("", None), ("inf", "2024-02-29"), (".5", None), ("5.", None),
                                ("-2e-3", None)], "p string, d string")
    got = [tuple(r) for r in df.select(mf.plain_number("p"), mf.iso_date("d").cast("string")).collect()]
    assert got == [(1200000.0, "2026-02-28"), (1200000.0, None), (4500.0, None), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (None, "2024-02-29"), (None, None), (None, None),
                   (-0.002, None)]


def test_a_line_break_after_a_date_or_link_counts(spark):
    assert _one(spark, mf.iso_date, ["2026-02-01\n", "2026-02-01\r\n", "\n2026-02-01"]) == [None] * 3
    assert _one(spark, mf.id_from_url, ["https://x.example/cars/demio/\n", "https://x.example/cars/demio//"]) == [None, "demio"]
