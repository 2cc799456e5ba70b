"""Approximate statistics within their rank bounds, identity clusters against
union-find, and the condition model's held-out accuracy."""

from __future__ import annotations

import bisect
import random
from collections import defaultdict

import pytest

from marketlens import catalog
from marketlens.operators.condition_model import fill_conditions, train_condition_model
from marketlens.operators.identity import listing_identity_clusters
from marketlens.functions.rules import PLACEHOLDER_ID


def _within_rank(sorted_values, estimate, q):
    """True when estimate is the r-th smallest value for some r with
    |r - q n| <= 0.01 n + 1."""
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, estimate) + 1
    hi = bisect.bisect_right(sorted_values, estimate)
    if lo > hi:
        return False
    slack = 0.01 * n + 1
    return lo - slack <= q * n <= hi + slack


@pytest.fixture(scope="module")
def fact_rows(spark, sf_small):
    return catalog.fct_listings(spark, sf_small).collect()


def test_approx_price_quantiles_are_within_one_percent_of_rank(spark, sf_small, fact_rows):
    prices = defaultdict(list)
    for r in fact_rows:
        if r["price_kes"] is not None:
            prices[r["category"]].append(r["price_kes"])
    got = catalog.approx_price_quantiles(spark, sf_small).collect()
    assert {r["category"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["category"]])
        assert r["n"] == len(values)
        for q, col in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert _within_rank(values, r[col], q), (r["category"], col)


def test_approx_median_by_make_is_within_one_percent_of_rank(spark, sf_small):
    closed = {(r["listing_url"], r["scrape_date"]): r["make"] for r in catalog.car_make_closed(spark, sf_small).collect()}
    prices = defaultdict(list)
    for r in catalog.fct_listings(spark, sf_small).collect():
        if r["category"] == "cars" and r["price_kes"] is not None:
            prices[closed[(r["listing_url"], r["scrape_date"])]].append(r["price_kes"])
    for r in catalog.approx_median_price_by_make(spark, sf_small).collect():
        values = sorted(prices[r["make"]])
        assert r["listing_count"] == len(values)
        assert _within_rank(values, r["approx_median_price_kes"], 0.5), r["make"]


def test_approx_distinct_ids_within_five_percent(spark, sf_small, fact_rows):
    ids, rows = defaultdict(set), defaultdict(int)
    for r in fact_rows:
        key = (r["category"], r["scrape_date"])
        rows[key] += 1
        if r["listing_id"] is not None:
            ids[key].add(r["listing_id"])
    for r in catalog.approx_distinct_listings(spark, sf_small).collect():
        key = (r["category"], r["scrape_date"])
        assert r["exact_rows"] == rows[key]
        assert abs(r["approx_ids"] - len(ids[key])) <= 0.05 * len(ids[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    urls = set()
    for r in catalog.fct_listings(spark, data_dir).collect():
        url = ("u", r["listing_url"])
        urls.add(r["listing_url"])
        find(url)
        if r["listing_id"] is not None and r["listing_id"] != PLACEHOLDER_ID:
            a, b = find(url), find(("i", r["listing_id"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for u in urls:
        members[find(("u", u))].append(u)
    expected = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r["listing_url"]: (r["cluster_id"], r["cluster_size"])
           for r in catalog.listing_identity_clusters(spark, data_dir).collect()}
    assert got == expected


def test_condition_model_fills_every_unknown_row(spark, sf_small, fact_rows):
    rows = catalog.condition_model(spark, sf_small).collect()
    assert len(rows) == sum(r["condition"] == "N/A" for r in fact_rows)
    assert {r["predicted_condition"] for r in rows} <= {"New", "Used"}
    assert 0 <= rows[0]["holdout_accuracy"] <= 1


def test_snapshot_diff_on_built_rows(spark):
    import datetime

    from marketlens.operators import history

    a, b = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)
    rows = [
        ("u1", a, "cars", 100.0), ("u1", b, "cars", 90.0),     # kept, price changed
        ("u2", a, "phones", None),                              # removed, no price
        ("u3", b, "property", 5.0),                             # added
        ("u4", a, "cars", 1.0), ("u4", b, "phones", None),      # kept, category from day_b
        ("u5", datetime.date(2026, 2, 1), "cars", 7.0),         # another day: absent
    ]
    fact = spark.createDataFrame(rows, "listing_url string, scrape_date date, category string, price_kes double")
    got = {r["listing_url"]: (r["category"], r["status"], r["price_a"], r["price_b"])
           for r in history.snapshot_diff(fact, a, b).collect()}
    assert got == {
        "u1": ("cars", "kept", 100.0, 90.0),
        "u2": ("phones", "removed", None, None),
        "u3": ("property", "added", None, 5.0),
        "u4": ("phones", "kept", 1.0, None),
    }


def test_a_long_chain_of_shared_ids_is_one_cluster(spark):
    chain = spark.range(1000).selectExpr(
        "explode(array(id, id + 1)) listing", "format_string('u%04d', id) listing_url").selectExpr(
        "listing_url", "cast(listing as string) listing_id")
    found = listing_identity_clusters(chain).distinct().collect()
    assert len(found) == 1000
    assert {(r["cluster_id"], r["cluster_size"]) for r in found} == {("u0000", 1000)}


CONDITIONS = "listing_url string, scrape_date int, category string, title string, description_snippet string, condition string"


def test_condition_model_learns_what_the_text_tells(spark):
    draw = random.Random(1)
    rows = [(f"u{n}", day, "cars", f"word{n} {'sealed' if condition == 'New' else 'mileage'}", "", condition)
            for n in range(300) for condition in [draw.choice(["New", "Used"])] for day in range(4)]
    fact = spark.createDataFrame([*rows, ("x", 1, "cars", "Sealed box", None, "N/A")], CONDITIONS)
    trained = train_condition_model(fact)
    assert trained.train_rows + trained.holdout_rows == 300 and trained.holdout_accuracy > 0.95
    assert fill_conditions(fact, trained).first().predicted_condition == "New"


def test_condition_model_holds_out_whole_listings(spark):
    """Every listing has a word of its own and a condition by chance, so a model
    can only know the condition of listings that it has seen."""
    draw = random.Random(1)
    rows = [(f"u{n}", day, "cars", f"word{n}", "", condition)
            for n in range(300) for condition in [draw.choice(["New", "Used"])] for day in range(4)]
    assert train_condition_model(spark.createDataFrame(rows, CONDITIONS)).holdout_accuracy < 0.75
