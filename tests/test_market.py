"""Estimates, backfill, the daily run and the stored fact table, on rows built here."""

from __future__ import annotations

import datetime
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from marketlens import catalog
from marketlens.operators.history import time_on_market
from marketlens.operators.price_checks import price_index, suspect_prices
from marketlens.operators.price_estimates import estimate_errors, estimate_prices
from marketlens.operators.quality import DataCheckError
from marketlens.operators.staging import fct_listings
from marketlens.plans import backfill, build, daily
from marketlens.schemas import AD_PAGES, LISTING, RAW_LISTINGS
from marketlens.session import new_run_folder
from marketlens.sources.pages import with_run_date
from marketlens.sources.raw_store import OverlayStore

DAY = datetime.date(2026, 3, 1)
MAKES = {"Toyota": 2_000_000.0, "Mazda": 700_000.0, "BMW": 5_000_000.0}


def listing(url, day, price, title="Car", category="cars", location="Nairobi", condition="Used"):
    return (url, title, price, location, category, condition, url, "", f"{day}T00:00:00.000000+00:00", day)


def fact(spark, rows):
    return fct_listings(spark.createDataFrame(rows, LISTING))


def day(n):
    return DAY + datetime.timedelta(days=n)


def test_estimates_learn_from_other_listings_only(spark):
    draw = random.Random(2)
    rows = [listing(f"{make}{k}", day(k % 3), base * draw.choice([0.95, 1.0, 1.05]), f"{make} {k}", location=draw.choice(["Nairobi", "Voi"]))
            for make, base in MAKES.items() for k in range(120)]
    rows += [listing("free", DAY, 0.0, "BMW"), listing("unpriced", DAY, None, "Mazda"), listing("home", DAY, 9.0, "House", "property")]
    got = {r.listing_url: r for r in estimate_prices(fact(spark, rows)).collect()}
    assert len(got) == len(rows)
    for r in got.values():
        assert r.estimated_price_kes > 0 and math.isfinite(r.estimated_price_kes)
        assert (r.price_ratio is None) == (r.price_kes is None)
    for make, base in MAKES.items():
        assert all(abs(math.log(got[f"{make}{k}"].estimated_price_kes / base)) <= 0.1 for k in range(120))
    errors = {r.category: r for r in estimate_errors(estimate_prices(fact(spark, rows))).collect()}
    assert errors["cars"].listings == 360 and errors["cars"].median_error <= 0.1
    # Another price for one listing, on any day, leaves its own estimate alone.
    changed = [r if r[0] != "BMW7" else (*r[:2], 1.0, *r[3:]) for r in rows] + [listing("BMW7", day(9), 2.0, "BMW 7")]
    again = {r.listing_url: r for r in estimate_prices(fact(spark, changed)).collect()}
    assert again["BMW7"].estimated_price_kes == got["BMW7"].estimated_price_kes
    few = estimate_prices(fact(spark, [listing("a", DAY, 5.0), listing("b", DAY, None)])).collect()
    assert {r.listing_url: r.estimated_price_kes for r in few} == {"a": None, "b": pytest.approx(5.0)}


def test_price_checks_follow_the_listing_itself(spark):
    steady = [listing("a", day(n), p) for n, p in enumerate([100.0, 110.0, 110_000.0, 121.0, 3.0, -5.0, 0.0, None])]
    rows = steady + [listing("new", day(3), 9_000.0), listing("dear", DAY, 1e9)]
    for scale in (1.0, 0.001, 7.0):
        scaled = fact(spark, rows).withColumn("price_kes", F.col("price_kes") * scale)
        flagged = {(r.scrape_date, r.reason) for r in suspect_prices(scaled).collect()}
        assert flagged == {(day(2), "too_high"), (day(4), "too_low"), (day(5), "negative")}
        index = {r.scrape_date: (r.matched_listings, r.index_value) for r in price_index(scaled).collect()}
        assert index == {DAY: (0, pytest.approx(100)), day(1): (1, pytest.approx(110)), day(3): (1, pytest.approx(121))}


def test_time_on_market_counts_live_listings_as_present(spark):
    # Ages in days: 0, 2 and 4 gone; 2 and 5 still live on the last day.
    lives = {"a": (0, 0), "b": (1, 3), "c": (0, 4), "d": (4, 6), "e": (1, 6)}
    rows = [listing(url, day(n), 1.0) for url, ends in lives.items() for n in sorted(set(ends))]
    got = [tuple(r) for r in time_on_market(fact(spark, rows)).orderBy("age_days").collect()]
    assert got == [("cars", 0, 5, 1, pytest.approx(4 / 5)), ("cars", 2, 4, 1, pytest.approx(3 / 5)), ("cars", 4, 2, 1, pytest.approx(3 / 10))]


def page(adverts):
    """A page with made-up adverts (guid, title, price), in the site's slot format."""
    slots = [{"adverts_list": 1}, []]
    for guid, title, price in adverts:
        at = 100 + len(slots)  # clear of the numbers that stand for true, false and null
        slots += ["unused"] * (at - len(slots))
        slots += [{"guid": at + 1, "title": at + 2, "price_obj": at + 3, "url": at + 5}, guid, title, {"value": at + 4}, str(price),
                  f"/cars/{title.replace(' ', '-')}.html"]
    return f"<script>{json.dumps(slots)}</script>"


def captures(spark, pages):
    rows = [(n, category, 1, "u", "plain", html, datetime.datetime.combine(when, datetime.time(9), datetime.timezone.utc))
            for n, (when, category, html) in enumerate(pages)]
    return with_run_date(spark.createDataFrame(rows, AD_PAGES))


def test_backfill_restarts_without_loss_or_repeats(spark, monkeypatch):
    archive = captures(spark, [(day(n), "cars", page([("g1", "Mazda Demio", 100 + n), ("", "Toyota Vitz", 7)])) for n in range(5)]
                       + [(DAY, "laptops", page([("g9", "Laptop", 1)])), (day(1), "phones", "<script>[ broken adverts_list</script>")])
    whole, stopped = new_run_folder(spark, "backfill"), new_run_folder(spark, "backfill")
    expected = sorted(backfill.rebuild_raw_store(spark, archive, whole, batch_days=2).collect())
    assert len(expected) == 10 and {r.category for r in expected} == {"cars"}
    assert [r.category for r in spark.read.parquet(f"{whole}/unknown_pages").collect()] == ["laptops"]

    record = backfill.RunLog.record
    with monkeypatch.context() as patch:
        def stop_at_second(log, days):
            if day(2) in days:
                raise KeyboardInterrupt
            record(log, days)

        patch.setattr(backfill.RunLog, "record", stop_at_second)
        with pytest.raises(KeyboardInterrupt):
            backfill.rebuild_raw_store(spark, archive, stopped, batch_days=2)
    assert sorted(backfill.rebuild_raw_store(spark, archive, stopped, batch_days=2).collect()) == expected
    assert sorted(backfill.rebuild_raw_store(spark, archive, stopped).collect()) == expected
    result = backfill.rebuild_from_pages(spark, archive, stopped, build.MartStore(spark, f"{stopped}/marts"), raise_on_failure=False)
    assert result.published and result.fact.count() == 10 and result.fact.filter("listing_id is null").count() == 0


def test_daily_run_lays_its_slices_over_the_history(spark):
    old = spark.createDataFrame(
        [(*listing("old", day(n), 5.0, category=c), None) for n, c in ((0, "cars"), (1, "cars"), (1, "phones"), (1, "property"))], RAW_LISTINGS)
    base = old.select(F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), "*",
                      F.lit(daily.DAILY_SHARD).alias("shard"))
    run = new_run_folder(spark, "daily")
    store = OverlayStore(spark, f"{run}/raw", base)
    pages = captures(spark, [(day(1), "cars", page([("g1", "Mazda Demio", 100), ("g2", "Toyota Vitz", 7)]))])
    summaries = []
    for _ in range(2):  # the same day again gives the same store
        done = daily.daily_run(spark, pages, day(1), store, build.MartStore(spark, f"{run}/marts"), f"{run}/staging")
        summaries.append({r.metric: r.value for r in done.collect()})
        held = sorted((r.scrape_date, r.category, r.title) for r in store.read().collect())
        assert held == [(day(0), "cars", "Car"), (day(1), "cars", "Mazda Demio"), (day(1), "cars", "Toyota Vitz")]
    assert summaries[0] == summaries[1] and summaries[0]["rows_loaded_cars"] == 2 and summaries[0]["checks_failed"] == 0
    assert {s["scrape_date"] for s in store.slices()} == {str(day(1))}


def test_daily_run_fails_on_failed_checks_by_default(spark):
    old = spark.createDataFrame([(*listing("old", DAY, 5.0, category="laptops"), None)], RAW_LISTINGS)
    base = old.select(F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), "*", F.lit("s").alias("shard"))
    run = new_run_folder(spark, "daily")
    parts = (captures(spark, [(day(1), "cars", page([("g1", "Mazda", 1)]))]), day(1), OverlayStore(spark, f"{run}/raw", base),
             build.MartStore(spark, f"{run}/marts"), f"{run}/staging")
    with pytest.raises(DataCheckError):
        daily.daily_run(spark, *parts)
    summary = daily.daily_run(spark, *parts, raise_on_failure=False)
    assert {r.metric: r.value for r in summary.collect()}["checks_failed"] == 2


def test_reports_read_the_stored_fact_table(spark, monkeypatch):
    folder = new_run_folder(spark, "reports")
    rows = [(*listing(f"u{n}", DAY, float(n)), None) for n in range(5)]
    raw = spark.createDataFrame(rows, RAW_LISTINGS)
    raw.write.parquet(f"{folder}/raw_listings.parquet")
    assert catalog.total_stats(spark, folder).first().total_listings == 5
    with monkeypatch.context() as patch:
        patch.setattr(build, "fact_of", None)  # a second report stages nothing
        assert catalog.cars_overview(spark, folder).first().median_price_kes == 2.0
    # New files make a new fact table; a last day without usable rows still counts.
    spark.createDataFrame([(*listing("", day(4), 1.0), None)], RAW_LISTINGS).write.mode("append").parquet(f"{folder}/raw_listings.parquet")
    assert catalog.total_stats(spark, folder).first().total_listings == 5
    assert catalog.snapshot_diff(spark, folder).count() == 0
