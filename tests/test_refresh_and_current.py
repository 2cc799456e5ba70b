"""The fact table refreshed load by load and the stream of current listings,
against whole rebuilds, on rows built here."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from marketlens import catalog, streaming
from marketlens.operators import market_reference_sql as ref
from marketlens.plans import refresh
from marketlens.plans.build import MartStore, fact_of
from marketlens.schemas import RAW_LISTINGS
from marketlens.session import new_run_folder

from .frames import assert_same_rows, duckdb_frame

START = datetime.datetime(2026, 3, 1, 21, tzinfo=datetime.timezone.utc)  # midnight at UTC+3


@pytest.fixture(scope="module")
def rows():
    """Rows made up for the test: few listings and days, late rows, exact repeats,
    equal rows for one day, and rows that staging drops."""
    draw, made = random.Random(5), []
    for _ in range(250):
        load = draw.randrange(6)
        day = (START + datetime.timedelta(days=1 + max(0, load - draw.choice([0, 0, 0, 1, 3])))).date()
        made.append(("id", draw.choice(["Mazda", "Mazda ", "Toyota", " "]), draw.choice([None, 1.0, 900_000.0]), "Voi", draw.choice(["cars", "Cars "]),
                     draw.choice(["Used", None]), draw.choice(["", "a", "b", "c", "d", "e"]), None, draw.choice([None, "06", "07"]), day,
                     START + datetime.timedelta(days=load, seconds=draw.choice([0, 86399]))))
    return made + made[::7] + [("id", " ", 1.0, "Voi", "cars", None, "x", None, None, datetime.date(2026, 1, 1), START)]


def facts(df):
    return {(r.listing_url, r.scrape_date): r for r in df.collect()}


def expected_log(spark, rows):
    log, before = {}, {}
    for load in range(6):
        upto = START + datetime.timedelta(days=load + 1)
        after = facts(fact_of(spark.createDataFrame([r for r in rows if r[-1] < upto], RAW_LISTINGS)))
        for day in {r[-2] for r in rows if upto - datetime.timedelta(days=1) <= r[-1] < upto}:
            held = {k: v for k, v in after.items() if k[1] == day}
            log[(START.date() + datetime.timedelta(days=load + 1), day)] = (
                len(held.keys() - before.keys()), sum(before.get(k, v) != v for k, v in held.items()), len(held))
        before = after
    return log, before


def log_of(df):
    return {(r.load_date, r.scrape_date): (r.added_count, r.changed_count, r.fact_rows) for r in df.collect()}


@pytest.mark.parametrize("at_once", [1, 4, 100])
def test_refresh_equals_a_rebuild_after_every_load(spark, rows, at_once, monkeypatch):
    log, final = expected_log(spark, rows)
    assert any(changed for _, changed, _ in log.values())
    raw = spark.createDataFrame(rows, RAW_LISTINGS)
    store = MartStore(spark, new_run_folder(spark, "refresh"))
    if at_once == 1:  # stopped before its third load is published
        publish, calls = MartStore.publish, []
        with monkeypatch.context() as patch:
            def stop(self, version):
                calls.append(version)
                if len(calls) == 3:
                    raise KeyboardInterrupt
                publish(self, version)

            patch.setattr(MartStore, "publish", stop)
            with pytest.raises(KeyboardInterrupt):
                refresh.refresh_facts(raw, store, at_once)
        assert len(store.published_versions()) == 2
    for _ in range(2):  # the second time there is nothing left to do
        assert log_of(refresh.refresh_facts(raw, store, at_once)) == log
        assert facts(refresh.read_facts(store)) == final


def test_a_later_load_rewrites_only_its_days(spark, rows):
    store = MartStore(spark, new_run_folder(spark, "refresh"))
    refresh.refresh_facts(spark.createDataFrame(rows, RAW_LISTINGS), store)
    day = max(r[-2] for r in rows)
    new = (*rows[0][:1], "Honda", *rows[0][2:6], "new", None, None, day, START + datetime.timedelta(days=9))
    refresh.refresh_facts(spark.createDataFrame([*rows, new], RAW_LISTINGS), store)
    written = spark.read.parquet(store.version_path(store.published_version(), "fct_listings"))
    assert {r.scrape_date for r in written.collect()} == {day}
    assert facts(refresh.read_facts(store)) == facts(fact_of(spark.createDataFrame([*rows, new], RAW_LISTINGS)))
    nothing = MartStore(spark, new_run_folder(spark, "refresh"))
    assert refresh.refresh_facts(spark.createDataFrame([], RAW_LISTINGS), nothing).collect() == []


def test_refreshed_stored_table(spark, sf_small):
    added = catalog.incremental_refresh(spark, sf_small).groupBy("scrape_date").agg(F.sum("added_count").alias("n"))
    expected = catalog.fct_listings(spark, sf_small).groupBy("scrape_date").agg(F.count("*").alias("n"))
    assert sorted(added.where("n > 0").collect()) == sorted(expected.collect())


def test_current_listings_do_not_depend_on_batches(spark, rows):
    root = new_run_folder(spark, "current")
    random.Random(1).shuffle(rows := list(rows))
    expected = {}
    for r in sorted(facts(fact_of(spark.createDataFrame(rows, RAW_LISTINGS))).values(), key=lambda r: r.scrape_date):
        expected[r.listing_url] = r.asDict() | {"first_seen": expected.get(r.listing_url, {}).get("first_seen", r.scrape_date)}
    for part in range(5):  # five restarts of two files each; every third batch merges
        spark.createDataFrame(rows[part::5], RAW_LISTINGS).repartition(2).write.parquet(f"{root}/in/part={part}")
        got = streaming.stream_current_listings(spark, f"{root}/in/*", f"{root}/out", f"{root}/checkpoint", f"{root}/in", 1, merge_every=3)
    assert {r.listing_url: r.asDict() for r in got.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_listings_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(streaming.stream_current_listings_job(spark, data_dir), duckdb_frame(ref.CURRENT_LISTINGS_SQL, data_dir))
