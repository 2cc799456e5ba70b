"""Streaming restarts, checked publishing and plan shape."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import catalog, streaming
from marketlens.schemas import AD_PAGES, ADVERT_FEED
from marketlens.operators import marts, quality, reports, staging
from marketlens.plans import build
from marketlens.schemas import RAW_LISTINGS
from marketlens.sources.tables import read_table

TS = datetime.datetime(2026, 2, 1, 12, 0, tzinfo=datetime.timezone.utc)


def _raw_row(i, category, day, title="Toyota Axio", price=100.0, url=None):
    return ("id%d" % i, title, price, "Nairobi", category, "Used", url or f"https://h/{i}", "d",
            "2026-02-01T06:00:00.000000+00:00", day, TS)


def test_stream_counts_survive_a_restart_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="marketlens-stream-")
    source, sink, checkpoint = f"{root}/in", f"{root}/sink", f"{root}/cp"
    d1, d2 = datetime.date(2026, 2, 1), datetime.date(2026, 2, 2)
    first = [_raw_row(1, "cars", d1), _raw_row(2, " CARS", d1), _raw_row(3, "phones", d2)]
    spark.createDataFrame(first, RAW_LISTINGS).coalesce(1).write.parquet(f"{source}/part=1")
    out = streaming.stream_listing_counts(spark, f"{source}/*", sink, checkpoint, base_path=source)
    assert {(r["category"], r["scrape_date"]): r["rows"] for r in out.collect()} == {("cars", d1): 2, ("phones", d2): 1}
    # A late row for d1 arrives after the restart; the earlier file is not counted again.
    late = [_raw_row(4, "cars", d1)]
    spark.createDataFrame(late, RAW_LISTINGS).coalesce(1).write.parquet(f"{source}/part=2")
    out = streaming.stream_listing_counts(spark, f"{source}/*", sink, checkpoint, base_path=source)
    assert {(r["category"], r["scrape_date"]): r["rows"] for r in out.collect()} == {("cars", d1): 3, ("phones", d2): 1}


def test_stream_jobs_match_their_batch_versions(spark, sf_small):
    pages_stream = {(r["capture_id"], r["slot"]) for r in streaming.stream_page_extract_job(spark, sf_small).collect()}
    pages_batch = {(r["capture_id"], r["slot"]) for r in catalog.explode_adverts(spark, sf_small).collect()}
    assert pages_stream == pages_batch
    firsts = {(r["category"], r["listing_id"]): r["advert_row_id"]
              for r in streaming.stream_first_seen_job(spark, sf_small).collect()}
    rows = catalog.adverts_to_listings(spark, sf_small).alias("l").join(
        read_table(spark, sf_small, "advert_feed").select("advert_row_id", "fetched_at", "page_num", "slot", "guid",
                                                          "slug", "url"), "advert_row_id")
    expected = {}
    for r in sorted(rows.collect(), key=lambda r: (r["fetched_at"], r["page_num"], r["slot"], r["advert_row_id"])):
        keyed = bool(r["guid"]) or bool(r["slug"]) or len(r["listing_id"]) != 64
        if keyed:
            expected.setdefault((r["category"], r["listing_id"]), r["advert_row_id"])
    assert firsts == expected


def test_failed_checks_keep_the_previous_version_published(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="marketlens-marts-")
    store = build.MartStore(spark, root)
    raw = read_table(spark, sf_tiny, "raw_listings").where(F.trim("category").isin("cars", "phones", "property"))
    clean = raw.withColumn("category", F.lower(F.trim("category")))
    good = build.build_marts(clean, store)
    assert good.published and store.published_version() == good.version
    dirty = clean.unionByName(clean.limit(1).withColumn("category", F.lit("laptops")))
    with pytest.raises(quality.DataCheckError):
        build.build_marts(dirty, store)
    assert store.published_version() == good.version
    assert store.read("fct_listings").count() == good.fact.count()


def test_plans_stay_in_the_jvm_and_push_filters_down(spark, sf_small):
    fact = staging.fct_listings(staging.stage_listings(read_table(spark, sf_small, "raw_listings")))
    for df in (marts.cars_by_make(fact), marts.category_volume(fact), reports.brand_prices(fact),
               catalog.feed_to_listings(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    scan = read_table(spark, sf_small, "raw_listings").where(F.col("scrape_date") == "2026-02-01").select("title")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(scrape_date), EqualTo(scrape_date," in plan
    assert "ReadSchema: struct<title:string,scrape_date:date>" in plan or "ReadSchema: struct<title:string>" in plan


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf_small):
    for df in (staging.stage_listings(read_table(spark, sf_small, "raw_listings")),
               catalog.feed_to_listings(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_publish_counts_and_reports_match_their_tables(spark, sf_tiny):
    counts = {r["object_name"]: r["rows"] for r in catalog.publish_marts(spark, sf_tiny).collect()}
    fact = catalog.fct_listings(spark, sf_tiny)
    assert counts["stage_listings"] == counts["fct_listings"] == fact.count()
    assert counts["cars_by_make"] == catalog.cars_by_make(spark, sf_tiny).count()
    assert counts["category_volume"] == catalog.category_volume(spark, sf_tiny).count()
    assert counts["price_by_location"] == catalog.price_by_location(spark, sf_tiny).count()
    published = {r["report_name"]: (r["rows"], r["path"]) for r in catalog.publish_reports(spark, sf_tiny).collect()}
    assert len(published) == 14
    for name, (rows, path) in published.items():
        assert spark.read.parquet(path).count() == rows == getattr(catalog, name)(spark, sf_tiny).count(), name


def test_run_summary_agrees_with_its_parts(spark, sf_tiny):
    summary = {r["metric"]: r["value"] for r in catalog.run_summary(spark, sf_tiny).collect()}
    loaded = {r["category"]: r["rows"] for r in catalog.load_counts(spark, sf_tiny).collect()}
    checks = catalog.quality_report(spark, sf_tiny).collect()
    assert summary == {
        "rows_loaded_total": loaded["total"],
        "rows_loaded_cars": loaded["cars"],
        "rows_loaded_phones": loaded["phones"],
        "rows_loaded_property": loaded["property"],
        "fact_rows": catalog.fct_listings(spark, sf_tiny).count(),
        "checks_passed": sum(1 for r in checks if r["passed"]),
        "checks_failed": sum(1 for r in checks if not r["passed"]),
    }
    assert summary["checks_passed"] + summary["checks_failed"] == 23


def test_first_sightings_and_page_rows_survive_a_restart(spark):
    """A key seen before the stop keeps its first sighting; no page comes twice."""
    root = tempfile.mkdtemp(prefix="marketlens-restart-")
    start = datetime.datetime(2026, 3, 1, 9, tzinfo=datetime.timezone.utc)

    def add(table, schema, rows):
        columns = [f.name for f in schema.fields]
        spark.createDataFrame([[r.get(c) for c in columns] for r in rows], schema).coalesce(1).write.mode("append").parquet(f"{root}/{table}")

    def sighting(number, guid, hour):
        return {"advert_row_id": number, "category": "cars", "fetch_date": start.date(), "page_num": 1, "slot": number,
                "fetched_at": start + datetime.timedelta(hours=hour), "guid": guid, "title": "Made-up car"}

    def capture(number):
        payload = f'[{{"adverts_list": 1}}, {{"guid": 2, "title": 2}}, "g{number}"]'
        return {"capture_id": number, "category": "cars", "page_num": 1, "url": "u", "capture_mode": "plain",
                "html": f"<script>{payload}</script>", "captured_at": start}

    expected = [{"a": 1, "b": 2}, {"a": 1, "b": 4, "c": 5}]
    for step, rows in enumerate([[sighting(1, "a", 1), sighting(2, "b", 5)], [sighting(3, "a", 2), sighting(4, "b", 0), sighting(5, "c", 9)]]):
        add("feed", ADVERT_FEED, rows)
        add("pages", AD_PAGES, [capture(step)])
        firsts = streaming.stream_first_seen(spark, f"{root}/feed/*.parquet", f"{root}/firsts", f"{root}/state", f"{root}/feed")
        assert {r.listing_id: r.advert_row_id for r in firsts.collect()} == expected[step]
        adverts = streaming.stream_page_extract(spark, f"{root}/pages/*.parquet", f"{root}/adverts", f"{root}/log", f"{root}/pages")
        assert sorted(r.capture_id for r in adverts.collect()) == list(range(step + 1))
