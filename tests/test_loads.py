"""Raw-store loads on small files built here: idempotence, slice rules,
blocked writes, resumable replay and the staging CSV round trip."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import load
from marketlens.schemas import DROP_FILES, DROP_ROWS, LISTING_FIELDS
from marketlens.sources import staging_csv
from marketlens.sources.raw_store import RawStore, RawStoreError

D1, D2 = datetime.date(2026, 2, 1), datetime.date(2026, 2, 2)
TS = datetime.datetime(2026, 2, 1, 12, 0, tzinfo=datetime.timezone.utc)


def _line(file_id, line_no, title, price="100", scrape_date="2026-02-01", listing_id="x"):
    return (file_id, line_no, listing_id, title, price, "Nairobi", "cars", "Used", f"u{file_id}-{line_no}",
            "d", "2026-02-01T06:00:00+00:00", scrape_date)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="marketlens-loads-")


@pytest.fixture()
def files(spark):
    rows = [
        (1, D1, "cars", "s0", 1, TS, "written"),
        (2, D1, "cars", "s0", 2, TS, "written"),
        (3, D1, "phones", "s0", 1, TS, "written"),
        (4, D1, "phones", "s0", 2, TS, "missing"),
        (5, D1, "property", "s0", 1, TS, "header_only"),
        (6, D2, "cars", "s0", 1, TS, "written"),
        (7, D2, "phones", "s0", 1, TS, "missing"),
    ]
    return spark.createDataFrame(rows, DROP_FILES)


@pytest.fixture()
def lines(spark):
    rows = [
        _line(1, 2, "first attempt"),
        _line(2, 2, "second attempt", price=" 1.5E3 "),
        _line(2, 3, ""),                               # refused: empty title
        _line(2, 4, "stale", scrape_date="2026-01-31"),  # refused: other date
        _line(2, 5, "bad", scrape_date="2026/02/01"),    # refused: bad date
        _line(3, 2, "phone one", price="KSh 5,000"),
        _line(6, 2, "next day", scrape_date="2026-02-02"),
    ]
    return spark.createDataFrame(rows, DROP_ROWS)


def _stored(store):
    return sorted(
        (r["scrape_date"], r["category"], r["file_id"], r["line_no"], r["title"], r["price_kes"])
        for r in store.read().collect()
    )


def test_load_applies_the_deciding_attempt_and_is_idempotent(spark, files, lines, folder):
    store = RawStore(spark, f"{folder}/store")
    counts = {r["category"]: r["rows_loaded"] for r in load.daily_load_raw(spark, files, lines, D1, store).collect()}
    assert counts == {"cars": 1, "phones": 0, "property": 0}  # the latest phones file is missing
    first = _stored(store)
    assert first == [(D1, "cars", 2, 2, "second attempt", 1500.0)]
    load.daily_load_raw(spark, files, lines, D1, store)
    assert _stored(store) == first


def test_other_days_are_untouched_and_empty_files_empty_their_slice(spark, files, lines, folder):
    store = RawStore(spark, f"{folder}/store")
    load.daily_load_raw(spark, files, lines, D2, store)
    load.daily_load_raw(spark, files.where("file_id <> 4"), lines, D1, store)
    assert (D2, "cars", 6, 2, "next day", 100.0) in _stored(store)
    # A later header-only attempt empties the cars slice of D1 and leaves D2 alone.
    more = files.unionByName(spark.createDataFrame([(8, D1, "cars", "s0", 3, TS, "header_only")], DROP_FILES))
    load.daily_load_raw(spark, more, lines, D1, store)
    stored = _stored(store)
    assert not [r for r in stored if r[0] == D1 and r[1] == "cars"]
    assert (D2, "cars", 6, 2, "next day", 100.0) in stored
    # A missing latest attempt keeps what the slice held.
    assert (D1, "phones", 3, 2, "phone one", None) in stored


def test_a_rerun_with_only_refused_lines_empties_its_slice(spark, files, lines, folder):
    store = RawStore(spark, f"{folder}/store")
    load.daily_load_raw(spark, files, lines, D1, store)
    more = files.unionByName(spark.createDataFrame([(9, D1, "cars", "s0", 3, TS, "written")], DROP_FILES))
    refused = lines.unionByName(spark.createDataFrame([_line(9, 2, "")], DROP_ROWS))
    counts = {r["category"]: r["rows_loaded"] for r in load.daily_load_raw(spark, more, refused, D1, store).collect()}
    assert counts["cars"] == 0
    assert _stored(store) == []


def test_rows_breaking_not_null_rules_are_never_written(spark, folder):
    store = RawStore(spark, f"{folder}/store")
    good = spark.createDataFrame(
        [(1, 1, "a", "t", 1.0, "l", "c", "u", "s", "x", D1, "cars", "s0")],
        "file_id long, line_no int, listing_id string, title string, price_kes double, location string, "
        "condition string, listing_url string, description_snippet string, scraped_at string, scrape_date date, "
        "category string, shard string",
    )
    store.replace_slices(good, [])
    bad = good.withColumn("title", F.lit(None).cast("string")).withColumn("scrape_date", F.lit(D2))
    with pytest.raises(RawStoreError):
        store.replace_slices(bad, [])
    assert [r["title"] for r in store.read().collect()] == ["t"]


def test_replay_resumes_after_a_stop(spark, files, lines, folder):
    full = RawStore(spark, f"{folder}/full")
    load.replay_staging_loads(spark, files, lines, full, load.RunLog(spark, f"{folder}/full_log"))
    resumed = RawStore(spark, f"{folder}/resumed")
    log = load.RunLog(spark, f"{folder}/resumed_log")
    # Stop after the first run: only D1 is loaded and recorded.
    load.load_runs(spark, files, lines, [D1], resumed)
    log.record([D1])
    load.replay_staging_loads(spark, files, lines, resumed, log, lines_folder=f"{folder}/by_run")
    assert _stored(resumed) == _stored(full)
    assert log.completed() == {D1, D2}
    # Replaying again changes nothing.
    load.replay_staging_loads(spark, files, lines, full, load.RunLog(spark, f"{folder}/full_log2"))
    assert _stored(full) == _stored(resumed)


def test_rejects_are_quarantined_with_their_first_reason(spark, files, lines, folder):
    store = RawStore(spark, f"{folder}/store")
    load.daily_load_raw(spark, files, lines, D1, store, rejects_path=f"{folder}/rejects")
    rejects = {(r["file_id"], r["line_no"]): r["reason"] for r in spark.read.parquet(f"{folder}/rejects").collect()}
    assert rejects == {(2, 3): "empty_title", (2, 4): "other_date", (2, 5): "bad_date"}


def test_staging_csv_round_trip(spark, folder):
    # Made-up listings with quotes, commas, line breaks, outer spaces, empty and NULL fields.
    rows = [
        ("test-001", "Toyota Corolla 2017", 1200000.0, "Nairobi", "cars", "Used", "u1", "", "t", D1),
        ("test-002", ' "Quoted", with comma\nand newline ', 12000000.0, None, "cars", "New", "u2", "  x  ", "t", D1),
        ("test-003", "Samsung Galaxy S22", 45000.0, "Mombasa", "phones", "New", "u3", None, "t", D1),
    ]
    listings = spark.createDataFrame(rows, ", ".join(
        f"{n} {'double' if n == 'price_kes' else 'date' if n == 'scrape_date' else 'string'}" for n in LISTING_FIELDS
    ))
    paths = staging_csv.write_staging_csv(listings, f"{folder}/staging")
    back, missing = staging_csv.read_staging_csv(spark, {**paths, "laptops": f"{folder}/staging/none.csv"})
    assert missing == {"laptops": 0}
    got = {r["listing_id"]: r.asDict() for r in back.collect()}
    assert set(got) == {"test-001", "test-002", "test-003"}
    assert got["test-002"]["title"] == ' "Quoted", with comma\nand newline '
    assert got["test-002"]["description_snippet"] == "  x  "
    assert got["test-002"]["location"] is None
    assert float(got["test-002"]["price_kes"]) == 12000000.0
    assert float(got["test-001"]["price_kes"]) == 1200000.0
    assert got["test-003"]["description_snippet"] is None
    assert got["test-001"]["scrape_date"] == "2026-02-01"
    assert got["test-001"]["description_snippet"] is None
    header = None
    for name in os.listdir(paths["property"]):
        if name.endswith(".csv"):
            with open(os.path.join(paths["property"], name), encoding="utf-8") as fh:
                header = fh.read()
    assert header is not None and header.strip() == ",".join(LISTING_FIELDS)
