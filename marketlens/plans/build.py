"""Rebuilding, checking and publishing the fact table and marts.

Each build writes a new version folder: the fact table once, then the three
marts computed from that written fact table. All declared checks run on the
staged view and the written tables. Only when they pass is the version
published, by adding a marker file; readers resolve the latest marker. A
failed build leaves the previous version published, and nothing is deleted.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts, quality, reports, staging
from ..schemas import LISTING_FIELDS, RAW_LISTINGS
from ..session import work_root
from ..sources.raw_store import _hadoop_path
from ..concurrency import run_concurrently

MART_TABLES = ("fct_listings", "cars_by_make", "category_volume", "price_by_location")
STAGED_VIEW = "stage_listings"


@dataclass
class BuildResult:
    version: str
    checks: list
    published: bool
    fact: DataFrame


class MartStore:
    """Versioned mart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def version_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def new_version(self) -> str:
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: str) -> None:
        """Mark a version as published; creating one small file is atomic."""
        path, fs = _hadoop_path(self.spark, f"{self.root}/published/{version}")
        fs.create(path, False).close()

    def published_versions(self) -> list[str]:
        """All published versions, oldest first."""
        path, fs = _hadoop_path(self.spark, f"{self.root}/published")
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def published_version(self) -> str | None:
        return next(reversed(self.published_versions()), None)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        version = version or self.published_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return self.spark.read.parquet(self.version_path(version, table))


# Part of each stored fact table's key. Raise it when staging or tier rules change.
FACT_RULES = 1


def stored_fact(spark: SparkSession, raw_path: str) -> DataFrame:
    """The fact table of the raw listings at `raw_path`, from storage.

    It is built once for each state of the raw files (their names, sizes and
    times of change) and kept in the session's work folder, so later reports read
    only the columns they need. Runs that build it at the same time publish equal
    versions; a stopped one publishes none.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw_path)
    state = files.agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    store = MartStore(spark, f"{work_root(spark)}/marketlens/facts/{FACT_RULES}-{state.n}-{(state.h or 0) & (1 << 64) - 1:016x}")
    if store.published_version() is None:
        version = store.new_version()
        raw = spark.read.schema(RAW_LISTINGS).parquet(raw_path)
        fact_of(raw).write.parquet(store.version_path(version, "fct_listings"))
        store.publish(version)
    return store.read("fct_listings")


def fact_of(raw: DataFrame) -> DataFrame:
    return staging.fct_listings(staging.stage_listings(raw))


def build_marts(raw: DataFrame, store: MartStore, raise_on_failure: bool = True,
                to_fact: Callable[[DataFrame], DataFrame] = fact_of) -> BuildResult:
    """Stage, build the fact table and marts into a new version, check, then
    publish. With `raise_on_failure` a failed check raises DataCheckError;
    either way a failed build publishes nothing."""
    spark = raw.sparkSession
    version = store.new_version()
    # The fact table is written once; the marts read it back instead of
    # recomputing staging and deduplication three times.
    to_fact(raw).write.mode("errorifexists").parquet(store.version_path(version, "fct_listings"))
    fact = spark.read.parquet(store.version_path(version, "fct_listings"))
    fact.select(*LISTING_FIELDS).createOrReplaceTempView(STAGED_VIEW)
    builders = {
        "cars_by_make": marts.cars_by_make,
        "category_volume": marts.category_volume,
        "price_by_location": marts.price_by_location,
    }
    run_concurrently([
        (lambda n=name, b=build: b(fact).write.mode("errorifexists").parquet(store.version_path(version, n)))
        for name, build in builders.items()
    ])
    # The staged rows are the fact table without its tier column.
    models = {"stage_listings": fact.select(*LISTING_FIELDS)}
    models.update({name: spark.read.parquet(store.version_path(version, name)) for name in MART_TABLES})
    checks = quality.quality_checks(models).collect()
    passed = all(r["passed"] for r in checks)
    if passed:
        store.publish(version)
        for name in MART_TABLES:
            store.read(name, version).createOrReplaceTempView(name)
    elif raise_on_failure:
        quality.assert_checks_pass(checks)
    return BuildResult(version=version, checks=checks, published=passed, fact=fact)


def publish_counts(store: MartStore) -> DataFrame:
    """Row counts of the staged view and the published tables, read back."""
    spark = store.spark
    parts = [spark.table(STAGED_VIEW).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(STAGED_VIEW).alias("object_name"), "rows")]
    for name in MART_TABLES:
        parts.append(store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORTS = {
    "category_summary": lambda t: reports.category_summary(t["fct_listings"]),
    "daily_volume": lambda t: reports.daily_volume(t["category_volume"]),
    "total_stats": lambda t: reports.total_stats(t["fct_listings"]),
    "price_tiers": lambda t: reports.price_tiers(t["fct_listings"]),
    "cars_overview": lambda t: reports.cars_overview(t["fct_listings"]),
    "cars_price_buckets": lambda t: reports.cars_price_buckets(t["fct_listings"]),
    "top_makes": lambda t: reports.top_makes(t["cars_by_make"]),
    "cars_by_city": lambda t: reports.cars_by_city(t["price_by_location"]),
    "cars_price_tiers": lambda t: reports.cars_price_tiers(t["fct_listings"]),
    "phones_overview": lambda t: reports.phones_overview(t["fct_listings"]),
    "brand_prices": lambda t: reports.brand_prices(t["fct_listings"]),
    "condition_breakdown": lambda t: reports.condition_breakdown(t["fct_listings"]),
    "phones_by_city": lambda t: reports.phones_by_city(t["price_by_location"]),
    "phones_tiers": lambda t: reports.phones_tiers(t["fct_listings"]),
}


def publish_reports(store: MartStore, out_root: str) -> DataFrame:
    """Write all fourteen dashboard result sets from the published tables;
    returns (report_name, rows, path) per result set."""
    spark = store.spark
    tables = {name: store.read(name) for name in MART_TABLES}

    def write_report(name, build):
        path = f"{out_root}/{name}"
        build(tables).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    rows = run_concurrently([(lambda n=name, b=build: write_report(n, b)) for name, build in REPORTS.items()])
    return spark.createDataFrame(rows, "report_name string, rows long, path string")
