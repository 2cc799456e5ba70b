"""One run's captured pages to first-seen listings and staging CSV files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..concurrency import run_concurrently
from ..functions.rules import CATEGORIES, DEFAULT_ORIGIN
from ..operators import pages as page_ops
from ..sources import staging_csv


class UnknownCategoryError(ValueError):
    """Raised when a run is asked to extract a category the site does not have."""


@dataclass
class ExtractResult:
    listings: DataFrame
    coverage: DataFrame
    csv_paths: dict[str, str]


def daily_extract_listings(
    captures: DataFrame,
    run_date,
    staging_folder: str,
    origin: str = DEFAULT_ORIGIN,
    categories=CATEGORIES,
    min_pages: int = page_ops.DEFAULT_MIN_PAGES,
) -> ExtractResult:
    """Extract one run: coverage report, first-seen listings per category and
    one overwritten staging CSV per category (header-only when empty).

    `captures` is every capture attempt with run_date (see `sources.pages`).
    """
    unknown = sorted(set(categories) - set(CATEGORIES))
    if unknown:
        raise UnknownCategoryError(f"unknown categories: {', '.join(unknown)}")
    day = F.lit(run_date).cast("date")
    run_captures = captures.where(F.col("run_date") == day)
    coverage = page_ops.coverage(run_captures, min_pages, CATEGORIES)
    # The coverage report (expected pages without HTML or payload, and pages
    # of unknown categories) is written beside the run's staging files.
    coverage_table = f"{staging_folder}/_page_coverage.parquet"
    usable = run_captures.where(F.col("html").isNotNull())
    listings = page_ops.extract_listings(usable, run_date, origin, categories)
    # Decode once: the listings become a work table that the per-category
    # CSV writes and the caller read back. It and the coverage report are
    # independent, so both jobs run at once.
    table = f"{staging_folder}/_listings.parquet"
    run_concurrently([
        lambda: coverage.write.mode("overwrite").parquet(coverage_table),
        lambda: listings.write.mode("overwrite").parquet(table),
    ])
    coverage = captures.sparkSession.read.parquet(coverage_table)
    listings = captures.sparkSession.read.parquet(table)
    paths = staging_csv.write_staging_csv(listings, staging_folder, categories)
    return ExtractResult(listings=listings, coverage=coverage, csv_paths=paths)
