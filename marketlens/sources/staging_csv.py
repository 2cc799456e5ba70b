"""Staging CSV files: one per category, overwritten on each run.

Each category's file is a folder of CSV parts (Spark's layout, written in
parallel): UTF-8, a header with the ten listing fields in order, NULL and the
empty string both as an empty field (which reads back as NULL), doubled
quotes inside quoted values, and no trimming, so quotes, commas, line breaks
and outer spaces survive a round trip. A category with no listings still
gets a header-only file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import CATEGORIES
from ..schemas import LISTING_FIELDS, STAGING_TEXT
from ..concurrency import run_concurrently
from .raw_store import _hadoop_path

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def category_path(folder: str, category: str) -> str:
    return os.path.join(folder, f"{category}.csv")


def write_staging_csv(listings: DataFrame, folder: str, categories=CATEGORIES) -> dict[str, str]:
    """Overwrite one CSV per category with that category's listings; returns
    the path of each category's file."""
    paths = {category: category_path(folder, category) for category in categories}

    def write(category: str) -> None:
        rows = listings.where(F.col("category") == category).select(*LISTING_FIELDS)
        # An empty write still writes the header line.
        rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(paths[category])

    # One small job per category, submitted together.
    run_concurrently([(lambda c=category: write(c)) for category in categories])
    return paths


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def read_staging_csv(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, dict[str, int]]:
    """Read each category's file as text fields (NULL for empty fields), tagged
    with `file_category`. Missing files are skipped; their count is 0 in the
    returned map of missing categories."""
    frames, missing = [], {}
    for category, path in paths.items():
        if not path_exists(spark, path):
            missing[category] = 0
            continue
        df = spark.read.schema(STAGING_TEXT).options(**READ_OPTIONS).csv(path)
        frames.append(df.select(F.lit(category).alias("file_category"), *LISTING_FIELDS))
    if not frames:
        empty = spark.createDataFrame([], STAGING_TEXT)
        return empty.select(F.lit(None).cast("string").alias("file_category"), *LISTING_FIELDS), missing
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, missing
