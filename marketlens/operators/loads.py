"""Staging-file lines to typed raw rows: typing, rejection and the choice of
which attempt of a file a run applies.

A staging file belongs to one (run_date, category, shard) slice; a run may
try a slice several times. Per slice, the highest attempt whose file exists
decides: a written file replaces the slice with its accepted lines, a
header-only file empties it, and when every attempt is missing the slice is
left as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import iso_date, plain_number
from ..schemas import LISTING_FIELDS

SLICE_KEYS = ("run_date", "category", "shard")
TEXT_FIELDS = ("listing_id", "title", "location", "category", "condition", "listing_url",
               "description_snippet", "scraped_at")


def _title_present():
    return F.col("title").isNotNull() & (F.col("title") != "")


def type_raw(lines: DataFrame) -> DataFrame:
    """Typed staging lines with a non-empty title (not trimmed), flagged
    `valid` when they would satisfy the raw store's not-null rules."""
    typed = lines.where(_title_present()).select(
        "file_id",
        "line_no",
        "listing_id",
        "title",
        plain_number("price_kes").alias("price_kes"),
        "location",
        "category",
        "condition",
        "listing_url",
        "description_snippet",
        "scraped_at",
        iso_date("scrape_date").alias("scrape_date"),
    )
    return typed.withColumn("valid", F.col("scrape_date").isNotNull() & F.col("category").isNotNull())


def latest_attempts(files: DataFrame, include_missing: bool) -> DataFrame:
    """Per (run_date, category, shard) the file with the highest attempt,
    counting missing files or not."""
    candidates = files if include_missing else files.where(F.col("state") != "missing")
    w = Window.partitionBy(*SLICE_KEYS).orderBy(F.col("attempt").desc(), F.col("file_id").desc())
    return candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rejection_reason(run_date_col="run_date"):
    """The first reason a staging line is refused, or NULL when accepted."""
    date = iso_date("scrape_date")
    return (
        F.when(~_title_present(), F.lit("empty_title"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(date != F.col(run_date_col), F.lit("other_date"))
    )


def _file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    # One row per file: the file side stays small next to the lines; adaptive
    # execution broadcasts it when its measured size allows.
    f = files.select(
        "file_id", "run_date", F.col("category").alias("file_category"), "shard", "attempt", "state"
    )
    return lines.join(f, "file_id")


def load_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every refused line of every written file, with its first reason."""
    written = files.where(F.col("state") == "written")
    joined = _file_lines(written, lines)
    return joined.select(
        "file_id", "line_no", "run_date", rejection_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def read_staging_lines(files: DataFrame, lines: DataFrame, run_date) -> DataFrame:
    """Lines of the files a run reads: per (category, shard) the highest
    attempt of run_date; header-only and missing files give no lines."""
    day = F.lit(run_date).cast("date")
    chosen = latest_attempts(files.where(F.col("run_date") == day), include_missing=True)
    chosen = chosen.where(F.col("state") == "written")
    return _file_lines(chosen, lines).select(
        "file_id", "line_no", "file_category", "shard", *LISTING_FIELDS
    )


def slice_plan(files: DataFrame, latest_only: bool = False) -> DataFrame:
    """What each slice's run does: the deciding file and its state
    (`written` or `header_only`). With `latest_only` a slice whose highest
    attempt is missing is absent, else one whose attempts are all missing: the
    run leaves it alone."""
    return latest_attempts(files, include_missing=latest_only).where(F.col("state") != "missing").select(
        *SLICE_KEYS, "file_id", "attempt", "state"
    )


def accepted_rows(plan: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed accepted lines of the written files in a slice plan, as stored:
    category is the file's, price and date typed, other fields as text."""
    written = plan.where(F.col("state") == "written").select(
        "file_id", "run_date", F.col("category").alias("file_category"), "shard"
    )
    joined = lines.join(written, "file_id")
    accepted = joined.where(rejection_reason().isNull())
    return accepted.select(
        "file_id",
        "line_no",
        "listing_id",
        "title",
        plain_number("price_kes").alias("price_kes"),
        "location",
        F.col("file_category").alias("category"),
        "condition",
        "listing_url",
        "description_snippet",
        "scraped_at",
        iso_date("scrape_date").alias("scrape_date"),
        "shard",
    )


def load_counts(raw: DataFrame, day, categories=("cars", "phones", "property")) -> DataFrame:
    """Rows stored on one day per stored category text, zeros for the known
    categories that have none, and a `total` row."""
    spark = raw.sparkSession
    counts = (
        raw.where(F.col("scrape_date") == F.lit(day).cast("date"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = spark.createDataFrame([(c,) for c in categories], "category string")
    per_category = counts.join(known, "category", "full_outer").select(
        "category", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows")).select(
        F.lit("total").alias("category"), "rows"
    )
    return per_category.unionByName(total)
