"""The daily run and its summary.

One call runs a day end to end: extract the run's pages into staging CSV
files, load them into the raw store (one shard), rebuild and check the marts,
then summarise. Every step overwrites exactly what the day owns, so running
the same day again gives the same store and tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import CATEGORIES
from ..operators import loads, marts, quality, staging
from ..schemas import LISTING_FIELDS
from ..session import materialize
from ..sources import staging_csv
from ..sources.raw_store import RawStore
from . import build, extract, load

DAILY_SHARD = "shard-000"


def run_summary(raw: DataFrame, day, checks: DataFrame | None = None, fact: DataFrame | None = None) -> DataFrame:
    """Seven metrics: rows stored on `day` in total and per category, fact
    rows, and data checks passed and failed. `checks` and `fact` may come
    from a build that already computed them."""
    counts = loads.load_counts(raw, day)
    loaded = counts.where(F.col("category").isin("total", *CATEGORIES)).select(
        F.concat(F.lit("rows_loaded_"), F.col("category")).alias("metric"), F.col("rows").alias("value")
    )
    if fact is None:
        fact = materialize(staging.fct_listings(staging.stage_listings(raw)))
    if checks is None:
        checks = quality.quality_checks(build_models(fact))
    fact_rows = fact.agg(F.count(F.lit(1)).alias("value")).select(F.lit("fact_rows").alias("metric"), "value")
    tallies = checks.agg(
        F.count_if(F.col("passed")).alias("checks_passed"), F.count_if(~F.col("passed")).alias("checks_failed")
    ).select(F.explode(F.array(
        F.struct(F.lit("checks_passed").alias("metric"), F.col("checks_passed").alias("value")),
        F.struct(F.lit("checks_failed").alias("metric"), F.col("checks_failed").alias("value")),
    )).alias("m")).select("m.metric", "m.value")
    return loaded.unionByName(fact_rows).unionByName(tallies).select(
        "metric", F.col("value").cast("long").alias("value")
    )


def build_models(fact: DataFrame) -> dict[str, DataFrame]:
    """The five checked models, from the fact table. The staged rows are the
    fact table without its tier column."""
    return {
        "stage_listings": fact.select(*LISTING_FIELDS),
        "fct_listings": fact,
        "price_by_location": marts.price_by_location(fact),
        "category_volume": marts.category_volume(fact),
        "cars_by_make": marts.cars_by_make(fact),
    }


def _staging_files(spark: SparkSession, paths: dict[str, str], run_date, shard: str) -> DataFrame:
    """One file row per category: written, header_only (header, no lines) or
    missing, as the load expects."""
    rows = []
    for i, (category, path) in enumerate(sorted(paths.items())):
        state = "missing" if not staging_csv.path_exists(spark, path) else "pending"
        rows.append((i + 1, run_date, category, shard, 1, state))
    return spark.createDataFrame(rows, "file_id long, run_date date, category string, shard string, attempt int, state string")


def daily_run(
    spark: SparkSession,
    captures: DataFrame,
    run_date,
    store: RawStore,
    marts_store: build.MartStore,
    staging_folder: str,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Run one day end to end and return its summary. The run fails with
    DataCheckError when a data check fails, unless told otherwise."""
    extracted = extract.daily_extract_listings(captures, run_date, staging_folder)
    lines, _missing = staging_csv.read_staging_csv(spark, extracted.csv_paths)
    # Line numbers follow the file's listing ids, so a re-run numbers alike.
    w = Window.partitionBy("file_category").orderBy("listing_id")
    files = _staging_files(spark, extracted.csv_paths, run_date, DAILY_SHARD)
    lines = lines.join(files.select("file_id", F.col("category").alias("file_category")), "file_category")
    lines = lines.withColumn("line_no", (F.row_number().over(w) + 1).cast("int"))
    counts = {r["file_category"]: r["n"] for r in lines.groupBy("file_category").agg(F.count(F.lit(1)).alias("n")).collect()}
    files = files.withColumn(
        "state",
        F.when(F.col("state") == "missing", F.lit("missing"))
        .when(F.col("category").isin(list(counts) or [""]), F.lit("written"))
        .otherwise(F.lit("header_only")),
    )
    load.load_runs(spark, files, lines.drop("file_category"), [run_date], store)
    raw = store.read().drop("file_id", "line_no", "shard")
    result = build.build_marts(raw, marts_store, raise_on_failure)
    checks = spark.createDataFrame(result.checks, "model string, column_name string, check string, violations long, passed boolean")
    return run_summary(raw, run_date, checks, result.fact)
