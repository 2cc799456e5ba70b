"""Loading staging files into the raw store.

`load_runs` applies the staging files of a set of run dates in one Spark job:
per (run_date, category, shard) the highest attempt decides the slice (a
replay falls back to the highest attempt whose file exists). Different runs replace disjoint slices, so a batch of runs
gives the same store as loading them one after the other, and re-running a
batch after a stop rewrites the same slices with the same rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rules import CATEGORIES
from ..operators import loads
from ..sources.raw_store import RawStore, _hadoop_path
from ..concurrency import run_concurrently


def _dates(values) -> list[datetime.date]:
    return sorted({v for v in values})


def load_runs(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    run_dates,
    store: RawStore,
    rejects_path: str | None = None,
    latest_only: bool = False,
) -> None:
    """Replace the slices of the given runs in the store and quarantine the
    refused lines of their chosen files. A slice without any accepted line
    becomes empty. For `latest_only` see `loads.slice_plan`."""
    day_files = files.where(F.col("run_date").isin([F.lit(d).cast("date") for d in run_dates]))
    plan = loads.slice_plan(day_files, latest_only)
    rows = loads.accepted_rows(plan, lines)
    # Dynamic overwrite leaves a slice without rows as it was, so these are emptied.
    without_rows = plan.join(rows.select("file_id").distinct(), "file_id", "left_anti")
    emptied = [(r["run_date"], r["category"], r["shard"]) for r in without_rows.collect()]
    actions = [lambda: store.replace_slices(rows, emptied)]
    if rejects_path is not None:
        chosen = plan.where(F.col("state") == "written").select("file_id")
        rejects = loads.load_rejects(day_files.join(chosen, "file_id", "left_semi"), lines)
        actions.append(
            lambda: rejects.hint("rebalance", "run_date").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_date")
            .parquet(rejects_path)
        )
    # The store and the quarantine are independent outputs: write both at once.
    run_concurrently(actions)


def rows_loaded(spark: SparkSession, files: DataFrame, store: RawStore, run_date) -> DataFrame:
    """Per category: rows now stored in the run's slices that the run wrote;
    0 when the latest file of each of its shards was missing."""
    day = F.lit(run_date).cast("date")
    plan = loads.slice_plan(files.where(F.col("run_date") == day), latest_only=True).select(
        F.col("category").alias("p_category"), F.col("shard").alias("p_shard")
    )
    stored = store.read().where(F.col("scrape_date") == day)
    counts = (
        stored.join(plan, (stored["category"] == plan["p_category"]) & (stored["shard"] == plan["p_shard"]), "left_semi")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    known = spark.createDataFrame([(c,) for c in CATEGORIES], "category string")
    return known.join(counts, "category", "left").select(
        "category", F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded")
    )


def daily_load_raw(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    run_date,
    store: RawStore,
    rejects_path: str | None = None,
) -> DataFrame:
    """Load one run's staging files and count the rows stored per category."""
    load_runs(spark, files, lines, [run_date], store, rejects_path, latest_only=True)
    return rows_loaded(spark, files, store, run_date)


class RunLog:
    """Completed run dates, appended after each batch of runs is stored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def completed(self) -> set:
        path, fs = _hadoop_path(self.spark, self.path)
        if not fs.exists(path):
            return set()
        return {r["run_date"] for r in self.spark.read.schema("run_date date").parquet(self.path).collect()}

    def record(self, run_dates) -> None:
        rows = [(d,) for d in run_dates]
        self.spark.createDataFrame(rows, "run_date date").coalesce(1).write.mode("append").parquet(self.path)


def lines_by_run(spark: SparkSession, files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Staging lines tagged with their file's run date, written once to
    `folder` partitioned by run_date so each later batch reads only its own
    days. A completed copy from an earlier, stopped attempt is reused."""
    marker, fs = _hadoop_path(spark, f"{folder}/_SUCCESS")
    if not fs.exists(marker):
        tagged = lines.join(files.select("file_id", "run_date"), "file_id")
        # Cluster by day for few files per day; adaptive execution splits a
        # day that holds a large share of the lines over several tasks.
        (
            tagged.hint("rebalance", "run_date")
            .write.mode("overwrite")
            .partitionBy("run_date")
            .parquet(folder)
        )
    schema = T.StructType(list(lines.schema.fields) + [T.StructField("run_date", T.DateType())])
    return spark.read.schema(schema).parquet(folder)


def replay_staging_loads(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    store: RawStore,
    run_log: RunLog,
    rejects_path: str | None = None,
    batch_days: int = 31,
    lines_folder: str | None = None,
) -> DataFrame:
    """Rebuild the store by loading every run in run-date order, in batches;
    a restart skips the runs the log records as completed. With
    `lines_folder`, the lines are first laid out by run date there, so each
    batch scans only its own days instead of every line."""
    all_runs = _dates(r["run_date"] for r in files.select("run_date").distinct().collect())
    done = run_log.completed()
    pending = [d for d in all_runs if d not in done]
    store.create_if_absent()
    by_run = lines_by_run(spark, files, lines, lines_folder) if lines_folder and pending else None
    for start in range(0, len(pending), batch_days):
        batch = pending[start:start + batch_days]
        batch_lines = lines
        if by_run is not None:
            days = [F.lit(d).cast("date") for d in batch]
            batch_lines = by_run.where(F.col("run_date").isin(days)).drop("run_date")
        load_runs(spark, files, batch_lines, batch, store, rejects_path)
        run_log.record(batch)
    return store.read()
