"""The current market as a stream: one up-to-date row per listing.

Each micro-batch adds a small table with the newest row of every listing it
holds. Every so often a batch also merges all tables so far into a full one.
Readers combine the latest full table with the batches after it. Merging does
not depend on order or repeats, so late rows, and batches written twice after a
restart, do no harm, and no finished table is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import price_tier
from ..operators.staging import clean_rows, survivor_order
from ..schemas import RAW_LISTINGS
from ..session import new_run_folder
from ..sources.raw_store import _hadoop_path
from .jobs import FILES_PER_TRIGGER, _run, _stream, _table_stream_source

MERGE_EVERY = 50
COLUMNS = ("listing_url", "first_seen", "scrape_date", "listing_id", "title", "price_kes", "location", "category", "condition",
           "description_snippet", "scraped_at", "price_category")


def newest_rows(rows: DataFrame) -> DataFrame:
    """Each listing's row of its latest day, with the earliest first_seen of all."""
    listing = Window.partitionBy("listing_url")
    return (
        rows.withColumn("first_seen", F.min("first_seen").over(listing))
        .withColumn("place", F.row_number().over(listing.orderBy(F.desc("scrape_date"), *survivor_order())))
        .where("place = 1").select(*COLUMNS))


def _finished(spark: SparkSession, sink: str) -> list[str]:
    """Names of the complete tables under `sink`: kind, batch number and a unique part."""
    folder, fs = _hadoop_path(spark, sink)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if fs.exists(_hadoop_path(spark, f"{sink}/{n}/_SUCCESS")[0]))


def read_current_listings(spark: SparkSession, sink: str) -> DataFrame:
    """The current rows; can be read while the stream runs."""
    names = [n.split("-", 2) for n in _finished(spark, sink)]
    full = max((n for n in names if n[0] == "full"), default=None)
    used = [n for n in names if n[0] == "batch" and (full is None or n[1] > full[1])] + ([full] if full else [])
    if not used:
        raise FileNotFoundError(f"no current listings under {sink}")
    return newest_rows(spark.read.parquet(*[f"{sink}/{'-'.join(n)}" for n in used]))


def stream_current_listings(
    spark: SparkSession, source: str, sink: str, checkpoint: str, base_path: str | None = None,
    files_per_trigger: int = FILES_PER_TRIGGER, merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Brings the current rows under `sink` up to date with new raw rows.

    A late row never replaces one of a later day but can move first_seen back.
    Listings that are no longer seen stay, with their last day."""

    def write_batch(batch: DataFrame, number: int) -> None:
        name = f"{number:012d}-{uuid.uuid4().hex}"
        rows = clean_rows(batch).withColumns({"price_category": price_tier("price_kes", "category"), "first_seen": F.col("scrape_date")})
        newest_rows(rows).write.parquet(f"{sink}/batch-{name}")
        if (number + 1) % merge_every == 0:
            read_current_listings(spark, sink).write.parquet(f"{sink}/full-{name}")

    _run(_stream(spark, RAW_LISTINGS, source, base_path, files_per_trigger).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_current_listings(spark, sink)


def stream_current_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_current_listings")
    source, base = _table_stream_source(data_dir, "raw_listings")
    return stream_current_listings(spark, source, f"{run}/sink", f"{run}/checkpoint", base)
