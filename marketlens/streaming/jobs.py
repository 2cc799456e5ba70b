"""Structured Streaming jobs over arriving raw rows, captured pages and feed
adverts.

Each job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and writes to a Parquet sink, so a restart
resumes where it stopped without losing or double-counting input. Jobs run
with `availableNow`: they process everything present, then stop; run on a
schedule or with a processing-time trigger they keep up with new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clean_category
from ..operators import feed, pages
from ..schemas import AD_PAGES, ADVERT_FEED, RAW_LISTINGS
from ..session import new_run_folder
from ..sources.tables import table_path

# Files read per micro-batch: bounded so one batch never swallows a whole
# backlog, large enough that many small arriving files are read together.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, schema, path: str, base_path: str | None, files_per_trigger: int) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_listing_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    base_path: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Running count of raw rows per (cleaned category, scrape_date), late
    rows included: there is no watermark, so no row is dropped for lateness.
    The state is one counter per (category, day), small whatever the input."""
    rows = _stream(spark, RAW_LISTINGS, source, base_path, files_per_trigger)
    counts = rows.groupBy(clean_category("category").alias("category"), "scrape_date").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole (small) result; replaying a batch
        # after a failure rewrites the same rows.
        batch.write.mode("overwrite").parquet(sink)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(sink)


def stream_page_extract(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    base_path: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Decode captures into (capture_id, slot, advert) rows as they arrive.
    The file sink's commit log makes each capture's rows land exactly once."""
    captures = _stream(spark, AD_PAGES, source, base_path, files_per_trigger)
    adverts = pages.explode_adverts(captures.where(F.col("html").isNotNull()))
    query = (
        adverts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(sink)


def stream_first_seen(
    spark: SparkSession, source: str, sink: str, checkpoint: str,
    base_path: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """First sighting of each (category, listing id) over the whole feed.

    The state keeps the earliest (fetched_at, page_num, slot, advert_row_id)
    per key across restarts. Each micro-batch appends the keys it improved,
    tagged with its batch id; the final answer is the earliest entry per key.
    """
    adverts = _stream(spark, ADVERT_FEED, source, base_path, files_per_trigger)
    rows = feed.feed_listing_rows(adverts).where(F.col("has_key"))
    firsts = rows.groupBy("category", "listing_id").agg(
        F.min(F.struct("fetched_at", "page_num", "slot", "advert_row_id")).alias("first")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch overwrites only itself.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return first_seen_result(spark.read.parquet(sink))


def first_seen_result(updates: DataFrame) -> DataFrame:
    best = updates.groupBy("category", "listing_id").agg(F.min("first").alias("first"))
    return best.select(
        "category", "listing_id",
        F.col("first.advert_row_id").alias("advert_row_id"),
        F.col("first.fetched_at").alias("first_seen_at"),
    )


# ---------------------------------------------------------------- jobs over a data folder

def _table_stream_source(data_dir: str, name: str) -> tuple[str, str]:
    # A one-file table is streamed through a glob on its name, with the
    # folder as base path; a folder of files works the same way.
    return table_path(data_dir, name) + "*", data_dir


def stream_listing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_listing_counts")
    source, base = _table_stream_source(data_dir, "raw_listings")
    return stream_listing_counts(spark, source, f"{run}/sink", f"{run}/checkpoint", base)


def stream_page_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_page_extract")
    source, base = _table_stream_source(data_dir, "ad_pages")
    return stream_page_extract(spark, source, f"{run}/sink", f"{run}/checkpoint", base)


def stream_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "stream_first_seen")
    source, base = _table_stream_source(data_dir, "advert_feed")
    return stream_first_seen(spark, source, f"{run}/sink", f"{run}/checkpoint", base)


__all__ = [
    "first_seen_result",
    "stream_first_seen",
    "stream_first_seen_job",
    "stream_listing_counts",
    "stream_listing_counts_job",
    "stream_page_extract",
    "stream_page_extract_job",
]
