"""Reading captured listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import local_date
from ..schemas import AD_PAGES

# The crawler host's local time zone, as a fixed offset from UTC in hours.
CRAWLER_UTC_OFFSET = 3


def with_run_date(captures: DataFrame, offset_hours: int = CRAWLER_UTC_OFFSET) -> DataFrame:
    """Add run_date: the calendar date of captured_at at the crawler's offset."""
    return captures.withColumn("run_date", local_date("captured_at", offset_hours))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Every capture attempt, failed ones included, with its run date."""
    return with_run_date(spark.read.schema(AD_PAGES).parquet(path))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Usable captures (html not NULL, possibly empty), with run date and
    capture time; categories are not filtered."""
    return read_captures(spark, path).where(F.col("html").isNotNull())
