"""Structured Streaming jobs over arriving pages, feeds and raw rows."""

from .current import read_current_listings, stream_current_listings, stream_current_listings_job
from .jobs import (
    first_seen_result,
    stream_first_seen,
    stream_first_seen_job,
    stream_listing_counts,
    stream_listing_counts_job,
    stream_page_extract,
    stream_page_extract_job,
)

__all__ = [
    "read_current_listings",
    "stream_current_listings",
    "stream_current_listings_job",
    "first_seen_result",
    "stream_first_seen",
    "stream_first_seen_job",
    "stream_listing_counts",
    "stream_listing_counts_job",
    "stream_page_extract",
    "stream_page_extract_job",
]
