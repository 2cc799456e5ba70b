"""Capture reading, coverage, capture choice and payload location against
their reference SQL."""

from __future__ import annotations

import pytest

from marketlens import catalog
from marketlens.operators import pages_reference_sql as ref

from .frames import assert_same_rows, duckdb_frame

EXACT = {
    "read_pages": ref.READ_PAGES_SQL,
    "pick_capture": ref.PICK_CAPTURE_SQL,
    "page_coverage": ref.PAGE_COVERAGE_SQL,
    "extract_state": ref.EXTRACT_STATE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_pages_match_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(catalog, name)(spark, data_dir)
    expected = duckdb_frame(EXACT[name], data_dir)
    assert_same_rows(got, expected)
