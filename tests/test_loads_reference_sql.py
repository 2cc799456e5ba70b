"""Staging-line typing, rejects and raw-store loads against their reference SQL."""

from __future__ import annotations

import pytest

from marketlens import catalog
from marketlens.operators import loads_reference_sql as ref

from .frames import assert_same_rows, duckdb_frame

EXACT = {
    "type_raw": ref.TYPE_RAW_SQL,
    "load_rejects": ref.LOAD_REJECTS_SQL,
    "read_staging_csv": ref.READ_STAGING_CSV_SQL,
    "daily_load_raw": ref.DAILY_LOAD_RAW_SQL,
    "replace_partition": ref.REPLACE_PARTITION_SQL,
    "replay_staging_loads": ref.REPLAY_STAGING_LOADS_SQL,
    "load_counts": ref.LOAD_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(EXACT))
def test_loads_match_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(catalog, name)(spark, data_dir)
    expected = duckdb_frame(EXACT[name], data_dir)
    assert_same_rows(got, expected)
