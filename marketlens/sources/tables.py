"""Reading the stored tables of a data folder with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, read as Parquet with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
