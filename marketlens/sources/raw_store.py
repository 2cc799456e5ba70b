"""The raw store: daily listing snapshots as Parquet, partitioned by
scrape_date, category and crawler shard.

A load replaces whole slices. Non-empty slices are written in one job with
dynamic partition overwrite, which rewrites exactly the partitions present in
the data; a slice whose new content is empty is overwritten separately with
an empty file, because a dynamic overwrite of no rows would leave the old
slice in place.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..concurrency import run_concurrently
from ..schemas import LISTING

PARTITIONS = ("scrape_date", "category", "shard")

# Stored columns; the partition columns come last, as Spark reads them.
STORE_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [f for f in LISTING.fields if f.name not in ("scrape_date", "category")]
    + [T.StructField("loaded_at", T.TimestampType())]
    + [
        T.StructField("scrape_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("shard", T.StringType()),
    ]
)
DATA_COLUMNS = [f.name for f in STORE_SCHEMA.fields if f.name not in PARTITIONS]
NOT_NULL = ("title", "category", "scrape_date", "loaded_at")

_NOT_NULL_MESSAGE = "a row breaks the raw store's not-null rules (title, category, scrape_date)"


def spread_by_slice(rows: DataFrame) -> DataFrame:
    """Cluster rows by slice before a partitioned write, so each slice gets
    few files. The rebalance hint lets adaptive execution split a slice that
    holds a large share of the load over several tasks and merge small ones."""
    return rows.hint("rebalance", *PARTITIONS)


class RawStoreError(RuntimeError):
    """Raised when rows would break the raw store's not-null rules."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


class RawStore:
    """A raw store at a path (local, HDFS or object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def create_if_absent(self) -> None:
        """Create the store folder with its schema when it does not exist."""
        if not self.exists():
            empty = self.spark.createDataFrame([], STORE_SCHEMA)
            empty.write.mode("errorifexists").partitionBy(*PARTITIONS).parquet(self.path)

    def initialize(self, rows: DataFrame) -> None:
        """Create a new store holding `rows` (with their own loaded_at) in one
        plain partitioned write; fails if the store already exists."""
        (
            spread_by_slice(rows.select(*DATA_COLUMNS, *PARTITIONS))
            .write.mode("errorifexists")
            .partitionBy(*PARTITIONS)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def slice_path(self, scrape_date, category: str, shard: str) -> str:
        return f"{self.path}/scrape_date={scrape_date}/category={category}/shard={shard}"

    def may_hold(self, scrape_date, category: str, shard: str) -> bool:
        """Whether a slice may have rows that an empty load must hide."""
        return _exists(self.spark, self.slice_path(scrape_date, category, shard))

    def replace_slices(self, rows: DataFrame, emptied: list[tuple]) -> None:
        """Replace the slices present in `rows` with those rows and empty the
        slices listed in `emptied` as (scrape_date, category, shard).

        Rows are stamped with `loaded_at` unless they carry one already.
        Nothing is written when any row would break a not-null rule.
        """
        self.create_if_absent()
        stamped = rows if "loaded_at" in rows.columns else rows.withColumn("loaded_at", F.current_timestamp())
        # The check rides along with the write: a bad row fails its task, the
        # job aborts and a dynamic overwrite then commits nothing.
        bad = F.greatest(*[F.col(c).isNull() for c in NOT_NULL])
        stamped = stamped.withColumn(
            "title", F.when(bad, F.raise_error(F.lit(_NOT_NULL_MESSAGE))).otherwise(F.col("title"))
        ).select(*DATA_COLUMNS, *PARTITIONS)
        stamped = spread_by_slice(stamped)
        try:
            (
                stamped.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*PARTITIONS)
                .parquet(self.path)
            )
        except Exception as exc:
            if _NOT_NULL_MESSAGE in str(exc):
                raise RawStoreError(_NOT_NULL_MESSAGE + "; nothing was written") from exc
            raise
        data_schema = T.StructType([f for f in STORE_SCHEMA.fields if f.name not in PARTITIONS])
        held = [self.slice_path(*keys) for keys in emptied if self.may_hold(*keys)]
        empty = self.spark.createDataFrame([], data_schema)
        run_concurrently([lambda p=path: empty.write.mode("overwrite").parquet(p) for path in held])


class OverlayStore(RawStore):
    """New slices laid over an older table, which is neither copied nor changed.

    Only slices that are loaded lie under `path`. Reading gives them, emptied
    ones included, in place of the older table's slices of the same keys. `base`
    has the stored columns; its filter on date and category reaches the scan.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame):
        super().__init__(spark, path)
        self.base = base

    def may_hold(self, scrape_date, category: str, shard: str) -> bool:
        return True

    def slices(self) -> list[dict[str, str]]:
        """Keys of the slices loaded so far, from the names of their folders."""
        pattern, fs = _hadoop_path(self.spark, "/".join([self.path, *(f"{key}=*" for key in PARTITIONS)]))
        folders = [status.getPath().toString().split("/")[-len(PARTITIONS):] for status in fs.globStatus(pattern) or ()]
        return [dict(unquote(part).split("=", 1) for part in folder) for folder in folders]

    def read(self) -> DataFrame:
        old = self.base
        for keys in self.slices():
            own = F.lit(True)
            for key, value in keys.items():
                own = own & F.col(key).eqNullSafe(F.lit(value).cast(STORE_SCHEMA[key].dataType))
            old = old.where(~own)
        return old.select(*STORE_SCHEMA.names).unionByName(super().read())
