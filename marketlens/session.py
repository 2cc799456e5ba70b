"""Session settings and the shared folder that written tables live under."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per listing id for first sightings) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "marketlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in `spark.checkpoint.dir`, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `checkpoint()` usable: keep the session's folder, or, when none is
    set, use one under the session's warehouse folder."""
    root = checkpoint_root(spark)
    if root is None:
        root = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write: the checkpoint folder when set,
    else the session's warehouse folder."""
    root = checkpoint_root(spark)
    if root is None:
        root = _strip_scheme(spark.conf.get("spark.sql.warehouse.dir"))
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so a run never touches files that
    an earlier run wrote."""
    return os.path.join(work_root(spark), "marketlens", job, uuid.uuid4().hex)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def materialize(df):
    """Write `df` to the checkpoint folder and return a DataFrame reading it,
    so several consumers share one computation and a lost executor does not
    replay the lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
