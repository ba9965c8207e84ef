"""Spark session defaults and the shared folders jobs write to.

Every job in this package is a plain function from DataFrames to DataFrames, so
any session works.  `build_session` only bundles the settings the jobs are tuned
for: adaptive execution (coalescing and skew splitting of shuffles), ANSI
semantics, UTC session time and no web UI.

Jobs that must cut lineage or keep intermediate state (checkpoints, streaming
progress, stored tables written without an explicit path) use the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on storage all
executors share; this module never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: a job that needs scratch space on a
    cluster must be told where the shared storage is.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all "
        "executors before running jobs that write intermediate tables")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable; returns the shared folder."""
    base = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{base}/rdd")
    return base


def new_job_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, never reused folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tally-jobs/{job_name}-{uuid.uuid4().hex}"
