"""Reading the input tables and bounded side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` stored under `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a stored Parquet table plus `file` and `row_index` (0-based within the file).

    Positions come from the Parquet reader's file metadata, so they hold for
    the files as they are now; rewriting the table changes them.
    """
    stored = spark.read.parquet(path)
    return stored.select(*stored.columns, F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("row_index"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A Parquet file written as one row group is read by a single task, so
    every narrow step after the scan (tokenizing, parsing, the map side of
    aggregations) would run on one core.  Such inputs are re-dealt round
    robin; inputs that already have enough partitions (any large table) are
    returned unchanged, so no extra shuffle is added at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
