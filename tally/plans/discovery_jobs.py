"""Keys of the loaded tables and references between them, found in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators.keys import contained_columns, minimal_keys
from tally.plans.table_jobs import catalog, loaded
from tally.session import ensure_checkpoint_dir


def key_discovery_job(spark: SparkSession, data_dir: str, exceptions: float = 0.01) -> DataFrame:
    """(target, key_columns, exceptions): the minimal column sets that identify the rows of each table of the first delivery."""
    ensure_checkpoint_dir(spark)
    tables = catalog(spark, data_dir)
    # One table is read several times, so its parsed rows are kept.
    found = [(name, ",".join(columns), n) for name in tables
             for columns, n in minimal_keys(loaded(spark, data_dir, name, 1, tables=tables).checkpoint(), exceptions)]
    return spark.createDataFrame(found, "target string, key_columns string, exceptions long")


def foreign_key_discovery_job(spark: SparkSession, data_dir: str, dangling: float = 0.05) -> DataFrame:
    """Columns of the first delivery whose values nearly all occur in a declared key, with the values left dangling."""
    tables = catalog(spark, data_dir)
    rows = {name: loaded(spark, data_dir, name, 1, tables=tables) for name in tables}
    return contained_columns(rows, {name: t.key for name, t in tables.items()}, dangling)
