"""What the loaded tables held at which time, and how their rows changed between deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.asof import latest_before
from tally.operators.edits import match_edits
from tally.operators.history import value_periods
from tally.plans.table_jobs import catalog, export_lines, loaded
from tally.session import new_job_dir
from tally.sources.delimited import load_table
from tally.sources.tables import read_table


def removals_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """(removal_id, target, key_value, line_id, arrived_at, line): the newest line of its key that each removal request could see."""
    removals, lines = read_table(spark, data_dir, "removals"), export_lines(spark, data_dir)
    versions = [load_table(lines, t, keep=("target", "line_id", "arrived_at", "line"))
                .select("target", F.col(t.key[0]).cast("string").alias("key"), "line_id", "arrived_at", "line", F.col("arrived_at").alias("at"))
                for t in catalog(spark, data_dir).values() if len(t.key) == 1]
    requests = removals.select("removal_id", "target", "key_value", F.col("key_value").cast("string").alias("key"), F.col("requested_at").alias("at"))
    if not versions:
        versions = [lines.limit(0).select("target", F.lit("").alias("key"), "line_id", "arrived_at", "line", F.col("arrived_at").alias("at"))]
    known = reduce(DataFrame.union, versions)
    return latest_before(requests, known, ["target", "key"], "at", "line_id", ["line_id", "arrived_at", "line"]).drop("key", "at")


def loan_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(loan_id, member_id, copy_id, days, valid_from, valid_to): store which values every loan had from when to when."""
    path = f"{out_dir or new_job_dir(spark, 'loan_history')}/history"
    lines = loaded(spark, data_dir, "loans", None, keep=("line_id", "arrived_at")).withColumnRenamed("arrived_at", "at")
    removals = read_table(spark, data_dir, "removals").where("target = 'loans'") \
        .select(F.col("key_value").alias("loan_id"), F.col("requested_at").alias("at"))
    value_periods(lines, removals, "loan_id", "at", "line_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delivery_edit_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan columns, changed, new_value): loans missing from the second delivery, each with the unexpected loan that is an edit of it."""
    return match_edits(loaded(spark, data_dir, "loans", 1), loaded(spark, data_dir, "loans", 2), "loan_id")
