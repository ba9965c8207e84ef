"""Jobs over stored tables that are looked up by their catalog name.

The exports are loaded once into Parquet tables; later queries read those
tables instead of parsing the export text again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.table_jobs import catalog, export_lines
from tally.session import new_job_dir
from tally.sources.catalog import TableDef, lookup_table, plain_table, register_tables
from tally.sources.delimited import classify_lines, load_table
from tally.sources.sinks import run_writes


def store_tables(spark: SparkSession, data_dir: str, out: str, names: Iterable[str] | None = None,
                 batch: int = 1) -> dict[str, TableDef]:
    """Load one delivery into ``out/<name>`` for each of `names` (default: every catalog table) and bind the names."""
    tables = catalog(spark, data_dir)
    chosen = list(tables if names is None else names)
    lines = export_lines(spark, data_dir, batch)
    run_writes([lambda n=n: load_table(lines, tables[n]).write.mode("errorifexists").parquet(f"{out}/{n}") for n in chosen])
    stored = {n: spark.read.schema(tables[n].schema).parquet(f"{out}/{n}") for n in chosen}
    register_tables(spark, stored, tables)
    return tables


def stored_table_scan_twice(spark: SparkSession, data_dir: str, name: str = "loans", out_dir: str | None = None) -> DataFrame:
    """(pass, columns of the table): every row of a stored table, from two scans by name.

    Shows that a stored table can be read again and gives the same rows.
    """
    tables = store_tables(spark, data_dir, out_dir or new_job_dir(spark, "table_scan"), [name])
    first, second = (lookup_table(spark, tables, name).select(F.lit(k).alias("pass"), "*") for k in (1, 2))
    return first.unionAll(second)


def stored_table_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(city, loans, total_days): loans of the members of each city, from the stored tables.

    A loan counts once in every city that its member is listed with.  Loans are
    summed per member before the join, so a member with very many loans is one row.
    """
    tables = store_tables(spark, data_dir, out_dir or new_job_dir(spark, "table_join"))
    per_member = lookup_table(spark, tables, "loans").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("days").alias("total_days"))
    cities = lookup_table(spark, tables, "members").select("member_id", "city").distinct()
    return per_member.join(cities, "member_id").groupBy("city").agg(
        F.sum("loans").alias("loans"), F.sum("total_days").alias("total_days"))


def type_list_load_job(spark: SparkSession, data_dir: str, target: str = "visits", batch: int = 1, fields: int = 2,
                       types: str | None = None, out_dir: str | None = None) -> DataFrame:
    """(c0, c1, ...): an export loaded without a catalog, from a field count and a list of types.

    Without `types` every field is an int.  Writes the accepted rows to
    ``table`` and the rejected lines, with their reasons, to ``rejects``.
    """
    out, table = out_dir or new_job_dir(spark, "type_list_load"), plain_table(target, fields, types)
    lines = export_lines(spark, data_dir, batch).where(F.col("target") == target)
    rejected = classify_lines(lines, {target: table}).where("reason <> 'blank'").select("file_name", "line_no", "line", "reason")
    run_writes([lambda: load_table(lines, table).write.mode("errorifexists").parquet(f"{out}/table"),
                lambda: rejected.write.mode("errorifexists").parquet(f"{out}/rejects")])
    return spark.read.schema(table.schema).parquet(f"{out}/table")
