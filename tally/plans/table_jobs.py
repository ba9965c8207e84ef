"""Typed-table jobs: loading the comma-separated exports, filtering, exporting,
reconciling deliveries and applying removal requests.

Tables are declared by the `catalog_lines` table and loaded from `load_lines`
by the rule in `tally.sources.delimited`.  Each public function takes the
session and the folder holding the input tables and returns a DataFrame;
functions that store tables or text write under `out_dir` (a fresh folder
under the session's shared ``spark.checkpoint.dir`` when omitted).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.predicates import filter_contains, filter_rows
from tally.operators import tables as TB
from tally.session import new_job_dir
from tally.sources.catalog import TableDef, catalog_tables, parse_catalog, register_tables
from tally.sources.delimited import classify_lines, load_table
from tally.sources.sinks import export_rows, read_lines, run_writes, write_report
from tally.sources.tables import read_table, scan_with_position

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_job_dir(spark, name)


def catalog(spark: SparkSession, data_dir: str) -> dict[str, TableDef]:
    """Tables declared by the `catalog_lines` table."""
    return catalog_tables(read_table(spark, data_dir, "catalog_lines"))


def export_lines(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """The `load_lines` rows of one delivery (all deliveries if `batch` is None)."""
    lines = read_table(spark, data_dir, "load_lines")
    return lines if batch is None else lines.where(F.col("batch") == batch)


def loaded(spark: SparkSession, data_dir: str, target: str, batch: int | None = 1,
           keep: tuple[str, ...] = (), tables: dict[str, TableDef] | None = None) -> DataFrame:
    """Accepted rows of `target` from the export lines of `batch` (all batches if None).

    Pass `tables` when the catalog is already parsed, to skip parsing it again.
    """
    tables = tables or catalog(spark, data_dir)
    if target not in tables:
        raise KeyError(f"no table named {target!r} in the catalog")
    return load_table(export_lines(spark, data_dir, batch), tables[target], keep=keep)


# ---------------------------------------------------------------- catalog and loading

def catalog_register_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """(table_name, position, column_name, col_type, primary_key) for every declared column.

    Also makes every declared table queryable by name: the one that a load
    stored under `stored`, or an empty table of the declared schema.
    """
    tables = catalog(spark, data_dir)
    register_tables(spark, {
        name: spark.createDataFrame([], t.schema) if stored is None else spark.read.schema(t.schema).parquet(f"{stored}/{name}")
        for name, t in tables.items()})
    return parse_catalog(read_table(spark, data_dir, "catalog_lines"))


def delimited_bulk_load_job(spark: SparkSession, data_dir: str, batch: int = 1,
                            out_dir: str | None = None, returned: str = "loans") -> DataFrame:
    """Load one delivery into a stored table per catalog target; return the `returned` table.

    Writes ``tables/<name>`` (Parquet, declared schema), ``rejects`` (file,
    line number, line and reason of every set-aside line) and a ``report``
    of loaded, skipped and rejected line counts per export file.
    """
    out = _out(spark, out_dir, "bulk_load")
    tables = catalog(spark, data_dir)
    # Every output scans the lines itself: a table's scan then reads only the lines of its target.
    lines = export_lines(spark, data_dir, batch)
    classified = classify_lines(lines, tables)
    rejected = classified.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")) \
        .select("file_name", "line_no", "line", "reason")
    summary = classified.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason") == "blank").alias("skipped"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "blank")).alias("rejected"))
    writes = [lambda t=table: load_table(lines, t).write.mode("errorifexists").parquet(f"{out}/tables/{t.name}")
              for table in tables.values()]
    writes.append(lambda: rejected.write.mode("errorifexists").parquet(f"{out}/rejects"))
    writes.append(lambda: summary.write.mode("errorifexists").json(f"{out}/report"))
    run_writes(writes)
    return spark.read.schema(tables[returned].schema).parquet(f"{out}/tables/{returned}")


def load_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, reason, lines) for lines the bulk load skips or rejects."""
    classified = classify_lines(export_lines(spark, data_dir), catalog(spark, data_dir))
    return classified.where(F.col("reason").isNotNull()) \
        .groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def rows_with_storage_position(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the copies table, then read it back tagged with file and row_index."""
    out = _out(spark, out_dir, "stored_copies")
    copies = loaded(spark, data_dir, "copies", 1)
    copies.write.mode("errorifexists").parquet(f"{out}/copies")
    return scan_with_position(spark, f"{out}/copies").select(*copies.columns, "file", "row_index")


# ---------------------------------------------------------------- predicates and exports

def int_predicate_filter(spark: SparkSession, data_dir: str, field: str = "days", op: str = ">=",
                         value: int = 60) -> DataFrame:
    """Batch-1 loans whose integer `field` compares true against `value`."""
    return filter_rows(loaded(spark, data_dir, "loans", 1), field, op, value)


def string_predicate_filter(spark: SparkSession, data_dir: str, field: str = "city", op: str = "<",
                            value: str = "M") -> DataFrame:
    """Batch-1 members whose string `field` compares true against `value` (byte order)."""
    return filter_rows(loaded(spark, data_dir, "members", 1), field, op, value)


def substring_filter(spark: SparkSession, data_dir: str, field: str = "name", needle: str = "ai") -> DataFrame:
    """Batch-1 members whose `field` contains `needle` literally."""
    return filter_contains(loaded(spark, data_dir, "members", 1), field, needle)


def table_export_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Print batch-1 members as pipe-separated text lines; return the lines written."""
    out = _out(spark, out_dir, "members_export")
    members = loaded(spark, data_dir, "members", 1)
    export_rows(members, f"{out}/output")
    return read_lines(spark, f"{out}/output").select(F.col("value").alias("line"))


def filtered_export(spark: SparkSession, data_dir: str, min_days: int = 60,
                    out_dir: str | None = None) -> DataFrame:
    """Print batch-1 loans longer than `min_days` days as pipe-separated lines."""
    out = _out(spark, out_dir, "loans_export")
    loans = filter_rows(loaded(spark, data_dir, "loans", 1), "days", ">", min_days)
    export_rows(loans, f"{out}/output")
    return read_lines(spark, f"{out}/output").select(F.col("value").alias("line"))


# ---------------------------------------------------------------- keys and reconciliation

def key_violations(spark: SparkSession, data_dir: str, target: str = "loans") -> DataFrame:
    """(key, n) for declared-key values held by two or more batch-1 rows, or NULL."""
    tables = catalog(spark, data_dir)
    return TB.key_violations(load_table(export_lines(spark, data_dir, 1), tables[target]), tables[target].key)


def loan_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, rows, variants): batch-1 loan ids whose accepted rows disagree.

    Separates real conflicts (one key, other values) from repeated lines,
    which `key_violations` reports together.
    """
    tables = catalog(spark, data_dir)
    loans = tables["loans"]
    return TB.key_conflicts(load_table(export_lines(spark, data_dir, 1), loans), loans.key)


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """(side, loan columns): batch-1 loans against batch-2 loans, repeats counted."""
    tables = catalog(spark, data_dir)
    return TB.table_diff(loaded(spark, data_dir, "loans", 1, tables=tables),
                         loaded(spark, data_dir, "loans", 2, tables=tables))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batch-1 loans with no equal batch-2 row."""
    tables = catalog(spark, data_dir)
    return TB.missing_rows(loaded(spark, data_dir, "loans", 1, tables=tables),
                           loaded(spark, data_dir, "loans", 2, tables=tables))


def unmatched_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(removal_id, target, key_value) for requests naming no row of their batch-1 table."""
    tables = catalog(spark, data_dir)
    lines = export_lines(spark, data_dir, 1)
    keys = None
    for target in ("loans", "members"):
        key = tables[target].key
        if len(key) != 1:
            raise ValueError(f"table {target!r} needs a single-column key")
        k = load_table(lines, tables[target]).select(F.lit(target).alias("_target"), F.col(key[0]).alias("_key"))
        keys = k if keys is None else keys.unionByName(k)
    requests = read_table(spark, data_dir, "removals").select("removal_id", "target", "key_value")
    cond = (F.col("target") == F.col("_target")) & (F.col("key_value") == F.col("_key"))
    # Requests are few: of all keys, only those that a request names go on to the second join.
    named = keys.join(requests.select("target", "key_value"), cond, "left_semi").distinct()
    return requests.join(named, cond, "left_anti")


def dangling_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """(loan_id, member_id, copy_id, no_member, no_copy): batch-1 loans naming a member or copy that was not loaded.

    The missing ids are found first, from distinct ids, so a member with very
    many loans does not crowd a task.
    """
    tables = catalog(spark, data_dir)
    loans, members, copies = (loaded(spark, data_dir, t, 1, tables=tables) for t in ("loans", "members", "copies"))
    no_member = loans.select("member_id").distinct().join(members, "member_id", "left_anti").withColumn("no_member", F.lit(True))
    no_copy = loans.select("copy_id").distinct().join(copies, "copy_id", "left_anti").withColumn("no_copy", F.lit(True))
    marked = loans.join(no_member, "member_id", "left").join(no_copy, "copy_id", "left").where("no_member or no_copy")
    return marked.select("loan_id", "member_id", "copy_id", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("no_member", "no_copy")])


# ---------------------------------------------------------------- stored-table changes

def append_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store batch-1 loans, append the accepted batch-2 rows, return the stored table."""
    out = _out(spark, out_dir, "loans_append")
    path = f"{out}/loans"
    tables = catalog(spark, data_dir)
    loaded(spark, data_dir, "loans", 1, tables=tables).write.mode("errorifexists").parquet(path)
    TB.append_rows(spark, path, loaded(spark, data_dir, "loans", 2, tables=tables))
    return spark.read.parquet(path)


def delete_listed_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store batch-1 loans, remove every row a 'loans' removal names into a new table."""
    out = _out(spark, out_dir, "loans_delete")
    loaded(spark, data_dir, "loans", 1).write.mode("errorifexists").parquet(f"{out}/loans_v1")
    stored = spark.read.parquet(f"{out}/loans_v1")
    doomed = TB.keys_to_remove(read_table(spark, data_dir, "removals"), "loans")
    TB.delete_rows(stored, doomed, "loan_id").write.mode("errorifexists").parquet(f"{out}/loans_v2")
    return spark.read.parquet(f"{out}/loans_v2")


def refresh_table_from_delivery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest batch-1 loans per key, minus removals, upserted with latest batch-2 rows.

    Writes the refreshed table as a new version and a report of inserted,
    updated and deleted key counts.
    """
    out = _out(spark, out_dir, "loans_refresh")
    tables = catalog(spark, data_dir)
    loans = tables["loans"]
    lines = read_table(spark, data_dir, "load_lines")
    both = load_table(lines.where(F.col("batch").isin(1, 2)), loans, keep=("batch", "line_no"))
    doomed = TB.keys_to_remove(read_table(spark, data_dir, "removals"), "loans")
    counts = Observation("refresh")
    refreshed = TB.refresh(both, F.col("batch") == 2, doomed, loans.key[0], "line_no", loans.column_names, counts)
    refreshed.write.mode("errorifexists").parquet(f"{out}/loans")
    report = {k: int(v) for k, v in counts.get.items()}
    write_report(spark, f"{out}/report", report)
    log.info("loans refresh: %s", report)
    return spark.read.parquet(f"{out}/loans")
