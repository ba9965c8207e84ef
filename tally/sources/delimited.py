"""Loading comma-separated export lines into typed tables.

The loading rule, per line of one target table:

1. Remove every CR.  A line left empty is skipped (reason ``blank``).
2. Split at every comma; there is no quoting.  A field count other than the
   table's column count rejects the line (``field_count``).
3. Trim characters up to U+0020 from both ends of each field.
4. An int field must be an optional sign and decimal digits within 32-bit
   range, else the line is rejected (``bad_int``).  A string field keeps its
   first 128 characters; an empty field stays ''.

Each accepted line gives one row; repeated lines and keys stay.  Everything is
a column expression, so a load is a single narrow pass over the lines and a
filter on the target column reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.delimited import MAX_STRING_LENGTH, cut, remove_cr, split_fields, strict_int, trim_low
from tally.sources.catalog import TableDef

REASONS = ("blank", "field_count", "bad_int", "unknown_target")


def _int_fields_bad(fields: Column, table: TableDef) -> Column:
    bad = F.lit(False)
    for i, c in enumerate(table.columns):
        if c.type == "int":
            bad = bad | strict_int(F.get(fields, i)).isNull()
    return bad


def split_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `_fields`, the trimmed fields of every line.

    The one-element explode keeps Spark from repeating the split in every
    expression that uses a field.
    """
    fields = F.transform(split_fields(remove_cr(F.col(line))), trim_low)
    return lines.select("*", F.explode(F.array(fields)).alias("_fields"))


def line_reason(line: Column, fields: Column, table: TableDef) -> Column:
    """Why a line of `table` is not loaded: 'blank', 'field_count', 'bad_int', or NULL."""
    return (F.when(remove_cr(line) == "", F.lit("blank"))
            .when(F.size(fields) != len(table.columns), F.lit("field_count"))
            .when(_int_fields_bad(fields, table), F.lit("bad_int")))


def classify_lines(lines: DataFrame, tables: dict[str, TableDef], target: str = "target",
                   line: str = "line") -> DataFrame:
    """`lines` plus a `reason` column for every target; NULL means accepted."""
    reason = None
    for name, table in tables.items():
        cond = F.col(target) == name
        r = line_reason(F.col(line), F.col("_fields"), table)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    unknown = F.lit("unknown_target")
    reason = unknown if reason is None else reason.otherwise(unknown)
    return split_lines(lines, line).withColumn("reason", reason).drop("_fields")


def typed_fields(fields: Column, table: TableDef, max_len: int = MAX_STRING_LENGTH) -> list[Column]:
    """The typed columns of an accepted line, in catalog order."""
    out = []
    for i, c in enumerate(table.columns):
        value = F.get(fields, i)
        value = strict_int(value) if c.type == "int" else cut(value, max_len)
        out.append(value.alias(c.name))
    return out


def load_table(lines: DataFrame, table: TableDef, target: str | None = "target", line: str = "line",
               keep: tuple[str, ...] = (), max_len: int = MAX_STRING_LENGTH,
               on_error: str = "reject") -> DataFrame:
    """Accepted rows of `table` from raw export lines.

    When `target` names a column, only lines whose target is this table are
    used.  `keep` columns (for example the batch or line number) are carried
    in front of the typed columns.  Malformed lines are left out
    (``on_error="reject"``; `classify_lines` lists them) or fail the job
    (``on_error="raise"``).  Blank lines are always skipped.
    """
    if on_error not in ("reject", "raise"):
        raise ValueError("on_error must be 'reject' or 'raise'")
    if target is not None:
        lines = lines.where(F.col(target) == table.name)
    lines = split_lines(lines, line)
    reason = line_reason(F.col(line), F.col("_fields"), table)
    if on_error == "raise":
        bad = reason.isNotNull() & (reason != "blank")
        lines = lines.where(F.when(bad, F.raise_error(F.concat(F.lit("malformed line: "), F.col(line))))
                            .otherwise(F.lit(True)))
    accepted = lines.where(reason.isNull())
    return accepted.select(*keep, *typed_fields(F.col("_fields"), table, max_len))


def read_delimited_files(spark: SparkSession, path: str, table: TableDef,
                         max_len: int = MAX_STRING_LENGTH) -> tuple[DataFrame, DataFrame]:
    """Load comma-separated text files (a file, folder or glob) into `table`'s rows.

    Files are split at LF only, so a CR before it is removed by the rule like
    any other CR.  Returns (accepted rows, set-aside lines with file and
    reason); blank lines appear in neither.
    """
    lines = spark.read.option("lineSep", "\n").text(path) \
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    lines = split_lines(lines)
    reason = line_reason(F.col("line"), F.col("_fields"), table)
    accepted = lines.where(reason.isNull()).select(*typed_fields(F.col("_fields"), table, max_len))
    rejected = lines.select("file", "line", reason.alias("reason")) \
        .where(F.col("reason").isNotNull() & (F.col("reason") != "blank"))
    return accepted, rejected
