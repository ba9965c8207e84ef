"""Access-log operators: parsing, de-duplication, routing and per-key counts.

Two kinds of repeats exist in a shipped log.  A re-shipped row repeats a whole
row, line id included; it is the same log entry and must count once.  A
retried request repeats a line's text under a new line id; it is a separate
entry.  Entry counts therefore count distinct line ids per group.  Spark plans
a single distinct count as two aggregations: first on (group, line_id), which
removes re-shipped copies map-side, then on the group, where a hot group (one
address can hold a tenth of the log) is again pre-aggregated per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.logs import (address, address_prefix, field, ip_bucket, line_problem, month_bucket,
                                  month_text, strip_trailing_cr)


def with_line_text(log: DataFrame, line: str = "line") -> DataFrame:
    """Replace `line` by its text with one trailing CR removed."""
    return log.withColumn(line, strip_trailing_cr(F.col(line)))


def distinct_lines(log: DataFrame, line: str = "line", distinct: bool = True) -> DataFrame:
    """Each distinct non-empty line text once (column `line`), compared exactly.

    With ``distinct=False`` every non-empty line is kept, repeats included.
    """
    text = strip_trailing_cr(F.col(line))
    lines = log.select(text.alias("line")).where(F.col("line") != "")
    return lines.distinct() if distinct else lines


def parse_lines(log: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """`keep`, line, ip, ts_text, user_name, ip_prefix, month for each row.

    Fields are the pieces between \\x04 separators, untrimmed; ts_text and
    user_name are NULL when absent and later fields are ignored.
    """
    text = strip_trailing_cr(F.col(line))
    parsed = log.select(*keep, text.alias("line"))
    ip = address(F.col("line"))
    ts = field(F.col("line"), 2)
    return parsed.select(
        *keep, "line",
        ip.alias("ip"),
        ts.alias("ts_text"),
        field(F.col("line"), 3).alias("user_name"),
        address_prefix(ip).alias("ip_prefix"),
        month_text(ts).alias("month"),
    )


def with_ip_bucket(lines: DataFrame, line: str = "line", out: str = "bucket") -> DataFrame:
    """`lines` plus the address-range bucket of each line (column `out`)."""
    return lines.withColumn(out, ip_bucket(address_prefix(address(F.col(line)))))


def with_month_bucket(lines: DataFrame, line: str = "line", out: str = "bucket",
                      on_error: str = "other") -> DataFrame:
    """`lines` plus the written-month bucket of each line (column `out`)."""
    return lines.withColumn(out, month_bucket(field(F.col(line), 2), on_error=on_error))


def has_short_month(line) -> F.Column:
    """True when the line has no field 2 or one under seven characters."""
    ts = field(line, 2)
    return ts.isNull() | (F.length(ts) < 7)


def entries_per(log: DataFrame, keys: dict[str, F.Column], line_id: str = "line_id",
                out: str = "lines") -> DataFrame:
    """Number of distinct line ids per group of derived `keys` (name -> expression)."""
    keyed = log.select(*[expr.alias(name) for name, expr in keys.items()], F.col(line_id))
    return keyed.groupBy(*keys).agg(F.count_distinct(line_id).alias(out))


def reshipped_rows(log: DataFrame, line_id: str = "line_id") -> DataFrame:
    """(line_id, copies) for line ids carried by two or more rows."""
    return log.groupBy(line_id).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def repeated_texts(log: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """(line, entries): non-empty texts written under two or more distinct line ids."""
    text = strip_trailing_cr(F.col(line))
    keyed = log.select(text.alias("line"), F.col(line_id)).where(F.col("line") != "")
    return keyed.groupBy("line").agg(F.count_distinct(line_id).alias("entries")) \
        .where(F.col("entries") >= 2)


def check_lines(log: DataFrame, line: str = "line", line_id: str = "line_id") -> DataFrame:
    """(line_id, line, problem) per row; problem is NULL for a well-formed line."""
    text = strip_trailing_cr(F.col(line))
    checked = log.select(F.col(line_id).alias("line_id"), text.alias("line"))
    return checked.withColumn("problem", line_problem(F.col("line")))
