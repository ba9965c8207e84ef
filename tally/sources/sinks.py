"""Text outputs: key-tab-value files, sorted outputs, bucketed outputs, reports.

Sorted outputs use range partitioning, so the work of sorting is spread over
all tasks and the part files of one output, read in name order, ascend end to
end.  Bucketed outputs range-partition on (bucket, key): a bucket that holds
most of the rows is cut into many sorted files instead of landing in a single
task, which plain hash partitioning on the bucket would do.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kv_line(key: Column | str, value: Column | str | None = None) -> Column:
    """``key<TAB>value`` text, or the key alone."""
    if value is None:
        return _col(key).cast("string")
    return F.concat_ws("\t", _col(key).cast("string"), _col(value).cast("string"))


def write_text(df: DataFrame, path: str, line: Column | str) -> None:
    """Write one text line per row, in the current partition order."""
    df.select(_col(line).alias("value")).write.mode("errorifexists").text(path)


def write_kv(df: DataFrame, path: str, key: str, value: str | None = None) -> None:
    """Write ``key<TAB>value`` lines (or the key alone) in the current order."""
    write_text(df, path, kv_line(key, value))


def write_sorted_kv(df: DataFrame, path: str, key: str, value: str | None = None,
                    descending: bool = False, observe: tuple | None = None) -> None:
    """Write ``key<TAB>value`` lines whose files, read in name order, ascend by key.

    Keys compare by UTF-8 bytes.  Set `descending` for the reverse order.
    `observe` is an optional (Observation, [aggregate columns]) pair gathered
    while writing; it sits above the range shuffle, so the sampling pass that
    picks the range bounds does not count rows twice.
    """
    order = F.desc(key) if descending else F.asc(key)
    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    if observe is not None:
        observation, exprs = observe
        ordered = ordered.observe(observation, *exprs)
    write_text(ordered, path, kv_line(key, value))


def write_buckets(df: DataFrame, path: str, bucket: str, key: str, value: str | None = None,
                  observe: tuple | None = None) -> None:
    """One output folder per non-empty bucket (``bucket=N``), each ascending by key.

    `observe` is an optional (Observation, [aggregate columns]) pair gathered
    while writing, placed above the range shuffle like in `write_sorted_kv`.
    """
    ordered = df.repartitionByRange(bucket, key).sortWithinPartitions(bucket, key)
    if observe is not None:
        observation, exprs = observe
        ordered = ordered.observe(observation, *exprs)
    ordered.select(F.col(bucket), kv_line(key, value).alias("value")) \
        .write.mode("errorifexists").partitionBy(bucket).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output (column `value`), split at LF only."""
    return spark.read.option("lineSep", "\n").text(path)


def read_kv(spark: SparkSession, path: str, key: str = "word", value: str = "n",
            value_type: str = "bigint") -> DataFrame:
    """Parse ``key<TAB>value`` lines back; the key is everything before the last tab."""
    lines = read_lines(spark, path)
    return lines.select(
        F.regexp_extract("value", "(?s)\\A(.*)\\t[^\\t]*\\z", 1).alias(key),
        F.substring_index("value", "\t", -1).cast(value_type).alias(value),
    )


def read_buckets(spark: SparkSession, path: str, bucket: str = "bucket", line: str = "line") -> DataFrame:
    """Read a bucketed text output back as (bucket int, line)."""
    return read_lines(spark, path).select(F.col(bucket).cast("int").alias(bucket), F.col("value").alias(line))


def bucket_manifest(spark: SparkSession, path: str, key: Column) -> DataFrame:
    """(bucket, file, rows, first_key, last_key) for every non-empty file of a bucketed output.

    `key` is taken from column `value`; first and last follow the lines' order in the file.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = read_lines(spark, path).select(F.col("bucket").cast("int").alias("bucket"), F.col("_metadata.file_name").alias("file"),
                                           key.alias("key"), place.alias("place"))
    return lines.groupBy("bucket", "file").agg(F.count(F.lit(1)).alias("rows"), F.min_by("key", "place").alias("first_key"),
                                               F.max_by("key", "place").alias("last_key"))


def pipe_joined(df: DataFrame, columns: list[str] | None = None, null_text: str = "null") -> Column:
    """Fields joined by '|' in column order; NULL fields print as `null_text`."""
    columns = columns or df.columns
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])


def export_rows(df: DataFrame, path: str, null_text: str = "null") -> None:
    """Print every row as one pipe-separated text line, fields in column order."""
    write_text(df, path, pipe_joined(df, null_text=null_text))


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Write a job's counters as one JSON line next to its outputs."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> dict:
    """Read a report written by `write_report`."""
    rows = read_lines(spark, path).collect()
    return json.loads(rows[0]["value"]) if rows else {}


def run_writes(writes: list[Callable[[], None]], parallel: int = 4) -> None:
    """Run independent write jobs at the same time from driver threads.

    Each small write leaves most cores idle while it starts and commits;
    submitting them together lets Spark schedule their tasks side by side.
    The first failure is raised after all writes have finished.
    """
    if not writes:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(writes)))) as pool:
        futures = [pool.submit(w) for w in writes]
    for f in futures:
        f.result()
