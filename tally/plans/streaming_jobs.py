"""Streaming jobs over the input tables, each run to completion once.

The source is the table's Parquet path read as a stream; files that land
there later are picked up by the next run, which resumes from the
checkpoint under `out_dir`.  Each function returns the final result read
back from the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import new_job_dir
from tally.sources.catalog import catalog_tables
from tally.sources.sinks import read_buckets
from tally.sources.tables import read_table, table_path
from tally.streaming import jobs as S
from tally.streaming.visits import follow_visits, open_visits


def _layout(spark: SparkSession, out_dir: str | None, name: str) -> S.StreamLayout:
    return S.StreamLayout.under(out_dir or new_job_dir(spark, name))


def streaming_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             bytes_per_batch: int | None = None) -> DataFrame:
    """(word, n): running word count over text blocks as they arrive."""
    layout = _layout(spark, out_dir, "streaming_word_count")
    blocks = S.read_stream(spark, table_path(data_dir, "text_blocks"), bytes_per_batch=bytes_per_batch)
    S.running_word_count(blocks, layout)
    return S.latest_epoch(spark, layout.output)


def streaming_ip_bucket_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               bytes_per_batch: int | None = None) -> DataFrame:
    """(bucket, lines): running distinct line ids per address bucket."""
    layout = _layout(spark, out_dir, "streaming_ip_bucket_counts")
    log = S.read_stream(spark, table_path(data_dir, "access_lines"), bytes_per_batch=bytes_per_batch)
    S.running_ip_bucket_counts(log, layout)
    return S.latest_epoch(spark, layout.output).select(F.col("bucket").cast("int"), "lines")


def streaming_month_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              bytes_per_batch: int | None = None) -> DataFrame:
    """(bucket, line): new distinct log lines appended to their month folders."""
    layout = _layout(spark, out_dir, "streaming_month_split")
    log = S.read_stream(spark, table_path(data_dir, "access_lines"), bytes_per_batch=bytes_per_batch)
    S.route_new_lines_by_month(log, layout)
    return read_buckets(spark, layout.output)


def streaming_bulk_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            bytes_per_batch: int | None = None) -> DataFrame:
    """(batch, loan columns): loans appended continuously from arriving export lines."""
    layout = _layout(spark, out_dir, "streaming_bulk_load")
    tables = catalog_tables(read_table(spark, data_dir, "catalog_lines"))
    lines = S.read_stream(spark, table_path(data_dir, "load_lines"), bytes_per_batch=bytes_per_batch)
    S.continuous_load(lines, tables, layout)
    loans = tables["loans"]
    return spark.read.parquet(f"{layout.output}/tables/loans").select("batch", *loans.column_names)


def streaming_user_session_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               bytes_per_batch: int | None = None) -> DataFrame:
    """(user_name, started_at, ended_at, entries): visits followed as the access log streams in.

    Finished visits are delivered on the way; the result adds those still open
    where the log ends.  Entries that came too late are written apart.
    """
    layout = _layout(spark, out_dir, "streaming_user_session")
    follow_visits(S.read_stream(spark, table_path(data_dir, "access_lines"), bytes_per_batch=bytes_per_batch), layout)
    return spark.read.parquet(f"{layout.output}/visits").union(open_visits(spark, layout))
