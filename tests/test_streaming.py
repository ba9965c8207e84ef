"""Streaming jobs over files that arrive in several steps, with restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from sqlcheck import as_multiset
from tally.operators.words import word_count
from tally.operators.logs import distinct_lines, with_month_bucket
from tally.sources.catalog import catalog_tables
from tally.sources.delimited import load_table
from tally.sources.sinks import read_buckets
from tally.streaming import jobs as S


def _split_table(src: str, dest: str, parts: int, first: int) -> list[str]:
    """Copy the first `first` of `parts` slices of a Parquet table into `dest` as separate files."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    names = []
    for i in range(parts):
        names.append(os.path.join(dest, f"part-{i:03d}.parquet"))
    for i in range(first):
        pq.write_table(table.slice(i * size, size), names[i])
    return [names, table, size]


def _add_remaining(split, first, parts):
    names, table, size = split
    for i in range(first, parts):
        pq.write_table(table.slice(i * size, size), names[i])


def test_word_count_resumes_without_double_counting(spark, sf001, scratch):
    src = os.path.join(sf001, "text_blocks.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    split = _split_table(src, arrivals, 4, 2)
    layout = S.StreamLayout.under(os.path.join(scratch, "job"))
    S.running_word_count(S.read_stream(spark, arrivals, 1), layout)
    _add_remaining(split, 2, 4)
    S.running_word_count(S.read_stream(spark, arrivals, 1), layout)
    got = as_multiset(S.latest_epoch(spark, layout.output).collect())
    want = as_multiset(word_count(spark.read.parquet(src), "body").collect())
    assert got == want


def test_month_routing_writes_each_text_once(spark, sf001, scratch):
    src = os.path.join(sf001, "access_lines.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    split = _split_table(src, arrivals, 3, 1)
    layout = S.StreamLayout.under(os.path.join(scratch, "job"))
    S.route_new_lines_by_month(S.read_stream(spark, arrivals, 1), layout)
    _add_remaining(split, 1, 3)
    S.route_new_lines_by_month(S.read_stream(spark, arrivals, 1), layout)
    got = as_multiset(read_buckets(spark, layout.output).select("bucket", "line").collect())
    want = as_multiset(with_month_bucket(distinct_lines(spark.read.parquet(src))).select("bucket", "line").collect())
    assert got == want


def test_ip_bucket_counts_count_line_ids_once(spark, sf001, scratch):
    src = os.path.join(sf001, "access_lines.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    split = _split_table(src, arrivals, 3, 2)
    layout = S.StreamLayout.under(os.path.join(scratch, "job"))
    S.running_ip_bucket_counts(S.read_stream(spark, arrivals, 1), layout)
    _add_remaining(split, 2, 3)
    S.running_ip_bucket_counts(S.read_stream(spark, arrivals, 1), layout)
    got = {r["bucket"]: r["lines"] for r in S.latest_epoch(spark, layout.output).collect()}
    total = spark.read.parquet(src).select("line_id").distinct().count()
    assert sum(got.values()) == total


def test_continuous_load_appends_each_line_once(spark, sf001, scratch):
    src = os.path.join(sf001, "load_lines.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    split = _split_table(src, arrivals, 3, 1)
    tables = catalog_tables(spark.read.parquet(os.path.join(sf001, "catalog_lines.parquet")))
    layout = S.StreamLayout.under(os.path.join(scratch, "job"))
    S.continuous_load(S.read_stream(spark, arrivals, 1), tables, layout)
    _add_remaining(split, 1, 3)
    S.continuous_load(S.read_stream(spark, arrivals, 1), tables, layout)
    got = as_multiset(spark.read.parquet(f"{layout.output}/tables/loans").drop("epoch").collect())
    want = as_multiset(load_table(spark.read.parquet(src), tables["loans"], keep=("batch",)).collect())
    assert got == want


def test_word_count_publishing_changes_only(spark, sf001, scratch):
    src = os.path.join(sf001, "text_blocks.parquet")
    arrivals = os.path.join(scratch, "arrivals")
    split = _split_table(src, arrivals, 3, 1)
    layout = S.StreamLayout.under(os.path.join(scratch, "job"))
    S.running_word_count(S.read_stream(spark, arrivals, 1), layout, publish="changes")
    _add_remaining(split, 1, 3)
    S.running_word_count(S.read_stream(spark, arrivals, 1), layout, publish="changes")
    got = as_multiset(S.latest_values(spark, layout.output, ["word"]).collect())
    want = as_multiset(word_count(spark.read.parquet(src), "body").collect())
    assert got == want
