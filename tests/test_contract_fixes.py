"""Cases at the edge of what the jobs promise: many searches, NULL and large keys, flat and empty values."""

from __future__ import annotations

import os

import pytest

from tally.operators import usercode as U
from tally.operators.sketches import heavy_hitters
from tally.plans import log_jobs, table_jobs, text_jobs
from tally.sources.catalog import ColumnDef, TableDef, lookup_table, parse_catalog, register_tables


def test_any_number_of_saved_searches(spark, scratch, sf001):
    blocks = spark.createDataFrame([(i, f"w{i} w{i + 1} x") for i in range(1200)], "block_id long, body string")
    blocks.write.parquet(os.path.join(scratch, "text_blocks.parquet"))
    requests = [(i, "term", f"w{i}", None) for i in range(1, 1102)] + [(5000, "regex", "w1.?", None), (5001, "term", "x", "w ")]
    spark.createDataFrame(requests, "request_id long, kind string, pattern string, delimiters string") \
        .write.parquet(os.path.join(scratch, "search_requests.parquet"))
    got = {(r.request_id, r.word): r.n for r in text_jobs.saved_search_counts(spark, scratch).collect()}
    want = {(i, f"w{i}"): 2 for i in range(1, 1102)} | {(5000, f"w{i}"): 2 for i in (1, *range(10, 20))} | {(5001, "x"): 1200}
    assert got == want


def test_reduce_program_runs_once_by_default(spark):
    lines = spark.createDataFrame([("a",)] * 15, "line string").repartition(3)
    counter = ["awk", "-F\t", "{n[$1]++} END {for (k in n) print k \"\\t\" n[k]}"]
    got = U.pipe_map_reduce(lines, "line", ["sed", "s/$/\\t1/"], counter).collect()
    assert [(r.key, r.value) for r in got] == [("a", "15")]


def test_null_and_large_keys_reach_reducers_unchanged(spark):
    big = 2**53
    rows = [(None, 1)] * 5 + [(big, 1), (big + 1, 2), (big + 1, None)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(3)
    count = lambda key, chunks: [(key, sum(len(c) for c in chunks))]
    got = sorted(tuple(r) for r in U.reduce_groups(df, "k", "v", count, "k long, n long").fillna(-1).collect())
    assert got == [(-1, 5), (big, 1), (big + 1, 2)]
    total = lambda key, chunks: [(key, sum(int(v) for c in chunks for v in c if v is not None))]
    summed = U.reduce_groups(df, "k", "v", total, "k long, n long", combine="sum")
    assert sorted(tuple(r) for r in summed.fillna(-1).collect()) == [(-1, 5), (big, 1), (big + 1, 2)]


def test_nulls_and_large_integers_reach_mappers_unchanged(spark):
    df = spark.createDataFrame([(2**53 + 1,), (None,)], "v long").coalesce(1)
    got = U.flat_map_rows(df, lambda row: [(repr(row["v"]),)], "v string").collect()
    assert sorted(r.v for r in got) == ["9007199254740993", "None"]


def test_flat_distribution_fills_the_top(spark):
    got = heavy_hitters(spark.range(100_000).selectExpr("cast(id as string) word"), "word", 20).collect()
    assert len({r.word for r in got}) == 20 and all(r.n_est <= 100 for r in got)


def test_empty_values_count_as_distinct(spark, scratch):
    lines = [(i, f"1.1.1.1\x042014-03-01 10:00:00 -0500\x04{user}", "h") for i, user in enumerate(("", "a", "b"))]
    spark.createDataFrame(lines, "line_id long, line string, source_host string").write.parquet(os.path.join(scratch, "access_lines.parquet"))
    assert [round(r.users_est) for r in log_jobs.approx_distinct_users_per_month(spark, scratch).collect()] == [3]


def test_catalog_names_and_annotations_are_case_sensitive(spark, scratch):
    lines = spark.createDataFrame([(1, "Abc (a int pk)"), (2, "abc (b string)")], "line_no int, line string")
    lines.write.parquet(os.path.join(scratch, "catalog_lines.parquet"))
    assert table_jobs.catalog_register_job(spark, scratch).count() == 2
    tables = {n: TableDef(n, (ColumnDef(c, "int"),)) for n, c in (("Abc", "a"), ("abc", "b"))}
    register_tables(spark, {n: spark.createDataFrame([], t.schema) for n, t in tables.items()})
    assert [lookup_table(spark, tables, n).columns for n in ("Abc", "abc")] == [["a"], ["b"]]
    with pytest.raises(Exception, match="annotation"):
        parse_catalog(spark.createDataFrame([(1, "t (a int PK)")], "line_no int, line string")).collect()
