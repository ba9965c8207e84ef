"""What jobs write beside their results: rejects, reports, manifests and superseded tables."""

from __future__ import annotations

import os

import pytest

from tally.plans import output_jobs, stored_table_jobs, streaming_jobs, table_jobs, usercode_jobs
from tally.sources.catalog import plain_table
from tally.sources.sinks import read_report

# Made-up export lines: a blank one, a wrong field count, a bad integer, a key in both batches and a removed one.
LINES = [(1, "1,7,1,5"), (1, ""), (1, "2,7,1"), (1, "x,7,1,5"), (1, "3,7,2,5"), (1, "4,7,2,5"), (2, "3,7,2,6"), (2, "5,7,2,6")]


@pytest.fixture()
def tables(spark, scratch):
    rows = [(i, "loans", b, f"loans/{b}.csv", i, line) for i, (b, line) in enumerate(LINES)]
    spark.createDataFrame(rows, "line_id long, target string, batch int, file_name string, line_no int, line string") \
        .write.parquet(f"{scratch}/load_lines.parquet")
    spark.createDataFrame([(1, "loans (loan_id int pk, member_id int, copy_id int, days int)")], "line_no int, line string") \
        .write.parquet(f"{scratch}/catalog_lines.parquet")
    spark.createDataFrame([(1, "loans", 4)], "removal_id long, target string, key_value int").write.parquet(f"{scratch}/removals.parquet")
    return scratch


def test_bulk_load_rejects_and_report(spark, tables):
    assert table_jobs.delimited_bulk_load_job(spark, tables, out_dir=f"{tables}/out").count() == 3
    rejects = spark.read.parquet(f"{tables}/out/rejects").collect()
    assert sorted((r.line, r.reason) for r in rejects) == [("2,7,1", "field_count"), ("x,7,1,5", "bad_int")]
    assert [(r.loaded, r.skipped, r.rejected) for r in spark.read.json(f"{tables}/out/report").collect()] == [(3, 1, 2)]


def test_streaming_load_rejects(spark, tables):
    assert streaming_jobs.streaming_bulk_load_job(spark, tables, out_dir=f"{tables}/stream").count() == 5
    assert sorted(r.line for r in spark.read.parquet(f"{tables}/stream/output/rejects").collect()) == ["2,7,1", "x,7,1,5"]


def test_refresh_report(spark, tables):
    rows = table_jobs.refresh_table_from_delivery(spark, tables, out_dir=f"{tables}/refresh").collect()
    assert sorted((r.loan_id, r.days) for r in rows) == [(1, 5), (3, 6), (5, 6)]
    assert read_report(spark, f"{tables}/refresh/report") == {"deleted": 1, "inserted": 1, "updated": 1}


def test_type_list_load(spark, tables):
    rows = stored_table_jobs.type_list_load_job(spark, tables, "loans", 1, 4, "INT,int,string,int", f"{tables}/typed").collect()
    assert sorted(map(tuple, rows)) == [(1, 7, "1", 5), (3, 7, "2", 5), (4, 7, "2", 5)]
    assert spark.read.parquet(f"{tables}/typed/rejects").count() == 2
    for fields, types in ((2, "int"), (1, "float"), (0, None)):
        with pytest.raises(ValueError):
            plain_table("t", fields, types)


def test_bucket_files_ascend(spark, sf001):
    files = sorted(output_jobs.bucket_output_manifest(spark, sf001).collect(), key=lambda r: (r.output, r.bucket, r.file))
    assert {r.output for r in files} == {"initial", "address", "month"}
    assert all(r.rows == 1 or r.first_key.encode() < r.last_key.encode() for r in files)
    for a, b in zip(files, files[1:]):
        assert (a.output, a.bucket) != (b.output, b.bucket) or a.last_key.encode() < b.first_key.encode()


def test_combined_pairs_keep_the_total(spark, sf001):
    row = usercode_jobs.external_program_combine_counts(spark, sf001).first()
    assert 0 < row.reduce_pairs <= row.combine_pairs <= row.map_pairs == row.total


def test_streaming_counts_keep_few_tables(spark, sf001, scratch):
    from tally.streaming import jobs
    for k in range(4):
        spark.createDataFrame([(f"word{k}",)], "body string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    layout = jobs.StreamLayout.under(f"{scratch}/job")
    jobs.running_word_count(jobs.read_stream(spark, f"{scratch}/in", 1), layout)
    assert jobs.latest_epoch(spark, layout.output).count() == 4
    assert len([f for f in os.listdir(layout.output) if f.startswith("epoch=")]) == 2
