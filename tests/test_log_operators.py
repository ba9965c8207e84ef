"""Access-log routing rules and shape checks on small hand-made log lines."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.functions.logs import line_problem, month_bucket
from tally.operators import logs as L
from tally.plans import log_jobs
from tally.sources.sinks import read_lines

SEP = "\x04"

# Made-up log lines: (address, written time, user, address bucket, month bucket).
ROWS = [
    ("10.1.2.3", "2014-01-31 23:30:00 -0500", "u1", 0, 0),
    ("172.99.0.1", "2014-02-01 00:00:00 -0500", "u2", 0, 1),
    ("174.0.0.1", "2014-12-31 23:59:59 -0500", "u3", 6, 11),
    ("41.0.0.1", "2015-01-01 00:00:00 -0500", "u4", 1, 12),
    ("217.0.0.1", "2014-06-15 12:00:00 -0400", "u5", 2, 5),
    ("200.0.0.1", "2014-07-04 08:00:00 -0400", "u6", 3, 6),
    ("9.0.0.1", "2014-10-10 10:10:10 -0400", "u7", 4, 9),
    ("17.0.0.1", "2014-11-11 11:11:11 -0500", "u8", 5, 10),
    ("170.0.0.1", "2013-12-31 23:00:00 -0500", "u9", 6, 12),
]


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """An access_lines table with a repeated line, a re-shipped row, an empty line and junk."""
    lines = [SEP.join(r[:3]) for r in ROWS]
    texts = lines + [lines[0], "", "garbage\r", " 62.1.1.1" + SEP + "2014-0" + SEP + "x", lines[1]]
    ids = list(range(1, len(lines) + 1)) + [100, 101, 102, 103, 2]
    table = pa.table({
        "line_id": pa.array(ids, pa.int64()),
        "source_host": pa.array(["h1"] * len(ids)),
        "line": pa.array(texts),
        "received_at": pa.array([0] * len(ids), pa.timestamp("us", tz="UTC")),
    })
    folder = tmp_path_factory.mktemp("log")
    pq.write_table(table, folder / "access_lines.parquet")
    return str(folder)


def test_buckets_follow_exact_text_rules(spark, log_dir):
    got = {r["line"]: r["bucket"] for r in log_jobs.ip_prefix_split_job(spark, log_dir).collect()}
    for addr, ts, user, ip_b, _ in ROWS:
        assert got[SEP.join((addr, ts, user))] == ip_b
    assert got["garbage"] == 6
    assert got[" 62.1.1.1" + SEP + "2014-0" + SEP + "x"] == 6
    assert len(got) == len(ROWS) + 2


def test_month_buckets_use_the_written_date(spark, log_dir):
    got = {r["line"]: r["bucket"] for r in log_jobs.month_split_job(spark, log_dir).collect()}
    for addr, ts, user, _, m_b in ROWS:
        assert got[SEP.join((addr, ts, user))] == m_b
    assert got["garbage"] == 12
    assert got[" 62.1.1.1" + SEP + "2014-0" + SEP + "x"] == 12


def test_month_split_reports_lines_without_month(spark, log_dir, scratch):
    log_jobs.month_split_job(spark, log_dir, out_dir=scratch)
    report = read_lines(spark, f"{scratch}/report").first()["value"]
    assert '"lines_without_month": 2' in report


def test_split_outputs_are_sorted_files(spark, log_dir, scratch):
    log_jobs.ip_prefix_split_job(spark, log_dir, out_dir=scratch)
    bucket6 = [r["value"] for r in read_lines(spark, f"{scratch}/output/bucket=6").collect()]
    assert bucket6 == sorted(bucket6, key=lambda s: s.encode("utf-8"))


def test_iso_time_keeps_written_month(spark):
    df = spark.createDataFrame([("2014-03-05T10:00:00Z",), ("2014",), (None,)], "ts string")
    assert [r[0] for r in df.select(month_bucket("ts")).collect()] == [2, 12, 12]


def test_shape_checks_in_order(spark):
    df = spark.createDataFrame([
        ("1.2.3.4" + SEP + "2014-01-01 00:00:00 -0500" + SEP + "u",),
        ("1.2.3.4" + SEP + "2014-01-01 00:00:00 -0500",),
        ("01.2.3.4" + SEP + "2014-01-01 00:00:00 -0500" + SEP + "u",),
        ("256.2.3.4" + SEP + "x" + SEP + "u",),
        ("1.2.3.4" + SEP + "2014-01-01T00:00:00Z" + SEP + "u",),
        ("1.2.3.4" + SEP + "2014-01-01 00:00:00 -0500" + SEP,),
        ("",),
    ], "line string")
    got = [r[0] for r in df.select(line_problem("line")).collect()]
    assert got == [None, "fields", "address", "address", "time", "user", "fields"]


def test_distinct_counts_ignore_reshipped_rows(spark, log_dir):
    dupes = {r["line"]: r["entries"] for r in log_jobs.duplicate_log_lines(spark, log_dir).collect()}
    assert dupes == {SEP.join(ROWS[0][:3]): 2}
    reshipped = {r["line_id"]: r["copies"] for r in log_jobs.reshipped_log_rows(spark, log_dir).collect()}
    assert reshipped == {2: 2}
    parsed = log_jobs.parsed_access_log(spark, log_dir)
    assert parsed.count() == len(ROWS) + 4
    garbage = parsed.where(F.col("line_id") == 102).first()
    assert (garbage["line"], garbage["ip"], garbage["ts_text"], garbage["month"]) == ("garbage", "garbage", None, None)


def test_distinct_lines_drop_empty_and_keep_blanks(spark):
    df = spark.createDataFrame([("a",), ("a\r",), ("",), ("\r",), ("  ",), ("a ",)], "line string")
    assert sorted(r["line"] for r in L.distinct_lines(df).collect()) == ["  ", "a", "a "]


def test_arrival_delay_bands_match_a_brute_force(spark, sf001):
    import collections
    import datetime as dt
    import re

    shape = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{4}")
    rows = spark.read.parquet(f"{sf001}/access_lines.parquet").select("line_id", "source_host", "line", "received_at") \
        .collect()
    seen = set()
    want = collections.Counter()
    for r in rows:
        if r["line_id"] in seen:
            continue
        seen.add(r["line_id"])
        text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        parts = text.split(SEP)
        band = "unparsed"
        if len(parts) > 1 and shape.fullmatch(parts[1]):
            try:
                written = dt.datetime.strptime(parts[1], "%Y-%m-%d %H:%M:%S %z")
            except ValueError:
                written = None
            if written is not None:
                received = r["received_at"]
                if received.tzinfo is None:
                    received = received.replace(tzinfo=dt.timezone.utc)
                delay = (received - written).total_seconds()
                band = ("early" if delay < 0 else "under_1h" if delay < 3600
                        else "1h_to_72h" if delay < 72 * 3600 else "over_72h")
        want[(r["source_host"], band)] += 1
    got = {(r["source_host"], r["band"]): r["lines"] for r in log_jobs.arrival_delay_bands(spark, sf001).collect()}
    assert got == dict(want)


def test_month_bucket_can_fail_on_lines_without_month(spark):
    df = spark.createDataFrame([("2014-03-05 10:00:00 -0500",), ("2014",)], "ts string")
    with pytest.raises(Exception, match="without a usable month"):
        df.select(month_bucket("ts", on_error="raise")).collect()
    assert df.limit(1).select(month_bucket("ts", on_error="raise")).first()[0] == 2


def test_split_can_keep_repeated_lines(spark, log_dir):
    kept = log_jobs.ip_prefix_split_job(spark, log_dir, distinct=False).count()
    distinct = log_jobs.ip_prefix_split_job(spark, log_dir).count()
    assert kept == distinct + 2
