"""User-code jobs against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import re

from tally.plans import usercode_jobs
from tally.sources.text import text_scan

WS = re.compile(r"[^ \t\n\r\f]+")


def _bodies(spark, folder):
    return spark.read.parquet(f"{folder}/text_blocks.parquet").select("block_id", "body").collect()


def test_flat_map_user_function_matches_brute_force(spark, sf001):
    want = collections.Counter()
    for r in _bodies(spark, sf001):
        for i, m in enumerate(WS.finditer(r["body"] or ""), start=1):
            if "ou" in m.group(0):
                want[(r["block_id"], i, m.group(0))] += 1
    got = collections.Counter(tuple(r) for r in usercode_jobs.flat_map_user_function(spark, sf001).collect())
    assert got == want


def test_external_program_map_matches_brute_force(spark, odd):
    want = collections.Counter()
    for r in _bodies(spark, odd):
        body = r["body"]
        if not body:
            continue
        for line in re.split("\r\n|\r|\n", body):
            for word in line.encode("utf-8").split():
                want[(word.decode("utf-8"), "1")] += 1
    got = collections.Counter(tuple(r) for r in usercode_jobs.external_program_map(spark, odd).collect())
    assert got == want


def test_text_scan_splits_every_line_break(spark, scratch):
    # a made-up text file with LF, CRLF and lone CR breaks and a blank line
    with open(f"{scratch}/a.txt", "wb") as f:
        f.write(b"one\r\ntwo\rthree\n\nfour")
    got = [r["line"] for r in text_scan(spark, f"{scratch}/a.txt").collect()]
    assert got == ["one", "two", "three", "", "four"]
    tagged = text_scan(spark, scratch, with_source=True).collect()
    assert {r["file"].rsplit("/", 1)[-1] for r in tagged} == {"a.txt"}
