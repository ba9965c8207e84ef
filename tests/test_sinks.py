"""Text sinks: sorted outputs read in file-name order ascend end to end; round trips are exact."""

from __future__ import annotations

import glob
import os

from tally.sources.sinks import read_buckets, read_kv, write_buckets, write_sorted_kv


def _lines_in_name_order(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="\n") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def test_sorted_output_ascends_across_files(spark, scratch):
    # made-up words, including tabs, quotes, accents and emoji, in many partitions
    words = [f"w{i:05d}" for i in range(2000)] + ['"q', "Zed", "éa", "😀x", "a\tb", "A"]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted_kv(df, f"{scratch}/out", "word", "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/out/part-*")) > 1
    keys = [line.rsplit("\t", 1)[0] for line in _lines_in_name_order(f"{scratch}/out")]
    assert keys == sorted(words, key=lambda w: w.encode("utf-8"))
    back = {r["word"]: r["n"] for r in read_kv(spark, f"{scratch}/out").collect()}
    assert back == {w: i for i, w in enumerate(words)}


def test_bucket_outputs_are_disjoint_and_sorted(spark, scratch):
    rows = [(i % 3 if i % 10 else 2, f"line {i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "bucket int, line string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_buckets(df, f"{scratch}/out", "bucket", "line")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for b in range(3):
        lines = _lines_in_name_order(f"{scratch}/out/bucket={b}")
        assert lines == sorted(line for bb, line in rows if bb == b)
    back = sorted(tuple(r) for r in read_buckets(spark, f"{scratch}/out").collect())
    assert back == sorted(rows)
