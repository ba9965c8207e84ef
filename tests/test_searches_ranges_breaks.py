"""Position index, range routing, level breaks and visits on small made-up inputs."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from itertools import combinations
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sqlcheck import as_multiset
from tally.functions.text import letter_groups, required_letters
from tally.operators.breaks import level_breaks, segment_starts
from tally.operators.ranges import narrowest_range
from tally.operators.search_index import best_blocks, find_phrases, words_that_decide, write_index
from tally.plans.text_jobs import saved_search_counts, text_file_scan_job


def most_rows(df) -> int:
    """The most rows that one step of a collected DataFrame's plan gave."""
    def rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        below = [node.children().apply(k) for k in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            below = [node.executedPlan()]
        elif "QueryStage" in node.nodeName():
            below = [node.plan()]
        return max([metric.get().value() if metric.isDefined() else 0, *map(rows, below)])

    return rows(df._jdf.queryExecution().executedPlan())


def test_phrases_overlap_and_cross_line_breaks(spark, scratch):
    blocks = [(1, "a a a"), (2, "b a\n a  c"), (3, None), (4, ""), (5, "a"), (6, "a b a b a")]
    write_index(spark.createDataFrame(blocks, "block_id long, body string"), scratch)
    phrases = spark.createDataFrame([("a a",), ("a b a",), ("a",), ("a x",), ("a a",)], "phrase string")
    assert as_multiset(find_phrases(spark, scratch, phrases).collect()) == as_multiset(
        [("a a", 1, 2), ("a a", 2, 1), ("a b a", 6, 2), ("a", 1, 3), ("a", 2, 2), ("a", 5, 1), ("a", 6, 3)])


def test_long_phrases_are_found_whole(spark, scratch):
    blocks = [(1, "a b c d e f g h i"), (2, "a b c d x e f g h i"), (3, "b c d e a b c d e f g h a b c d e"), (4, "a b c d a b c d a b c d")]
    write_index(spark.createDataFrame(blocks, "block_id long, body string"), scratch)
    phrases = spark.createDataFrame([("a b c d e",), ("a b c d e f g h i",), ("a b c d a b c d",)], "phrase string")
    assert as_multiset(find_phrases(spark, scratch, phrases).collect()) == as_multiset(
        [("a b c d e", 1, 1), ("a b c d e", 3, 2), ("a b c d e f g h i", 1, 1), ("a b c d a b c d", 4, 2)])


def test_phrases_of_common_words_stay_in_proportion(spark, scratch):
    words = [f"w{n}" for n in range(30)]
    blocks = [(n, " ".join(words[n % 30:] + words[:n % 30])) for n in range(100)]  # every block holds every word
    write_index(spark.createDataFrame(blocks, "block_id long, body string"), scratch)
    phrases = spark.createDataFrame([(f"{a} {b}",) for a in words for b in words], "phrase string")
    found = find_phrases(spark, scratch, phrases)
    assert sum(r["hits"] for r in found.collect()) == 100 * 29
    assert most_rows(found) <= 100 * 30 * 4  # one row for each token and length, not for each phrase with that token


def test_addresses_are_not_multiplied_by_range_lengths(spark):
    lines = spark.range(5000).selectExpr("concat_ws('.', 10, id % 7, id div 250, id % 250) as address")
    ranges = spark.range(33).selectExpr("concat(if(id < 8, '0.0.0.0', '10.0.0.0'), '/', id) as address_range")
    found = narrowest_range(lines, ranges)
    assert found.where("address_range is null").count() == 0
    found.collect()
    assert most_rows(found) <= 2 * 5000 + 2**17


def test_common_words_alone_are_not_scored(spark, scratch):
    bounds = {"common": 0.1, "usual": 0.4, "rare": 5.0}
    assert words_that_decide(bounds, 0.6) == ["rare"]
    assert words_that_decide(bounds, 0.5) == ["usual", "rare"]
    assert words_that_decide(bounds, 0.0) == ["common", "usual", "rare"]
    blocks = [(n, "the " * (1 + n % 3) + ("rare " if n in (5, 7) else "") + "x" * (n % 2)) for n in range(50)]
    write_index(spark.createDataFrame(blocks, "block_id long, body string"), scratch)
    words = spark.createDataFrame([("the",), ("rare",), ("missing",)], "word string")
    best = best_blocks(spark, scratch, words, 2).collect()
    assert {r["block_id"] for r in best} == {5, 7}
    assert best_blocks(spark, scratch, words.where("word = 'missing'"), 2).collect() == []


def test_narrowest_range(spark):
    ranges = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/23", "10.1.2.3/32", "0.0.0.0/0", "10.1.0.0/16"]
    wanted = {"10.1.2.3": ranges[3], "10.1.3.9": ranges[2], "10.1.4.1": ranges[1], "10.9.9.9": ranges[0], "255.255.255.255": ranges[4],
              "10.1.2.03": None, "10.1.2": None, "10.1.2.256": None, "": None, None: None}
    lines = spark.createDataFrame([(a,) for a in wanted], "address string")
    for some, expected in ((ranges, wanted), ([], dict.fromkeys(wanted))):
        found = narrowest_range(lines, spark.createDataFrame([(r,) for r in some], "address_range string"))
        assert {r["address"]: r["address_range"] for r in found.collect()} == expected


def test_segments_have_the_least_cost():
    def cost(c: float, e: float) -> float:
        return -2 * c * log(c / e) if c else 0.0

    rng = np.random.default_rng(3)
    for _ in range(20):
        counts = np.concatenate([rng.poisson(m, 4) for m in rng.choice([0, 3, 30], 3)]).astype(float)
        expected = np.full(12, max(counts.mean(), 0.1))
        sums = {}
        for size in range(12):
            for breaks in combinations(range(1, 12), size):
                edges = [0, *breaks, 12]
                sums[breaks] = sum(cost(counts[a:b].sum(), expected[a:b].sum()) for a, b in zip(edges, edges[1:])) + 5 * size
        found = tuple(segment_starts(counts, expected, 5))
        assert sums[found] == pytest.approx(min(sums.values()))


def test_planted_break_is_found_and_steady_series_has_none(spark):
    start = datetime(2014, 5, 1, 3)
    rows = [(host, start + timedelta(hours=h), (20 + 10 * (h % 24 > 12)) * (3 if host == "jump" and h >= 240 else 1))
            for host in ("jump", "steady") for h in range(480)]
    found = level_breaks(spark.createDataFrame(rows, "host string, hour timestamp, entries long"), "host", "hour", "entries").collect()
    assert [(r["host"], r["broke_at"]) for r in found] == [("jump", start + timedelta(hours=240))]
    assert found[0]["level_after"] == pytest.approx(3 * found[0]["level_before"])


def test_text_files_count_alike_with_any_line_break(spark, scratch):
    rows = [(n, name, 1, body, None) for n, (name, body) in enumerate(
        [("lf", "a\n\n"), ("cr", "a\r\r"), ("crlf", "a\r\n\r\n"), ("", "x y"), ("none", None), ("odd=/%", "\n")])]
    spark.createDataFrame(rows, "block_id long, file_name string, block_no int, body string, loaded_at timestamp") \
        .write.parquet(f"{scratch}/text_blocks.parquet")
    found = text_file_scan_job(spark, scratch, f"{scratch}/out").collect()
    assert as_multiset(found) == as_multiset([("lf", 2, 1, 1), ("cr", 2, 1, 1), ("crlf", 2, 1, 1), ("", 1, 2, 3), ("odd=/%", 1, 0, 0)])


PATTERNS = [".+ance", "[A-Z][a-z]+", "tound.*", "ab?cde", "abc{0,2}def", "[]x]abcd", "a+bcd", "(abc|x)", "\\d+abc", "abc", "ab", "x{2}yzw", "(?i)abc",
            "[^]a]bcd", "abc*?defg", "", "a.c", "^abc$"]


def test_letters_are_in_every_match(spark):
    words = ["dance", "tound", "toundabc", "acde", "abcde", "abdef", "abccdef", "]abcd", "xabcd", "aabcd", "bcd", "abc", "x", "12abc", "ab", "xxyzw",
             "ABC", "zbcd", "abdefg", "abccdefg", "aXc", "aaabcd"]
    rows = spark.createDataFrame([(p,) for p in PATTERNS], "pattern string").select("pattern", required_letters(F.col("pattern")).alias("letters"))
    groups = {r[0]: r[1] for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", letter_groups(F.col("w"))).collect()}
    sure = {r["pattern"]: r["letters"] for r in rows.collect()}
    assert sure[".+ance"] == "anc" and sure["tound.*"] == "tou" and sure["(abc|x)"] is None and sure["ab"] is None
    for pattern, letters in sure.items():
        for word in words:
            if letters and re.fullmatch(pattern.replace("[]x]", "[\\]x]").replace("[^]a]", "[^\\]a]"), word):
                assert letters in groups[word]


def test_many_saved_searches_at_once(spark, scratch):
    bodies = [(1, "f", 1, "distance dance Dance, ant", None)]
    spark.createDataFrame(bodies, "block_id long, file_name string, block_no int, body string, loaded_at timestamp") \
        .write.parquet(f"{scratch}/text_blocks.parquet")
    asked = [(1, "regex", ".+ance", None), (2, "regex", ".*a.*", None), (3, "term", "ant", None), (4, "regex", "ance", None)]
    spark.createDataFrame(asked, "request_id long, kind string, pattern string, delimiters string").write.parquet(f"{scratch}/search_requests.parquet")
    found = saved_search_counts(spark, scratch).collect()
    assert as_multiset(found) == as_multiset([(1, "distance", 1), (1, "dance", 1), (2, "distance", 1), (2, "dance", 1), (2, "Dance,", 1),
                                              (2, "ant", 1), (3, "ant", 1)])
