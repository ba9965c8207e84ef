"""Laws tying the jobs together, checked on sf0.01."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tally.operators.words import word_count
from tally.plans import log_jobs, text_jobs
from tally.sources.sinks import read_report


def _dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_counts_sum_to_token_total(spark, sf001):
    total = text_jobs.whitespace_tokens(spark, sf001).count()
    assert text_jobs.corpus_word_counts(spark, sf001).agg(F.sum("n")).first()[0] == total
    per_file = text_jobs.per_file_word_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert per_file == total
    vocab = text_jobs.vocabulary_per_file(spark, sf001).agg(F.sum("tokens")).first()[0]
    assert vocab == total


def test_stop_list_split_covers_the_count(spark, sf001):
    kept = _dict(text_jobs.stop_list_word_count_job(spark, sf001), "word", "n")
    hits = _dict(text_jobs.stop_word_hits(spark, sf001), "word", "n")
    assert not set(kept) & set(hits)
    assert {**kept, **hits} == _dict(text_jobs.corpus_word_counts(spark, sf001), "word", "n")


def test_vowel_counters_equal_bucket_sizes(spark, sf001, scratch):
    totals = {r["bucket"]: r["words"] for r in text_jobs.initial_bucket_totals(spark, sf001).collect()}
    split = collections.Counter(r["bucket"] for r in text_jobs.initial_split_word_count_job(spark, sf001).collect())
    assert [totals[b] for b in range(6)] == [split.get(b, 0) for b in range(6)]
    text_jobs.word_count_with_counters_job(spark, sf001, out_dir=scratch)
    counters = read_report(spark, f"{scratch}/counters")
    assert [counters[v] for v in "AEIOU"] == [totals[b] for b in range(5)]
    assert counters["ALL"] == sum(totals.values())


def test_log_buckets_are_disjoint_and_cover(spark, sf001):
    distinct = log_jobs.distinct_log_lines(spark, sf001).count()
    ip_split = collections.Counter(r["bucket"] for r in log_jobs.ip_prefix_split_job(spark, sf001).collect())
    month_split = collections.Counter(r["bucket"] for r in log_jobs.month_split_job(spark, sf001).collect())
    assert sum(ip_split.values()) == distinct == sum(month_split.values())
    matrix = log_jobs.ip_month_bucket_matrix(spark, sf001).collect()
    by_ip, by_month = collections.Counter(), collections.Counter()
    for r in matrix:
        by_ip[r["ip_bucket"]] += r["lines"]
        by_month[r["month_bucket"]] += r["lines"]
    assert by_ip == ip_split and by_month == month_split


def test_entry_counts_sum_to_distinct_line_ids(spark, sf001):
    ids = spark.read.parquet(f"{sf001}/access_lines.parquet").select("line_id").distinct().count()
    assert log_jobs.first_octet_counts(spark, sf001).agg(F.sum("lines")).first()[0] == ids
    assert log_jobs.host_month_line_counts(spark, sf001).agg(F.sum("lines")).first()[0] == ids


def test_results_do_not_depend_on_partition_count(spark, sf001):
    blocks = spark.read.parquet(f"{sf001}/text_blocks.parquet")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(_dict(word_count(blocks.repartition(int(n)), "body"), "word", "n"))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
