"""Estimating queries stay within their stated error of exact answers."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tally.functions.logs import address, address_prefix, field, ip_bucket, month_bucket, strip_trailing_cr
from tally.functions.text import tokens
from tally.plans import log_jobs, text_jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def corpus_tokens(spark, folder):
    blocks = spark.read.parquet(f"{folder}/text_blocks.parquet")
    return [r[0] for r in blocks.select(F.explode(tokens("body"))).collect()]


def test_approx_distinct_words(spark, folder):
    exact = len(set(corpus_tokens(spark, folder)))
    est = text_jobs.approx_distinct_words(spark, folder).first()["words_est"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_words(spark, folder):
    counts = collections.Counter(corpus_tokens(spark, folder))
    n_total = sum(counts.values())
    k = 20
    got = {r["word"]: r["n_est"] for r in text_jobs.approx_top_words(spark, folder, k).collect()}
    assert len(got) == min(k, len(counts))
    t = sorted(counts.values(), reverse=True)[k - 1]
    slack = 0.001 * n_total
    for word, est in got.items():
        assert counts[word] >= t - slack
        assert abs(est - counts[word]) <= slack
    for word, n in counts.items():
        if n > t + slack:
            assert word in got


def _exact_per_bucket(spark, folder, bucket, value, keep_empty_lines):
    log = spark.read.parquet(f"{folder}/access_lines.parquet")
    text = strip_trailing_cr(F.col("line"))
    if not keep_empty_lines:
        log = log.where(text != "")
    keyed = log.select(bucket(text).alias("bucket"), value(text).alias("v")).where(F.col("v").isNotNull())
    return {r["bucket"]: r["n"] for r in keyed.groupBy("bucket").agg(F.count_distinct("v").alias("n")).collect()}


def test_approx_distinct_ips_per_bucket(spark, folder):
    exact = _exact_per_bucket(spark, folder, lambda t: ip_bucket(address_prefix(address(t))), address, False)
    got = {r["bucket"]: r["ips_est"] for r in log_jobs.approx_distinct_ips_per_bucket(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_approx_distinct_users_per_month(spark, folder):
    exact = _exact_per_bucket(spark, folder, lambda t: month_bucket(field(t, 2)), lambda t: field(t, 3), True)
    got = {r["bucket"]: r["users_est"] for r in log_jobs.approx_distinct_users_per_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n
