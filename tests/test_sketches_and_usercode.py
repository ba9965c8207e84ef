"""Heavy-hitter summaries against exact counts, and user-code runners against built-ins."""

from __future__ import annotations

import collections
import random
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tally.operators import usercode as U
from tally.operators.sketches import heavy_hitters

# The user functions below run in Python workers, which cannot import this test module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_heavy_hitters_within_error_bound(spark):
    rng = random.Random(7)
    # a hot value holding a third of all rows, a heavy tail and many singletons
    values = ["hot"] * 30000 + [f"w{int(rng.paretovariate(1.1))}" for _ in range(50000)] + \
        [f"single{i}" for i in range(20000)]
    rng.shuffle(values)
    n_total = len(values)
    exact = collections.Counter(values)
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(8)
    k, error = 10, 0.001
    got = {r["word"]: r["n_est"] for r in heavy_hitters(df, "word", k, error).collect()}
    assert len(got) == k
    t = sorted(exact.values(), reverse=True)[k - 1]
    slack = error * n_total
    for word, est in got.items():
        assert exact[word] >= t - slack
        assert abs(est - exact[word]) <= slack
    for word, n in exact.items():
        if n > t + slack:
            assert word in got


def test_pipe_program_fails_on_nonzero_exit(spark):
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    with pytest.raises(Exception, match="exited with code 3"):
        U.pipe_program(df, "line", ["sh", "-c", "cat >/dev/null; exit 3"]).collect()


def test_pipe_map_reduce_equals_word_count(spark):
    df = spark.createDataFrame([("the cat the\tdog",), ("a  b\x0bc",), ("the",)], "line string").repartition(3)
    got = U.pipe_map_reduce(df, "line", ["python3", "word_count_map.py"], ["python3", "word_count_reduce.py"],
                            [U.WORD_COUNT_MAP, U.WORD_COUNT_REDUCE])
    counts = {r["key"]: int(r["value"]) for r in got.collect()}
    assert counts == {"the": 3, "cat": 1, "dog": 1, "a": 1, "b": 1, "c": 1}


def _sum(key, chunks):
    yield key, int(sum(int(c.sum()) for c in chunks))


def _count_chunks(key, chunks):
    seen = list(chunks)
    yield key, sum(len(c) for c in seen)


@pytest.mark.parametrize("combine", [None, _sum, "sum"])
def test_reduce_groups_equals_group_by(spark, combine):
    rows = [(f"k{i % 5}", 1) for i in range(1000)] + [("hot", 1)] * 5000
    df = spark.createDataFrame(rows, "key string, v bigint").repartition(6)
    got = {r["key"]: r["n"] for r in U.reduce_groups(df, "key", "v", _sum, "key string, n bigint", combine).collect()}
    want = {r["key"]: r["n"] for r in df.groupBy("key").agg(F.sum("v").alias("n")).collect()}
    assert got == want


def test_reduce_groups_streams_values_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        df = spark.createDataFrame([("a", 1)] * 1000 + [("b", 1)] * 10, "key string, v bigint")
        got = dict(tuple(r) for r in U.reduce_groups(df, "key", "v", _count_chunks, "key string, n bigint").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {"a": 1000, "b": 10}


def _words_with(row, term):
    for w in (row["body"] or "").split(" "):
        if term in w:
            yield row["id"], w


def test_flat_map_rows_passes_parameters(spark):
    df = spark.createDataFrame([(1, "abc xbz"), (2, None), (3, "b")], "id int, body string")
    got = sorted(tuple(r) for r in U.flat_map_rows(df, _words_with, "id int, word string", term="b").collect())
    assert got == [(1, "abc"), (1, "xbz"), (3, "b")]


def test_flat_map_rows_with_no_output(spark):
    df = spark.createDataFrame([(1, "abc")], "id int, body string")
    assert U.flat_map_rows(df, _words_with, "id int, word string", term="zzz").count() == 0


def test_pipe_program_survives_a_chatty_stderr(spark):
    df = spark.createDataFrame([(f"line {i}",) for i in range(2000)], "line string").repartition(2)
    script = "import sys\nfor l in sys.stdin:\n    sys.stderr.write('x' * 1000 + '\\n')\n    sys.stdout.write(l)\n"
    got = U.pipe_program(df, "line", ["python3", "-c", script])
    assert got.count() == 2000
