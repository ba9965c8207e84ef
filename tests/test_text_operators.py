"""Word, character and search operators on small hand-made text rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.functions.text import delimiter_tokens, lines, tokens
from tally.operators import words as W
from tally.operators.ranking import rank_rows, top_k

# Made-up text lines with double spaces, a tab, punctuation, case variants, an accent and a NULL.
LINES = ["An apple  a day", "the Doctor\tand the doctor", "", '"Doctor of OF of, octor doctors',
         "Über island Island island.", None]


@pytest.fixture(scope="module")
def text(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "id int, body string")


def counts_of(df):
    return {r["word"]: r["n"] for r in df.collect()}


def test_tokens_keep_case_and_punctuation(text):
    counts = counts_of(W.word_count(text, "body"))
    assert sum(counts.values()) == 19
    assert len(counts) == 18
    assert counts["the"] == 2
    assert all(n == 1 for w, n in counts.items() if w != "the")
    assert {"of", "OF", "of,"} <= set(counts)


def test_tokens_split_only_at_five_blanks(spark):
    # no-break space and vertical tab stay inside tokens; CR, LF, FF, tab and space split
    df = spark.createDataFrame([("a b c\u000bd\r\ne\ff\tg  h\n",)], "body string")
    got = df.select(tokens("body").alias("t")).first()["t"]
    assert got == ["a b", "c\u000bd", "e", "f", "g", "h"]


def test_char_count(text):
    counts = {r["ch"]: r["n"] for r in W.char_count(text, "body").collect()}
    assert sum(counts.values()) == 81
    assert counts["o"] == 12 and counts["O"] == 1 and counts["Ü"] == 1
    assert not any(c in counts for c in " \t\n\r\f")


def test_char_count_keeps_code_points(spark):
    df = spark.createDataFrame([("é 😀😀 a",)], "body string")
    counts = {r["ch"]: r["n"] for r in W.char_count(df, "body").collect()}
    assert counts == {"e": 1, "́": 1, "😀": 2, "a": 1}


def test_search_count(text):
    assert counts_of(W.search_count(text, "body", "island")) == {"island": 1}
    assert W.search_count(text, "body", "zebra").count() == 0
    assert W.search_count(text, "body", "the Doctor").count() == 0


def test_regex_count_default_space_delimiter(text):
    got = counts_of(W.regex_count(text, "body", ".+octor"))
    assert got == {'"Doctor': 1, "doctor": 1}


def test_regex_count_with_tab_delimiter(text):
    got = counts_of(W.regex_count(text, "body", ".+octor", " \t"))
    assert got == {'"Doctor': 1, "doctor": 1, "Doctor": 1}


def test_delimiters_are_literal_characters(spark):
    df = spark.createDataFrame([("a.b]c^d-e\\f g",)], "body string")
    got = df.select(delimiter_tokens("body", ".]^-\\").alias("t")).first()["t"]
    assert got == ["a", "b", "c", "d", "e", "f g"]


def test_initial_counters(text):
    counters = {r["counter"]: r["n"] for r in W.initial_counters(W.word_count(text, "body")).collect()}
    assert counters == {"A": 4, "E": 0, "I": 3, "O": 4, "U": 0, "ALL": 18}


def test_initial_buckets(text):
    counts = W.word_count(text, "body").withColumn("bucket", W.initial_bucket("word"))
    sizes = {r["bucket"]: r["n"] for r in counts.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 4, 2: 3, 3: 4, 5: 7}
    assert counts.where(F.col("word") == "Über").first()["bucket"] == 5


def test_dotless_i_is_not_a_vowel(spark):
    df = spark.createDataFrame([("ısland",)], "word string")
    assert df.select(W.initial_bucket("word").alias("b")).first()["b"] == 5


def test_stop_list_ignores_case_not_punctuation(spark, text):
    stops = spark.createDataFrame([("of",), ("THE",), ("of",), ("a ",), (None,)], "stop_word string")
    toks = W.explode_tokens(text, "body")
    kept = counts_of(W.count_words(W.exclude_stop_words(toks, stops)))
    assert len(kept) == 15
    assert "of" not in kept and "OF" not in kept and "the" not in kept
    assert "of," in kept and "a" in kept
    hits = counts_of(W.count_words(W.keep_stop_words(toks, stops)))
    assert hits == {"of": 1, "OF": 1, "the": 2}


def test_sort_orders(text):
    counts = W.word_count(text, "body")
    ascending = [r["word"] for r in counts.orderBy("word").collect()]
    assert ascending[0] == '"Doctor' and ascending[-1] == "Über"
    by_count = rank_rows(counts, [F.desc("n"), F.asc("word")]).orderBy("rank").collect()
    assert [r["word"] for r in by_count[:2]] == ["the", '"Doctor']
    assert [r["rank"] for r in by_count] == list(range(1, 19))


def test_rank_rows_matches_a_brute_force_order(spark):
    rows = [(f"w{i % 97:03d}", (i * 7919) % 13) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, n int").distinct().repartition(7)
    ranked = rank_rows(df, [F.desc("n"), F.asc("word")]).collect()
    expected = sorted(set(rows), key=lambda r: (-r[1], r[0]))
    assert [(r["word"], r["n"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(expected) + 1))


def test_top_k_takes_first_k_of_the_order(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, n int")
    got = [(r["rank"], r["word"]) for r in top_k(df, [F.desc("n"), F.asc("word")], 3).collect()]
    assert sorted(got) == [(1, "c"), (2, "a"), (3, "b")]


def test_lines_split_at_every_break(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n\nd\n",), ("",), (None,), ("\n",), ("x",)], "body string")
    got = [r["l"] for r in df.select(lines("body").alias("l")).collect()]
    assert got == [["a", "b", "c", "", "d"], None, None, [""], ["x"]]


def test_observed_word_count_fills_counters(text):
    counts, counters = W.observed_word_count(text, "body")
    assert counts.count() == 18
    assert counters.get == {"A": 4, "E": 0, "I": 3, "O": 4, "U": 0, "ALL": 18}
