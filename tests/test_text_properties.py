"""Tokenizers and line splitting agree with plain Python on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.functions.text import characters, delimiter_tokens, lines, tokens

# random text mixing delimiters, no-break and other Unicode spaces, accents and emoji
ALPHABET = st.sampled_from(list("ab Z.,\"'\t\n\r\f\u000b  ́é😀"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")


@SETTINGS
@given(texts=TEXTS)
def test_whitespace_tokens_match_python(spark, texts):
    got = [r[1] for r in _rows(spark, texts).select("i", tokens("t")).orderBy("i").collect()]
    assert got == [re.findall(r"[^ \t\n\r\f]+", t) for t in texts]


@SETTINGS
@given(texts=TEXTS, delims=st.text(alphabet=st.sampled_from(list(" .,\t]^-\\")), min_size=1, max_size=3))
def test_delimiter_tokens_match_python(spark, texts, delims):
    pattern = "[^" + re.escape(delims + "\r\n") + "]+"
    got = [r[1] for r in _rows(spark, texts).select("i", delimiter_tokens("t", delims)).orderBy("i").collect()]
    assert got == [re.findall(pattern, t) for t in texts]


@SETTINGS
@given(texts=TEXTS)
def test_lines_and_characters_match_python(spark, texts):
    rows = _rows(spark, texts).select("i", lines("t"), characters("t")).orderBy("i").collect()
    for t, (_, got_lines, got_chars) in zip(texts, rows):
        if t == "":
            assert got_lines is None
        else:
            parts = re.split("\r\n|\r|\n", t)
            if t[-1] in "\r\n":
                parts = parts[:-1]
            assert got_lines == parts
        assert got_chars == list(t)


INT_TEXTS = st.lists(st.text(alphabet=st.sampled_from(list("0123456789+-. xe\t\u0001٣")), max_size=14),
                     min_size=1, max_size=60)


@SETTINGS
@given(texts=INT_TEXTS)
def test_strict_int_and_trim_match_python(spark, texts):
    from tally.functions.delimited import strict_int, trim_low

    rows = _rows(spark, texts).select("i", strict_int("t"), trim_low("t")).orderBy("i").collect()
    low = "".join(chr(c) for c in range(0x21))
    for t, (_, got_int, got_trim) in zip(texts, rows):
        want = int(t) if re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) and -2**31 <= int(t) < 2**31 else None
        assert got_int == want
        assert got_trim == t.strip(low)
