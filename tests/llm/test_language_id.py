"""Language identification: code lengths against a plain coder, and accuracy on held-out texts."""

from __future__ import annotations

from collections import defaultdict
from math import log2

import pytest

from tally.llm import language_id
from tally.llm.queries import document_languages
from tally.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, bits string, written int"
LEARNED = [(1, "the cat and the hat", "en", "", 0), (2, "le chat et la souris", "fr", "", 0), (3, None, "en", "", 0), (4, "the end", "en", "", 0),
           (5, "lost", None, "", 0), (6, "Élan vital", "fr", "", 0)]


def _plain_bits(text: str, learned: list[str]) -> float:
    """The code length by the definition: one context after another, an escape for each that doesn't know the byte."""
    seen: dict[bytes, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    pad = b"\n" * language_id.ORDER
    for known in learned:
        data = pad + known.lower().encode()
        for at in range(len(pad), len(data)):
            for k in range(language_id.ORDER + 1):
                seen[data[at - k : at]][data[at]] += 1
    data, bits = pad + text.lower().encode(), 0.0
    for at in range(len(pad), len(data)):
        for k in range(language_id.ORDER, -1, -1):
            counts = seen.get(data[at - k : at])
            if counts is None:
                continue
            total = sum(counts.values()) + len(counts)
            if data[at] in counts:
                bits -= log2(counts[data[at]] / total)
                break
            bits -= log2(len(counts) / total)
        else:
            bits += 8
    return bits


def test_code_lengths(spark):
    trees = language_id.learn_languages(spark.createDataFrame(LEARNED, SCHEMA))
    assert trees.languages == ["en", "fr"]
    texts = ["the hat", "la souris et le chat", "THE CHAT", "é", "zzz 日本", "the " * 40_000, "", None, "123 !", "the hat"]
    rows = [(i, text, None, "", 0) for i, text in enumerate(texts)] + [(None, "the", None, "", 0)]
    found = language_id.identify_languages(spark.createDataFrame(rows, SCHEMA), trees).collect()
    for row, (_, text, *_) in zip(found, rows, strict=True):
        if not text or text == "123 !":
            assert tuple(row)[1:] == ("und", 0.0, None)
            continue
        lengths = {lang: _plain_bits(text, [t for _, t, known, *_ in LEARNED if t and known == lang]) for lang in trees.languages}
        assert row["lang"] == min(lengths, key=lengths.get)
        assert row["bits"] == pytest.approx(min(lengths.values()))
        assert row["score"] == pytest.approx(1 / sum(2 ** max(-1000, min(lengths.values()) - n) for n in lengths.values()))


def test_nothing_learned_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    trees = language_id.learn_languages(none)
    row = language_id.identify_languages(spark.createDataFrame([(1, "text", None, "", 0)], SCHEMA), trees).first()
    assert tuple(row) == (1, "und", 0.0, None)
    assert language_id.identify_languages(none, trees).collect() == []


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, total = held.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.98 * total > 0
