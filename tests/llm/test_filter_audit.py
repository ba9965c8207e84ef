"""The filter audit against filters applied one after another in plain Python."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from tally.llm import filter_audit

DOCS = "doc_id long, text string, lang string, failed string, digest string"
LABELS = "doc_id long, quality int, toxic int"


def _failures(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": re.search(r"[#$%&*|]", text) is not None,
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": copy}
    return {name for name, fails in tests.items() if fails}


def test_every_step_of_every_order(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", "  \n", long, long, long + " #", "SHOUT " * 200, long.upper(), "a b c\x0b d", "w " * 150, long, "100% one", "x" * 100_000]
    rows = [(i, text, (None, "", "en", "de")[i % 4], "clashing", "columns") for i, text in enumerate(texts)]
    labels = [(i, i % 2, (i + 1) % 2) for i in range(0, 11, 2)] + [(4, 1, 0), (99, 1, 1)]
    good, toxic = ({i for i, *marks in labels if marks[k]} for k in (0, 1))
    counts = filter_audit.count_failures(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(counts).collect()}

    expected, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        members = [(r[0], _failures(r[1] or "", any((r[1] or "") == (o or "") for o in texts[: r[0]]))) for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in members) - len(gone), sum(f == {name} for _, f in members),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert found == {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


def test_rows_without_an_own_id_and_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    rows = [(1, "same", "en", "", ""), (1, "same", "en", "", ""), (None, "same", "en", "", ""), (2, "same", "en", "", "")]
    counts = filter_audit.count_failures(spark.createDataFrame(rows, DOCS), labels)
    copies = sum(r["docs"] for r in counts.collect() if r["failed"] & 16)
    assert copies == 1  # only the row with id 2 has a smaller id before it
    none = filter_audit.count_failures(spark.createDataFrame([], DOCS), labels)
    assert filter_audit.audit_filters(none).collect() == []


@pytest.mark.parametrize("names", ["A", "ABC"])
def test_fewer_filters(spark, names):
    cells = [("en", k, k + 1, 0, 0) for k in range(1 << len(names))]
    audit = filter_audit.audit_filters(spark.createDataFrame(cells, "part string, failed int, docs long, good long, toxic long"), names)
    last = {r["kept"] for r in audit.collect() if r["step"] == len(names)}
    assert last == {1}
