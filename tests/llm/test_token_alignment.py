"""Aligned tokens against a plain merge of the two tokenizers' own output."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tally.llm import token_alignment
from tally.llm.queries import PIECES_FILE, VOCABULARY_FILE

# Texts made up for the test: control strings, odd white space, scripts without spaces, and the sign that stands for a space.
TEXTS = [None, "", " ", "a", "Hello world, it's 12.5 % more.", "two  spaces   three\n\n  lines\t end ", "</s> <|endoftext|> <unk> <0x41>",
         "日本語のテキスト。 emoji 👩‍👩‍👧 done", "sign ▁ of a space", "no break", "ab " * 3000 + "x" * 5000, "a", " lead", "trail \n "]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    with open(_path(VOCABULARY_FILE), encoding="utf-8") as a, open(_path(PIECES_FILE), "rb") as b:
        return a.read(), b.read()


def _expected(text: str | None) -> tuple[list[int], list[int], list[tuple[int, int]]]:
    """Ids of both tokenizers, and the numbers of tokens up to each cut."""
    a_tokens, b_tokens = Tokenizer.from_file(_path(VOCABULARY_FILE)), sentencepiece.SentencePieceProcessor(model_file=_path(PIECES_FILE))
    a_tokens.encode_special_tokens = True
    if not text or "▁" in text:
        return [], [], []
    a, b = a_tokens.encode(" " + text, add_special_tokens=False), b_tokens.encode(text)
    own_a, own_b = a.ids, b
    ends = []
    for parts in ([len(a_tokens.id_to_token(i)) for i in own_a],
                  [1 if b_tokens.is_byte(i) else len(b_tokens.id_to_piece(i).replace("▁", " ").encode()) for i in own_b]):
        ends.append({int(end): k for k, end in enumerate(np.cumsum(parts), 1)})
    return own_a, own_b, [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]


def test_groups_links_and_counts(spark, files):
    rows = [(i, text, "clashing", 1) for i, text in enumerate(TEXTS)] + [(None, "a", "", 1), (3, "a", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a_tokens string, id int")
    aligned = token_alignment.align_tokens(docs, *files).checkpoint()
    expected = [_expected(text) for _, text, *_ in rows]
    found = aligned.collect()
    for row, (a, b, cuts) in zip(found, expected, strict=True):
        for tokens, ids, ends in ((row["a_tokens"], a, [i for i, _ in cuts]), (row["b_tokens"], b, [j for _, j in cuts])):
            assert [t if t >= 0 else -1 - t for t in tokens] == ids
            assert [k for k, t in enumerate(tokens, 1) if t < 0] == ends

    links = Counter((a[i - 1], b[j - 1]) for a, b, cuts in expected for i, j in cuts)
    counts = token_alignment.link_counts(aligned)
    assert {(r["a_id"], r["b_id"]): r["links"] for r in counts.collect()} == links
    top = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    for row, (a, b, cuts) in zip(token_alignment.describe_links(aligned, counts).collect(), expected, strict=True):
        mine = [(a[i - 1], b[j - 1]) for i, j in cuts]
        groups = [f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *cuts], cuts)]
        assert tuple(row)[1:] == (len(a), len(b), len(cuts), len(cuts), sum(links[p] == top[p[1]] for p in mine),
                                  sum(links[p] for p in mine), ";".join(groups))


def test_empty_table(spark, files):
    aligned = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert token_alignment.describe_links(aligned, token_alignment.link_counts(aligned)).collect() == []
