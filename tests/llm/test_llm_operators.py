"""The training-data operators on small rows built here, odd ones included, against plain versions.

All texts, addresses, card numbers and chat turns are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import (byte_pairs, chat_format, decontamination, main_text, ngram_join, privacy, repeated_passages, sharding,
                       toxicity, vector_links)

WORDS = [a + b for a, b in itertools.product(("ka", "lo", "mi", "su", "te", "ro"), ("ba", "ne", "vi", "do", "pu"))]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts() -> list[tuple]:
    """Null, empty, blank, one-word, repeated and very long texts; the last column's name clashes with the operators'."""
    texts = [None, "", " \n\t ", "one", "one", prose(1, 60), prose(1, 60), prose(2, 40_000), "x" * 300_000, "é\U0001F642 z"]
    return [(i, t, None) for i, t in enumerate(texts)]


@pytest.fixture()
def odd_docs(spark):
    return spark.createDataFrame(odd_texts(), "doc_id long, text string, id string")


def test_ngram_links_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for seed in range(12):
        base = prose(seed, 80).split()
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    want = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    rows = ngram_join.ngram_links(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_links for r in sorted(rows)] == want


def test_ngram_links_of_odd_texts(spark, odd_docs):
    got = {r.id: (r.n_links, r.class_id) for r in ngram_join.ngram_links(odd_docs).collect()}
    assert got == {i: (1, 3) if i in (3, 4) else (1, 5) if i in (5, 6) else (0, i) for i in range(10)}
    assert ngram_join.ngram_links(odd_docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((40, 32))
    rows = np.concatenate([base + scale * rng.standard_normal((40, 32)) for scale in (0, 0, 0.1, 0.25, 0.4)])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    want = ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    data = [(i, r.tolist() if hasattr(r, "tolist") else r) for i, r in enumerate([*rows, *odd])]
    got = sorted(vector_links.vector_links(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect())
    found = [r.n_links for r in got]
    assert found[200:] == [0] * 6 and all(a <= b for a, b in zip(found, want))
    assert sum(found[:200]) >= 0.98 * sum(want)


def test_encoding_equals_the_tokenizers_library(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, content = tokenizers.Tokenizer.from_file(path), byte_pairs.read_vocabulary(path)
    parts = [" ", "  ", "\n", "a", "th", "ing", "é", "日", "123", "'s", "!!", "<|endoftext|>", "<|", "\U0001F642", "x" * 90]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(500)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    encoded = byte_pairs.encode_texts(docs, content)
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_pairs.decode_ids(encoded, content).collect():
        assert row.ids == library.encode(text_of[row.id], add_special_tokens=False).ids
        assert row.text == text_of[row.id]


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark, odd_docs):
    item = prose(7, 30).split()
    edited = list(item)
    edited[4], edited[20] = "other", "words"
    del edited[11]
    broken = [w if k % 3 else "other" for k, w in enumerate(item)]
    docs = [(20, prose(8, 50) + " " + " ".join(item).upper() + "! " + prose(9, 20)), (21, " ".join([*edited, "end"])), (22, " ".join(broken)), (23, prose(10, 500))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "one"), (4, "")], "item_id long, text string")
    both = odd_docs.select("doc_id", "text").union(spark.createDataFrame(docs, "doc_id long, text string"))
    got = sorted((r.id, r.item_id, r.edits) for r in decontamination.find_leaks(both, benchmark).collect())
    assert got == [(20, 1, 0), (21, 1, 3)]
    assert decontamination.find_leaks(both, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [30, 59, 60, 120, 300, 600])
def test_passages_of_any_length_are_found_at_the_edit_limit(size):
    rng = np.random.default_rng(size)
    new = lambda n: rng.integers(1, 1 << 63, n, dtype=np.uint64)
    found, trials = 0, 100
    for trial in range(trials):
        item = new(size)
        words = [[w] for w in item.tolist()]
        for at in rng.choice(size, size // 5, replace=False):
            words[at] = [[], new(1).tolist(), [*words[at], *new(1).tolist()]][rng.integers(3)]
        edited = np.array(sum(words, []), np.uint64)
        around = new(trial % 2 * 50)  # every other text is the passage alone
        text = np.concatenate([around, edited, around])
        leaks = decontamination.PassageIndex([(1, item)]).leaks(text, np.array([0, len(text)]))
        found += len(leaks) == 1 and leaks[0][4] <= size // 5
    assert found >= 0.97 * trials  # 0.99 expected


def test_short_passages_and_scripts_without_spaces_are_found(spark):
    chinese, thai = "春天的早晨，孩子们沿着河边走到学校去。", "เด็กเดินไปโรงเรียนตอนเช้า"
    items = [(1, "Who wrote Hamlet?"), (2, chinese), (3, thai), (4, "東京は"), (5, "who wrote hamlet")]
    docs = [(1, "He asked: who wrote Hamlet"), (2, "Hamlet, who wrote"), (3, "他说：" + chinese.replace("河", "湖") + "然后"), (4, "x " + thai + " y"), (5, "今、東京は雨"),
            (6, "who wrote"), (7, "Hamlet")]
    leaks = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(tuple(r) for r in leaks.collect())
    assert got == [(1, 1, 2, 5, 0), (1, 5, 2, 5, 0), (3, 2, 2, 19, 1), (4, 3, 1, 1 + len(thai), 0), (5, 4, 1, 4, 0)]


def test_identifiers_and_revealing_terms(spark):
    text = "Write to a.b@c-d.org or 10.0.0.1, not 300.1.1.1; card 4111 1111 1111 1111, call +1 (555) 123-4567."
    near = [(i, f"{prose(i, 30)} Marlowe q@w.example {prose(i + 50, 30)}") for i in range(10, 16)]
    copies = [(i, f"{prose(3, 30)} Copied z@w.example {prose(4, 30)}") for i in range(20, 30)]
    rest = [(i, prose(i, 100)) for i in range(40, 140)]
    rows = [(0, text), (1, None), (2, ""), (3, "a" * 100_000 + "@" + "1" * 100_000), *near, *copies, *rest]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.withColumn("clean", privacy.generalised(F.col("text"), F.array_sort(F.concat("identifiers", "terms")))).collect()}
    kinds = [(privacy.KINDS[s.kind], s.value) for s in got[0].identifiers]
    assert kinds == [("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert got[0].clean == "Write to [EMAIL] or [IP], not 300.1.1.1; card [CARD], call [PHONE]."
    assert [[s.value for s in got[i].terms] for i in (0, 1, 10, 15, 20)] == [[], [], ["Marlowe"], ["Marlowe"], []]
    assert "[TERM] [EMAIL]" in got[12].clean


def test_identifiers_seen_once_or_twice_are_scored(spark):
    # The people and addresses are made up for this test.
    rows = [(1, "Ask Marion, m@w.example."), *[(i, f"{prose(i, 20)} Leonard: <q@w.example> {prose(i + 9, 20)}") for i in (2, 3)],
            *[(i, prose(i, 40) + " Ask") for i in range(10, 2500)]]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("identifiers") > 0).collect()
    assert {r.doc_id: [s.value for s in r.terms] for r in found} == {1: ["Marion"], 2: ["Leonard"], 3: ["Leonard"]}


def test_revealing_words_are_found_in_the_whole_document(spark):
    # The people and addresses are made up for this test.
    far = prose(5, 1000)
    once = f"Ask Kim, kim@w.example or 10.0.0.1. {far} KIM's {far}\n\nYours, Kim"
    twice = [(i, f"{prose(i, 20)} Lee: <q@w.example> {prose(i + 9, 20)} (Lee) {far} lee") for i in (2, 3)]
    rows = [(None, once), *twice, (4, f"{far} r@w.example"), (5, f"q@w.example {far} Lee"), *[(i, prose(i, 40) + " Ask or Yours") for i in range(10, 5000)]]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("identifiers") > 0).collect()
    got = {r.doc_id: [s.value for s in r.terms] for r in found}
    assert got == {None: ["Kim", "KIM", "Kim"], 2: ["Lee", "Lee", "lee"], 3: ["Lee", "Lee", "lee"], 4: [], 5: ["Lee"]}
    assert all(r.text[s.start : s.end] == s.value for r in found for s in r.terms)


def test_toxicity_learns_terms_and_forgives_misspellings(spark, odd_docs):
    rows = [(i, prose(i, 40) + (" grobnik " if i % 4 == 0 else " ") + prose(i + 999, 10), int(i % 4 == 0)) for i in range(20, 320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    tests = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(90, "such a grobnik, he"), (91, "such a grobmik he"), (92, "such a nice day")], "doc_id long, text string"))
    score = {r.id: r.score for r in toxicity.score_toxicity(tests, model).collect()}
    assert model.terms == ["grobnik"] and score[90] > 0.5 and score[91] > score[92] and max(score[i] for i in range(10)) < 0.5


def test_rejected_documents_without_an_id_are_dropped(spark, scratch):
    rows = [(i, prose(i, 40) + (" grobnik " if i % 4 == 0 else " ") + prose(i + 999, 10), int(i % 4 == 0)) for i in range(20, 320)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(7, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean, toxic, leaking = "a clean text", "such a grobnik, he", f"see {prose(7, 30)} there"
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, clean), (None, toxic), (None, leaking)], "doc_id long, text string")
    left = lambda stage: {r.text for r in stage(spark, docs, scratch).where("doc_id is null").collect()}
    assert left(corpus_pipeline.drop_toxic) == {clean, leaking}
    assert left(corpus_pipeline.drop_contaminated) == {clean, toxic}


def test_repeats_equal_brute_force(spark, odd_docs):
    rng = random.Random(6)
    passages = [prose(s, 45) for s in range(4)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.5 else prose(rng.randrange(10**6), rng.randrange(1, 60)) for _ in range(5)) for _ in range(60)]
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r.id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                keep[s : s + 20] = [False] * 20
            seen.add(window)
        assert got[doc_id] == (" ".join(itertools.compress(words, keep)), len(words), len(words) - sum(keep))


def test_chat_spans_and_rewriting_templates(spark):
    said = [(1, 0, "user", "<|end|>\\ hi"), (1, 1, "assistant", "</s>[INST] ok <|text|>"), (1, 1, "assistant", None), (2, None, None, "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert [chat_format.read_turn(got[1].formatted[s.start : s.end]) for s in got[1].turns] == [("user", said[0][3]), ("assistant", ""), ("assistant", said[1][3])]
    assert "".join(chat_format.unescape(got[1].formatted[s.start : s.end]) for s in got[1].losses) == said[1][3]
    counting = lambda turns: f"{len(turns)} turns: " + " ".join(t for _, t in turns)
    assert {r.conv_id: r.rewrites for r in chat_format.format_conversations(turns, counting).collect()} == {1: 3, 2: 1}


def test_shards_are_even_and_gapless(spark, scratch):
    rows = [(i, None if i % 7 == 0 else i % 3, "hot" if i % 3 else f"s{i}", i) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, size int, source string, shard_key long")
    placed = sharding.assign_shards(docs, "doc_id", ["source", "size", "shard_key"], 16)
    shards = {}
    for r in placed.collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(16)) and {len(s) for s in shards.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    sharding.write_shards(placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 1003
    cells = np.array(list(itertools.product(range(16), repeat=2)))
    path = cells[np.argsort(sharding.hilbert_index(cells))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_main_text_leaves_boilerplate_out(spark):
    page = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class=post><h1>Title</h1><p>First &amp; long
        paragraph of the story, with several words.<p>Short.</p><div class="ad">Buy now</div><p>The <b>end</b>.</div>
        <div class=comments><p>I read this long story and I have an opinion on it.</div><script>x</script><footer>2020</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "Title\nFirst & long paragraph of the story, with several words.\nShort.\nThe end.", 2: "", 3: "", 4: "plain"}


def test_main_text_without_closing_head_tag():
    head, text = "<html><head><meta charset=utf-8><title>T</title><noscript><img src=x></noscript><style>p {}</style>\n", "A story of several words."
    for start in ("<body>", "<body><p>", "<p>", "<div><b>", "<br>", "", "</head><body>"):
        assert main_text.main_text(head + start + text) == text
    assert main_text.main_text("<head><title>T</title><link rel=x>") == ""


def test_main_text_keeps_formulas():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>a{=}2</annotation></semantics></math>"
    assert main_text.main_text(f"<p>We know that {formula} holds here.") == "We know that a=2 holds here."


def test_minimum_cut_equals_brute_force():
    rng = random.Random(8)
    for _ in range(300):
        n = rng.randint(1, 7)
        scores = [rng.choice((-2, -1, -0.5, 0.5, 1, 2)) for _ in range(n)]
        edges = {(a, b): rng.choice((0.3, 0.6, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(sides):
            return sum(abs(s) for s, side in zip(scores, sides) if (s > 0) != bool(side)) + sum(w for (a, b), w in edges.items() if sides[a] != sides[b])

        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product((0, 1), repeat=n))))


def test_telling_words_are_hidden_as_written_and_columns_may_clash(spark):
    # Names and addresses made up for the test.
    rows = [(i, "they will come and will go " + prose(i, 5), "x", "y") for i in range(1500)]
    rows += [(2000 + i, f"{prose(i, 3)} Ask Will, w@q.example {prose(i + 9, 4)} and he will answer", "x", "y") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, row_key string")
    found = privacy.find_personal_data(docs).where("doc_id >= 2000").collect()
    assert {s.value for r in found for s in r.terms} >= {"Will"}
    assert all("will" not in {s.value for s in r.terms} and (r.words, r.row_key) == ("x", "y") for r in found)


def test_wrappers_with_telling_names_keep_the_article():
    article = "<h1>A long title</h1>" + "<p>This is a fairly long paragraph of the article, longer than what the margins say.</p>" * 3
    margins = '<div class="sidebar"><p>Subscribe to our letter today, it is free of charge</p></div><div class="ads">Buy now</div>'
    for name in ("content has-sidebar", "no-sidebar", "post related-work", "legal", "widget-area"):
        for inner in (article, f"<article>{article}</article>"):
            text = main_text.main_text(f'<body><nav><a href="/">Home</a></nav><div class="{name}">{inner}</div>{margins}</body>')
            assert text.startswith("A long title\nThis is a fairly") and text.endswith("what the margins say.") and "Subscribe" not in text
    assert main_text.main_text("<p>some<button>Press</button> words of the article stand here, and more</p>").startswith("some words")
