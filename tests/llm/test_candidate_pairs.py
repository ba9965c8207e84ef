"""Which rows the similarity joins bring together: few where unrelated rows are alike, and each pair once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tally.llm import components, ngram_join, vector_links


def alike_vectors(rows: int, copies: int) -> np.ndarray:
    """Vectors with a mean cosine of one half; the last `copies` ones are near copies of the first."""
    rng = np.random.default_rng(rows)
    base = rng.standard_normal((rows, 64)) + rng.choice((-1, 1), 64)
    return np.concatenate([base, base[:copies] + 0.3 * rng.standard_normal((copies, 64))])


def test_chained_vectors_are_compared_by_bucket(spark):
    rows = alike_vectors(4000, 200)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.id: r.n_links for r in vector_links.vector_links(frame).collect()}
    found = np.array([got[i] for i in range(len(rows))])
    assert want.sum() >= 300 and (found <= want).all() and found.sum() >= 0.98 * want.sum()


def test_ids_that_share_a_bucket_count_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, slot, int(slot * 1000 + rng.integers(60))) for i in range(300) for slot in range(6)]
    rows += [(i, 7, 7000) for i in range(0, 300, 3)]
    shared = {}
    for i, _, bucket in rows:
        shared.setdefault(bucket, set()).add(i)
    want = {(a, b) for ids in shared.values() for a in ids for b in ids if a < b}
    blocks = components.candidate_blocks(spark.createDataFrame(rows, "id long, slot int, bucket long"), 16).toPandas()
    assert not blocks.whole.any() and blocks.groupby("bin").size().max() < 400
    got, met = [], 0
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("bucket", pa.int64())]))
    for _, part in blocks.groupby("bin"):
        shared_column = pa.array([[{"slot": s["slot"], "bucket": s["bucket"]} for s in x] for x in part.shared], kind)
        table = pa.Table.from_pandas(part.drop(columns="shared"), preserve_index=False).append_column("shared", shared_column)
        a, b, _ = components.pairs_in_bin(table)
        met += len(a)
        new, ids = components.first_meeting(table, a, b), part.id.to_numpy()
        got += [(min(x, y), max(x, y)) for x, y in zip(ids[a[new]].tolist(), ids[b[new]].tolist())]
    assert len(got) == len(set(got)) and set(got) == want and met < 300 * 299 / 2


def test_rows_repeated_under_one_id_keep_their_number(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other words")], "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_join.ngram_links(docs).collect()) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.01]), (3, [-1.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in vector_links.vector_links(vectors).collect()) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
