"""Similarity join of texts on word n-grams: Jaccard similarity with Bayesian candidate pruning.

Texts are sets of word shingles.  Banded MinHash values propose clusters of
candidates.  Within a cluster, pairs are compared a few MinHash values at a
time; a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance.  What remains is
verified on the full shingle sets, so no reported link is below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import candidate_blocks, connected_components, first_meeting, pairs_in_bin, smallest_linked
from tally.llm.word_hashes import mix, shingles_of, slices, text_buffers, words_of
from tally.llm.workers import releasing
from tally.session import ensure_checkpoint_dir

WIDTH = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 32, 5  # two texts at similarity 0.8 share no band with probability 3e-6
TOLERANCE = 1e-6
STEP = 16
BLOCK_ROWS = 64

_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)


def min_hashes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of MinHash values for every non-empty run first[r]:first[r + 1]."""
    heads = first[:-1][np.diff(first) > 0]
    out = np.empty((len(heads), len(_FACTORS)), dtype=np.uint32)
    if len(heads):
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
            out[:, k] = np.minimum.reduceat(short * factor + shift, heads)
    return out


def least_matches(values: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values out of `values` that keep a pair.

    With a uniform prior, m matches in n leave a similarity of at least t with
    probability P(Binomial(n + 1, t) <= m).
    """
    total = 0.0
    for m in range(values + 1):
        total += comb(values + 1, m) * threshold**m * (1 - threshold) ** (values + 1 - m)
        if total >= tolerance:
            return m
    return values


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for i, j in slices(offsets, 1 << 18):
                shingles, first = shingles_of(words_of(data, offsets[i : j + 1]), width)
                full = np.diff(first) > 0
                if not full.any():
                    continue
                heads = first[:-1][full]
                hashes = min_hashes(shingles, first)
                bands = np.zeros((len(heads), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands + hashes[:, k::BAND_ROWS])
                # Equal sets have equal values; the set's own digest needs each shingle once.
                rows = np.repeat(np.arange(len(heads)), np.diff(first)[full])
                order = np.lexsort((shingles, rows))
                once = shingles[order]
                new = np.ones(len(once), dtype=bool)
                new[1:] = (once[1:] != once[:-1]) | (np.diff(rows) != 0)
                digests = [np.add.reduceat(np.where(new, x, np.uint64(0)), heads).view(np.int64)
                           for x in (mix(once + np.uint64(1)), mix(once ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
                keys = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(i, j - i).filter(pa.array(full)), pa.array(digests[0]), pa.array(digests[1]), keys],
                    names=["id", "set_a", "set_b", "bands"])
    return run


def shared_counts(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each two rows share, and how many each row has."""
    n = len(first) - 1
    _, column = np.unique(shingles, return_inverse=True)
    cells = np.unique(column * n + np.repeat(np.arange(n), np.diff(first)))
    column, row = np.divmod(cells, n)
    shared, width = np.zeros((n, n)), 8192
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (at, at + width))
        present = np.zeros((n, width), dtype=np.float32)
        present[row[i:j], column[i:j] - at] = 1
        shared += present @ present.T
    return shared, np.bincount(row, minlength=n)


def _compare(width: int, threshold: float):
    needed = {n: least_matches(n, threshold) for n in range(STEP, len(_FACTORS) + 1, STEP)}

    def run(table: pa.Table) -> pa.Table:
        ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
        data, offsets = text_buffers(table.column("text").combine_chunks())
        shingles, first = shingles_of(words_of(data, offsets), width)
        hashes = np.zeros((len(ids), len(_FACTORS)), dtype=np.uint32)
        hashes[np.diff(first) > 0] = min_hashes(shingles, first)
        a, b, task = pairs_in_bin(table)
        matches = np.zeros(len(a), dtype=np.int64)
        for n, least in needed.items():
            matches += (hashes[a, n - STEP : n] == hashes[b, n - STEP : n]).sum(axis=1)
            kept = matches >= least
            a, b, task, matches = a[kept], b[kept], task[kept], matches[kept]
        new = first_meeting(table, a, b)
        a, b, task = a[new], b[new], task[new]
        links, heads = np.zeros(len(ids), dtype=np.int64), ids.copy()
        bounds = np.append(np.flatnonzero(np.diff(task, prepend=-1)), len(task))
        for i, j in zip(bounds, bounds[1:]):  # the pairs that are left are verified task by task
            rows, places = np.unique(np.concatenate([a[i:j], b[i:j]]), return_inverse=True)
            x, y = places[: j - i], places[j - i :]
            sets = [shingles[first[r] : first[r + 1]] for r in rows]
            shared, sizes = shared_counts(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
            both = shared[x, y]
            alike = both >= threshold * (sizes[x] + sizes[y] - both) - 1e-9
            x, y = rows[x[alike]], rows[y[alike]]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            heads[rows] = np.minimum(heads[rows], smallest_linked(ids, x, y)[rows])
        linked = links > 0
        return pa.table({"id": ids[linked], "head": heads[linked], "links": links[linked]})
    return run


def ngram_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                width: int = WIDTH, threshold: float = THRESHOLD) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns one row per row of `docs`: (id, n_links, class_id).  n_links counts
    the other documents linked directly, class_id is the smallest id reachable
    by links, itself included.  Words are runs of non-white-space, as written.
    A text of fewer than `width` words has one shingle, all its words.  Null,
    empty and blank texts link with nothing, nor does a row with a null id,
    which keeps a null class.  Documents with equal shingle sets are compared
    once and count as linked with each other.  Ids are longs; rows repeated
    under one id count as one document, and each of them is returned.  Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = texts.where("id is not null").mapInArrow(
        releasing(_signatures(width)), "id long, set_a long, set_b long, bands array<long>").checkpoint()
    sets = signed.groupBy("set_a", "set_b").agg(
        F.min("id").alias("rep"), F.countDistinct("id").alias("copies")).checkpoint()
    reps = sets.select(F.col("rep").alias("id"), "copies")
    entries = signed.join(reps, "id").dropDuplicates(["id"]).select("id", F.posexplode("bands").alias("slot", "bucket"))
    tasks = candidate_blocks(entries, BLOCK_ROWS).join(reps, "id").join(texts, "id")
    found = tasks.groupBy("bin").applyInArrow(
        _compare(width, threshold), "id long, head long, links long").checkpoint()
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_set = (sets.join(links.withColumnRenamed("id", "rep"), "rep", "left")
              .join(classes.withColumnRenamed("id", "rep"), "rep", "left")
              .select("set_a", "set_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("class_id")))
    known = signed.select("id", "set_a", "set_b").join(by_set, ["set_a", "set_b"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("class_id").alias("class_id"))
    return (texts.select("id").join(known, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "id").alias("class_id")))
