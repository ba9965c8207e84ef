"""Near-duplicate vectors by collision counting on one-dimensional projections.

Every vector is projected onto many random lines.  Along one line, vectors at
a small angle land close together, so the number of lines on which a vector
falls into the window around another one tells near pairs from the rest.  Only
pairs whose count passes a limit calibrated for recall are verified, by cosine
in double precision.

Counting collisions for all pairs would grow with the square of the table.
So runs of lines are first cut into cells, and only vectors that share all
cells of some run meet; the number of lines per run grows with the logarithm
of the table and the number of runs is set so that a pair at the threshold
meets with probability `RECALL`.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.components import candidate_blocks, connected_components, first_meeting, pairs_in_bin, smallest_linked
from tally.llm.word_hashes import mix
from tally.llm.workers import releasing
from tally.session import ensure_checkpoint_dir

THRESHOLD = 0.95
RECALL = 0.995
CELL = 2.0  # cell width; projections of unit vectors have standard deviation 1
COUNTED_LINES = 64
BLOCK_ROWS = 128
STRAY_MATES = 0.05  # unrelated vectors that a vector meets over all runs, on average


def _same_cell(distance: float) -> float:
    """Chance that two unit vectors at `distance` share a randomly shifted cell of one line."""
    x = CELL / distance
    return erf(x / sqrt(2)) - sqrt(2 / pi) / x * (1 - exp(-x * x / 2))


def plan_runs(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """(lines per run, runs) for a table of `vectors` rows."""
    near, far = _same_cell(sqrt(2 - 2 * threshold)), _same_cell(sqrt(2))
    lines, runs = 1, 1
    while True:
        runs = ceil(log(1 - RECALL) / log(1 - near**lines))
        if vectors * runs * far**lines <= STRAY_MATES:
            return lines, runs
        lines += 1


def least_collisions(threshold: float = THRESHOLD) -> tuple[float, int]:
    """(half window, fewest collisions): a pair at the threshold collides that often with probability 0.9999."""
    half = 2 * sqrt(2 - 2 * threshold)
    hit, total = erf(2 / sqrt(2)), 0.0
    for k in range(COUNTED_LINES + 1):
        total += comb(COUNTED_LINES, k) * hit**k * (1 - hit) ** (COUNTED_LINES - k)
        if total > 1e-4:
            return half, k
    return half, COUNTED_LINES


def _unit_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, unit vectors) per vector length; vectors without a direction are left out."""
    lengths = np.array([0 if x is None else x for x in column.value_lengths().to_pylist()], dtype=np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(lengths)])
    for size in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == size)
        rows = values[first[at][:, None] + np.arange(size)]
        at, rows = at[np.isfinite(rows).all(axis=1)], rows[np.isfinite(rows).all(axis=1)]
        top = np.abs(rows).max(axis=1, initial=0)
        at, rows = at[top > 0], rows[top > 0] / top[top > 0, None]
        yield at, rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def _buckets(lines: int, runs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, unit in _unit_rows(batch.column("vector")):
                random = np.random.default_rng(unit.shape[1])
                keys = np.zeros((len(at), runs), dtype=np.uint64) + np.arange(runs, dtype=np.uint64) * np.uint64(4096) + np.uint64(unit.shape[1])
                for k in range(runs):
                    directions, shift = random.standard_normal((unit.shape[1], lines)), random.uniform(0, CELL, lines)
                    cells = np.floor((unit @ directions + shift) / CELL).astype(np.int64).view(np.uint64)
                    for one in cells.T:
                        keys[:, k] = mix(keys[:, k] * np.uint64(31) + one)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, runs, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), lists], names=["id", "buckets"])
    return run


def _compare(threshold: float):
    half, least = least_collisions(threshold)

    def run(table: pa.Table) -> pa.Table:
        ids, copies = (table.column(c).to_numpy() for c in ("id", "copies"))
        links, heads = np.zeros(len(ids), dtype=np.int64), ids.copy()
        left, right, _ = pairs_in_bin(table)
        for at, unit in _unit_rows(table.column("vector").combine_chunks()):
            lines = np.random.default_rng(unit.shape[1] + 1).standard_normal((unit.shape[1], COUNTED_LINES))
            places = unit @ lines
            place = np.full(len(ids), -1)
            place[at] = np.arange(len(at))
            a, b = place[left], place[right]
            a, b = a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
            counts = np.zeros(len(a), dtype=np.int64)
            for line in places.T:
                order = np.argsort(line)
                rank, ordered = np.empty_like(order), line[order]
                rank[order] = np.arange(len(order))
                first = np.searchsorted(ordered, line - half, side="left")
                last = np.searchsorted(ordered, line + half, side="right")
                counts += (rank[b] >= first[a]) & (rank[b] < last[a])
            a, b = a[counts >= least], b[counts >= least]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = at[a[near]], at[b[near]]
            new = first_meeting(table, a, b)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            heads = np.minimum(heads, smallest_linked(ids, a, b))
        linked = links > 0
        return pa.table({"id": ids[linked], "head": heads[linked], "links": links[linked]})
    return run


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors whose cosine similarity is at least `threshold`.

    Returns one row per row of `vectors`: (id, n_links, component_id): the
    number of other vectors linked directly, and the smallest id reachable by
    links, itself included.  Vectors that are null, empty or zero, or that hold
    null or non-finite components, link with nothing; so do vectors of
    different lengths.  Equal vectors are compared once and link with each
    other.  Ids are longs; rows repeated under one id count as one vector, and
    each of them is returned.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    # Equal vectors share a digest of their values; adding 0.0 turns -0.0 into 0.0.
    keyed = usable.withColumn("digest", F.sha2(F.concat_ws(",", F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string"))), 256))
    sets = keyed.groupBy("digest").agg(F.min("id").alias("rep"), F.countDistinct("id").alias("copies")).checkpoint()
    reps = sets.select(F.col("rep").alias("id"), "copies")
    lines, runs = plan_runs(max(2, sets.count()), threshold)
    entries = (rows.join(reps, "id").select("id", "vector")
               .mapInArrow(releasing(_buckets(lines, runs)), "id long, buckets array<long>")
               .dropDuplicates(["id"]).select("id", F.posexplode("buckets").alias("slot", "bucket")))
    tasks = candidate_blocks(entries, BLOCK_ROWS).join(reps, "id").join(rows, "id")
    found = tasks.groupBy("bin").applyInArrow(
        _compare(threshold), "id long, head long, links long").checkpoint()
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_set = (sets.join(links.withColumnRenamed("id", "rep"), "rep", "left")
              .join(classes.withColumnRenamed("id", "rep"), "rep", "left")
              .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    known = keyed.select("id", "digest").join(by_set, "digest").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return (rows.select("id").join(known, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
