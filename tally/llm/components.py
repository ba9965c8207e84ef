"""Connected components of link tables, and blocks that bound how many rows of one cluster meet in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

KEYS = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (a, b); a component is named by its smallest id.

    Every pass lowers each label to the smallest one nearby and then jumps to
    that label's own label, so long chains take few passes.  Labels are
    checkpointed, so lost executors do not rerun earlier passes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:  # labels only ever fall, so an equal sum means no change
            return labels
        total = now
        near = both.join(labels.withColumnRenamed("id", "b"), "b").select(F.col("a").alias("id"), "component")
        low = near.union(labels).groupBy("id").agg(F.min("component").alias("component"))
        ahead = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = low.join(ahead, "component").select("id", F.least("component", "next").alias("component")).checkpoint()


def candidate_blocks(entries: DataFrame, block_rows: int) -> DataFrame:
    """Tasks that together bring every two ids sharing a bucket face to face.

    entries: (id, slot, bucket); an id has one bucket per slot, and buckets of
    different slots differ.  Ids linked through shared buckets form a cluster.
    Where most members share buckets, comparing the cluster as a whole is the
    least work.  Where unrelated ids are chained into a large cluster, each of
    its buckets is compared by itself instead, so only ids that share a bucket
    meet.  Groups of more than about `block_rows` ids are cut into parts, and
    every two parts meet in a task of their own.  Small tasks are packed into
    bins of some hundred rows.

    Returns (bin, id, whole, cluster, low, high, part, shared): a task is
    (whole, cluster, low, high); with low < high it compares part low with part
    high only.  `shared` holds the buckets that an id shares with others, for
    `pairs_in_bin` and `first_meeting`.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    buckets = entries.groupBy("bucket").agg(F.min("slot").alias("slot"), F.min("id").alias("head"), F.count("*").alias("n"),
                                            F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    # Of buckets with the same members, the first slot's is enough.
    buckets = buckets.groupBy("head", "n", "members").agg(F.min(F.struct("slot", "bucket")).alias("first")).select("head", "n", "first.bucket")
    shared = entries.join(buckets, "bucket").checkpoint()
    edges = shared.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b"))
    # An id's buckets have at most as many heads as it has buckets.  Linking the id to its smallest head, and that
    # head to the others, joins the same ids with far fewer links.
    stars = edges.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("b").alias("heads"))
    among_heads = stars.select(F.col("low").alias("a"), F.explode("heads").alias("b")).where("a <> b").distinct()
    clusters = connected_components(stars.select("a", F.col("low").alias("b")).union(among_heads))

    # Only clusters of more than block_rows ids need a choice.  Each is looked up under many keys, as one may hold most ids.
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
    # A bucket of n ids adds n once per id, which is about twice its pairs.
    by_bucket = shared.join(clusters, "id").groupBy("component").agg(F.sum(F.col("n").cast("double")).alias("apart"))
    large = (sizes.join(by_bucket, "component").withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(KEYS - 1))))
             .select("component", "key", "n", (F.col("n") * F.col("n").cast("double") <= F.col("apart")).alias("whole")))
    placed = (clusters.withColumn("key", F.pmod(F.xxhash64("id"), F.lit(KEYS)).cast("int")).join(large, ["component", "key"], "left")
              .select("id", F.coalesce("whole", F.lit(True)).alias("whole"), F.col("component").alias("cluster"), F.coalesce("n", F.lit(1)).alias("n"))
              .checkpoint())
    whole = placed.where("whole").withColumn("shared", F.lit(None).cast("array<struct<slot: int, bucket: long>>"))
    chained = shared.join(placed.where("not whole").select("id", "whole"), "id").select("id", "whole", "slot", "bucket", "n")
    known = chained.groupBy("id").agg(F.collect_list(F.struct("slot", "bucket")).alias("shared"))  # at most one per slot
    apart = chained.join(known, "id").select("id", "whole", F.col("bucket").alias("cluster"), "n", "shared")
    cut = (whole.union(apart).withColumn("parts", F.ceil(F.col("n") / block_rows))
           .withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("id", "whole", "cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "shared")
           .checkpoint())
    bins = cut.count() // (2 * block_rows) + 1
    return cut.withColumn("bin", F.pmod(F.xxhash64("whole", "cluster", "low", "high"), F.lit(bins)))


def pairs_in_bin(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, task): positions of the pairs that the tasks of one bin compare; rows repeated under one id count once."""
    ids, part, low, high = (table.column(c).to_numpy() for c in ("id", "part", "low", "high"))
    keys = [ids, high, low, table.column("cluster").to_numpy(), table.column("whole").to_numpy()]
    order = np.lexsort(keys)
    new_task = np.ones(len(order), dtype=bool)
    new_task[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[1:]], axis=0)
    once = new_task.copy()
    once[1:] |= ids[order][1:] != ids[order][:-1]
    order, new_task = order[once], new_task[once]
    bounds = np.append(np.flatnonzero(new_task), len(order))
    found = [(np.zeros(0, np.int64),) * 3]
    for task, (i, j) in enumerate(zip(bounds, bounds[1:])):
        rows = order[i:j]
        if low[rows[0]] == high[rows[0]]:
            a, b = np.triu_indices(len(rows), 1)
        else:
            a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(part[rows] == low[rows[0]]), np.flatnonzero(part[rows] == high[rows[0]]), indexing="ij"))
        found.append((rows[a], rows[b], np.full(len(a), task)))
    return tuple(np.concatenate(x) for x in zip(*found))


def first_meeting(table: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs count in their task: ids that share several buckets meet several times, and count in the first slot's."""
    column = table.column("shared").combine_chunks()
    lengths = np.array([n or 0 for n in column.value_lengths().to_pylist()], dtype=np.int64)
    values = column.flatten()
    slots, buckets = (values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    counts = table.column("whole").to_numpy()[a].copy()
    if not len(slots):
        return counts
    rows, cluster = np.repeat(np.arange(len(lengths)), lengths), table.column("cluster").to_numpy()
    width = int(slots.max()) + 1
    by_slot, filled = np.zeros((len(lengths), width), dtype=np.int64), np.zeros((len(lengths), width), dtype=bool)
    by_slot[rows, slots], filled[rows, slots] = buckets, True
    for i in range(0, len(a), 1 << 14):
        x, y = a[i : i + (1 << 14)], b[i : i + (1 << 14)]
        first = ((by_slot[x] == by_slot[y]) & filled[x] & filled[y]).argmax(axis=1)
        counts[i : i + (1 << 14)] |= by_slot[x, first] == cluster[x]
    return counts


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `ids` the smallest id that the links between positions a and b reach."""
    labels = ids.copy()
    while True:
        before = labels.copy()
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        if (labels == before).all():
            return labels
