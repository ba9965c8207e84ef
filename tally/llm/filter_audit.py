"""How document filters interact: what each removes in every possible order.

Spark reduces the documents to a contingency table: per part of the corpus, how
many fail each combination of filters.  Those few counts, as a tensor with one
axis of length two per filter, answer every question by contraction: along each
axis a step takes the documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COPY = "E"  # the filter that looks at other documents: it fails texts that a smaller id has already


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that judge a text alone.

    A: under 100 words; B: fewer than 80 % different words; C: more than 10 %
    capitals A-Z; D: a character of `#$%&*|`.  Words are runs of characters
    other than ASCII white space, case-sensitive.
    """
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def count_failures(docs: DataFrame, labels: DataFrame, failures: Callable[[Column], dict[str, Column]] = text_failures,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(part, failed, docs, good, toxic): documents per part and set of failed filters.

    Bit k of `failed` stands for filter k of `failures`, the bit after them for
    `COPY`.  good and toxic count the documents that `labels` marks with
    quality 1 and toxic 1.  Null texts and parts count as empty.  Rows that
    share an id are no copies of each other, and neither is a row without an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    conditions = failures(F.col("text"))
    failed = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions.values())), F.lit(0))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    judged = (rows.select("id", "part", F.sha2("text", 256).alias("digest"), failed.alias("failed"))
              .join(marks, "id", "left").fillna(0, ["good", "toxic"]).checkpoint())
    # The join on text and id meets one row per text, however many copies there are.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << len(conditions)).otherwise(0)
    return (judged.join(first, ["digest", "id"], "left")
            .groupBy("part", (F.col("failed") + copy).alias("failed"))
            .agg(F.count("*").alias("docs"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")))


def contract(counts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Sum tensors over their filter axes, weighted by each row of `selectors`.

    counts: (k, 2, ..., 2) with n filter axes; selectors: (steps, n, 2), rows of
    PASS, FAIL or ALL.  Returns (k, steps).
    """
    n = counts.ndim - 1
    operands = [counts, list(range(n + 1))]
    for axis in range(n):
        operands += [selectors[:, axis], [n + 1, axis + 1]]
    return np.einsum(*operands, [0, n + 1])


def audit_orders(counts: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """The outcome of every step of every order of the filters `names`.

    counts: documents, good ones and toxic ones, as (3, 2, ..., 2).
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    steps = [(order[:k], order[k]) for order in orders for k in range(n)]
    kept, removed, failing, only = (np.ones((len(steps), n, 2), np.int64) for _ in range(4))
    for at, (earlier, here) in enumerate(steps):
        kept[at, earlier] = removed[at, earlier] = PASS
        kept[at, here], only[at] = PASS, PASS
        removed[at, here] = failing[at, here] = only[at, here] = FAIL
    gone, good, toxic = contract(counts, removed)
    here = orders.ravel()
    return {
        "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": contract(counts[:1], kept)[0],
        "removed": gone,
        "redundant": contract(counts[:1], failing)[0] - gone,
        "unique_fails": contract(counts[:1], only)[0],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": np.array([gone[here == k].sum() for k in range(n)])[here],
    }


def audit_filters(failures: DataFrame, names: str = "ABCD" + COPY) -> DataFrame:
    """One row per part, order of the filters `names` and step in it, from the counts of `count_failures`.

    kept: documents left after the step; removed: taken by it; redundant:
    failing its filter but removed earlier; unique_fails: failing its filter
    only; good_lost, toxic_lost: labelled documents removed here; shapley: what
    the step's filter removes, summed over all orders.  A part has at most two
    to the number of filters counts; an empty corpus gives no rows.
    """
    shape = (3, *[2] * len(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                flat = np.zeros((3, 1 << len(names)), np.int64)
                for cell in cells:
                    flat[:, cell["failed"]] = cell["docs"], cell["good"], cell["toxic"]
                # In a C-ordered tensor the last axis is the lowest bit.
                counts = flat.reshape(shape).transpose(0, *range(len(names), 0, -1))
                audit = audit_orders(counts, names)
                yield pa.RecordBatch.from_pydict({"part": [part] * len(audit["step"]), **audit})

    cells = failures.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))
    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return cells.mapInArrow(run, f"part string, filter_order string, step int, {numbers}")
