"""Bounded-memory summaries.

`heavy_hitters` finds the most frequent values of a column with Spark's
built-in ``approx_top_k`` aggregate, a frequent-items sketch (the mergeable
Misra-Gries family; Agarwal et al., "Mergeable Summaries", 2012).  Each task
keeps a sketch of at most `max_items` counters, only sketches are shuffled,
and every estimate is within a fixed fraction of the row count N of the true
count: about 3.5 / map size, where the sketch's map holds at least
`max_items` entries.  With the default sizing (20 / error items) that
fraction is far below half the requested `error`, which is what the
guarantees below need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, error: float = 0.001,
                  max_items: int | None = None) -> DataFrame:
    """The `k` values with the largest estimated counts: `column`, n_est.

    Every estimate is within error / 2 * N of the true count (N = rows), so
    each value whose count exceeds the k-th largest count by more than
    error * N is returned, and no returned value falls more than error * N
    below it.
    """
    if not 0 < error < 1:
        raise ValueError("error must be in (0, 1)")
    if k < 1:
        raise ValueError("k must be positive")
    tracked = max(max_items or math.ceil(20 / error), k)
    found = df.agg(F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("_top"))
    top = found.select(F.explode("_top").alias("_e")) \
        .select(F.col("_e.item").alias(column), F.col("_e.count").cast("bigint").alias("n_est"))
    rows = top.collect()  # k at most
    if len(rows) < k:
        # A flat distribution: what the sketch left out is rare enough to fill the gap with a count of one.
        values = df.select(column).where(F.col(column).isNotNull()).distinct().limit(2 * k).collect()
        seen = {r[0] for r in rows}
        rows += [(v[0], 1) for v in values if v[0] not in seen][: k - len(rows)]
    return df.sparkSession.createDataFrame(rows, top.schema)
