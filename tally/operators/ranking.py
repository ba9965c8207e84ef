"""Total orders with consecutive ranks, and top-k lists.

`rank_rows` numbers every row of a total order without funnelling the data
through one task, which a window with no partition would do.  It
range-partitions on the order, sorts each partition, and takes each row's
position inside its partition from `monotonically_increasing_id` (partition id
in the high bits, position in the low 33 bits).  The per-partition row counts
(one row per partition, so their number is bounded by the partition count,
not by the data) give each partition's offset.  The numbered rows are
checkpointed first so the sampled range bounds are computed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def rank_rows(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """`df` plus `rank` (1-based position in `order`, which must be a total order).

    Rows come back in rank order, partition by partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranked = numbered.join(F.broadcast(offsets), part == F.col("_part"), "inner") \
        .withColumn(rank, F.col("_offset") + position + 1)
    return ranked.drop("_mid", "_part", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first `k` rows of a total order with rank 1..k (fewer if fewer rows).

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k followed by a
    merge of at most k rows per task, so only the winners meet in one place.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
