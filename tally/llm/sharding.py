"""Shards that follow a Hilbert curve through the metadata, for file pruning in several dimensions.

Every metadata column is cut into a few levels of near equal weight.  The
levels span a grid; a Hilbert curve visits its cells so that neighbours on the
curve are neighbours in the grid.  Rows are laid out along the curve and cut
into runs of equal row counts, so every shard covers a compact region and a
filter on any of the columns skips most shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4  # per dimension: 16 levels; 4 dimensions give at most 65,536 cells


def hilbert_index(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (0 to 2**bits - 1).

    From the highest bit down, every coordinate's bit flips or swaps the lower
    bits of the first axis; the Gray code of the result is the position.
    """
    axes = [column.astype(np.int64) for column in levels.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            flip = (axis >> bit) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(flip, axes[0] ^ low, axes[0] ^ swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(levels), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros(len(levels), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ turn) >> bit) & 1)
    return index


def _levels(rows: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Cut columns into levels: numbers at approximate quantiles, other values by hash."""
    kinds, levels = dict(rows.dtypes), 1 << bits
    numbers = [c for c in columns if kinds[c] in ("tinyint", "smallint", "int", "bigint", "float", "double") or kinds[c].startswith("decimal")]
    cuts = dict(zip(numbers, rows.select(*[F.col(c).cast("double") for c in numbers]).approxQuantile(
        numbers, [k / levels for k in range(1, levels)], 0.005), strict=True)) if numbers else {}
    out = []
    for c in columns:
        if c in cuts:
            parts = [F.when(F.col(c) > cut, 1).otherwise(0) for cut in cuts[c]]
            out.append(sum(parts, F.lit(0)))
        else:
            out.append(F.pmod(F.xxhash64(c), F.lit(levels)).cast("int"))
    return out


def assign_shards(rows: DataFrame, id_col: str, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Deal rows to `shards` shards along a Hilbert curve through `dimensions`; counts differ by at most one.

    Returns `rows` with the columns shard (0 to shards - 1), slot (position in
    the shard, from 0 without gaps) and cell (position on the curve).  Within
    a cell rows go by id; rows with equal or null ids go in any order.  Null
    metadata has the lowest level or a level of its own.  `bits` times the
    number of dimensions must stay at or below 16, which bounds the cells that
    are put in order in one task; only counts per cell go there.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("at most 16 bits over all dimensions")
    names = [f"_level{k}" for k in range(len(dimensions))]
    placed = rows.withColumns(dict(zip(names, _levels(rows, dimensions, bits), strict=True)))

    @F.pandas_udf("long")
    def position(*levels: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(levels), bits))

    cells = placed.groupBy(*names).agg(F.count("*").alias("_n")).withColumn("cell", position(*names))
    along = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = cells.select(*names, "cell", F.coalesce(F.sum("_n").over(along), F.lit(0)).alias("_before"),
                          F.sum("_n").over(everything).alias("_all"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*names).orderBy(id_col)) - 1
    numbered = placed.join(starts, names).withColumn("_rank", rank)
    return (numbered.withColumn("shard", F.expr(f"cast(_rank * {shards} div _all as int)"))
            .withColumn("slot", F.expr(f"_rank - (shard * _all + {shards - 1}) div {shards}"))
            .drop(*names, "_before", "_all", "_rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write rows with a shard column as Parquet, a folder per shard, sorted along the curve.

    Rows are dealt by ranges, so a large shard is written by several tasks.
    """
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
