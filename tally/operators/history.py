"""The full history of a table from its lines and removals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(lines: DataFrame, removals: DataFrame, key: str, at: str, order: str) -> DataFrame:
    """Which values each `key` had from when to when.

    lines: key, the values, the time `at` and `order`; removals: key and `at`.
    The latest event decides: a line gives its values, a removal ends them.  Of
    events at one time a removal wins, then the greatest `order`.  Returns key,
    the values, valid_from and valid_to (NULL if they still hold), one row per
    longest period with the same values.
    """
    values = [c for c in lines.columns if c not in (key, at, order)]
    events = lines.select(key, at, F.struct(F.lit(False).alias("removed"), order).alias("rank"), F.struct(*values).alias("state")) \
        .unionByName(removals.select(key, at, F.struct(F.lit(True).alias("removed"), F.lit(None).cast("long").alias(order)).alias("rank")),
                     allowMissingColumns=True)
    deciding = events.groupBy(key, at).agg(F.max(F.struct("rank", "state")).alias("last")).select(key, at, "last.state")
    by_time = Window.partitionBy(key).orderBy(at)
    changes = deciding.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = changes.withColumn("valid_to", F.lead(at).over(by_time)).where("state is not null")
    return periods.select(key, "state.*", F.col(at).alias("valid_from"), "valid_to")
