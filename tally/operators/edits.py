"""Pairing the rows that one delivery lost with rows of the next that are edits of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir


def _surplus(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Each distinct row with its copies in `expected` less those in `actual`, where these differ."""
    signed = expected.withColumn("copies", F.lit(1)).union(actual.withColumn("copies", F.lit(-1)))
    return signed.groupBy(*expected.columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def _same_key_pairs(sides: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(old, new, copies): edits that keep the key, taken one by one in order of the old and the new row.

    A pair that comes first for both of its rows is taken however the others
    fall out, so all such pairs are taken together, until none is left.
    """
    others = [c for c in columns if c != key]
    rest, taken = sides.select(F.struct(*columns).alias("row"), "copies").checkpoint(), None
    while True:
        old = rest.where("copies > 0").select(F.col("row").alias("old"), F.col("copies").alias("lost"))
        new = rest.where("copies < 0").select(F.col("row").alias("new"), (-F.col("copies")).alias("gained"))
        differing = sum((F.when(F.col("old")[c] != F.col("new")[c], 1).otherwise(0) for c in others), F.lit(0))
        pairs = old.join(new, F.col("old")[key] == F.col("new")[key]).where(differing == 1)
        first = (pairs.withColumn("first_new", F.min("new").over(Window.partitionBy("old")))
                 .withColumn("first_old", F.min("old").over(Window.partitionBy("new")))
                 .where("new = first_new and old = first_old")
                 .select("old", "new", F.least("lost", "gained").alias("copies")).checkpoint())
        if first.isEmpty():
            return first if taken is None else taken
        taken = first if taken is None else taken.union(first)
        used = first.select(F.col("old").alias("row"), (-F.col("copies")).alias("copies")).union(first.select("new", "copies"))
        # A row is lost or gained, never both, so its copies run towards zero.
        rest = rest.union(used).groupBy("row").agg(F.sum("copies").alias("copies")).where("copies <> 0").checkpoint()


def match_edits(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """One row per pair of a missing and an unexpected row that differ in one column.

    Returns the missing row's columns, `changed` (the differing column) and
    `new_value`.  All columns have one type and no NULLs.  Every row is in one
    pair at most.  Pairs with an equal `key` are taken first, then those whose
    key changed, each in order of the missing row, then of the unexpected one.
    """
    ensure_checkpoint_dir(expected.sparkSession)
    columns, others = expected.columns, [c for c in expected.columns if c != key]
    surplus = _surplus(expected, actual).checkpoint()
    kept = _same_key_pairs(surplus, key, columns)
    used = kept.select("old.*", (-F.col("copies")).alias("copies")).union(kept.select("new.*", "copies"))
    left = surplus.union(used).groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    # Rows that agree in all but the key can pair in any way, so the first lost copy takes the first one gained.
    copies = left.withColumn("side", F.signum("copies")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("copies").cast("int"))))
    place = F.row_number().over(Window.partitionBy("side", *others).orderBy(key, "copy"))
    placed = copies.select(*columns, "side", place.alias("place"))
    gained = placed.where("side < 0").select(*others, "place", F.col(key).alias("new_value"))
    moved = placed.where("side > 0").join(gained, [*others, "place"]).select(*columns, F.lit(key).alias("changed"), "new_value")

    changed = F.coalesce(*[F.when(F.col("old")[c] != F.col("new")[c], F.struct(F.lit(c).alias("changed"), F.col("new")[c].alias("new_value")))
                           for c in others])
    edited = kept.select("old.*", changed.alias("change"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")) \
        .select(*columns, "change.*")
    return edited.union(moved)
