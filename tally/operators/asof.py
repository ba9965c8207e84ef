"""As-of join: for each request, the newest version of its key that existed at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(requests: DataFrame, versions: DataFrame, key: list[str], at: str, order: str, values: list[str],
                  slot_seconds: int = 86_400) -> DataFrame:
    """`requests` plus the `values` of the newest row of `versions` with the same `key` and a time not after `at`.

    Both sides hold `key` and the timestamp `at`; of versions with the same time
    the greatest `order` counts.  The values are NULL where there is none, and
    for a NULL key or time.  Both sides are merged in order of time, carrying
    the last version along.  Time is cut into slots first, so the rows of a hot
    key are ordered by many tasks; from slot to slot only one version is carried.
    """
    slot = F.floor(F.unix_seconds(at) / slot_seconds).alias("_slot")
    place = [*key, "_slot"]
    known = versions.dropna(subset=[*key, at]).select(*key, slot, F.col(at).alias("_at"), F.struct(at, F.col(order).alias("_order"), *values).alias("_version"))
    asked = requests.select(*key, slot, F.col(at).alias("_at"), F.struct(*requests.columns).alias("_request"))
    in_slot = Window.partitionBy(*place).orderBy("_at", F.col("_request").isNotNull(), "_version").rowsBetween(Window.unboundedPreceding, 0)
    merged = known.unionByName(asked, allowMissingColumns=True) \
        .withColumn("_own", F.last("_version", ignorenulls=True).over(in_slot)).where("_request is not null")

    newest = known.groupBy(*place).agg(F.max("_version").alias("_version"))
    slots = newest.unionByName(asked.select(*place).distinct(), allowMissingColumns=True) \
        .groupBy(*place).agg(F.max("_version").alias("_version"))
    before = Window.partitionBy(*key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*place, F.last("_version", ignorenulls=True).over(before).alias("_carried")).where("_carried is not null")
    found = F.coalesce("_own", "_carried")
    return merged.join(carried, place, "left").select("_request.*", *[found[v].alias(v) for v in values])
