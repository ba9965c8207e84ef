"""Finding the keys of tables and the columns that refer to them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ERROR = 0.05  # relative standard deviation of the estimated number of distinct values


def minimal_keys(rows: DataFrame, exceptions: float = 0.01) -> list[tuple[tuple[str, ...], int]]:
    """(columns, exceptions) of every minimal set of columns that identifies the rows.

    A set identifies them if at most the share `exceptions` of the rows repeats
    an earlier combination of its values.  Sets are tried by size, and none that
    contains a smaller key.  One pass estimates all sets of a size by sketches;
    only those that may be keys are counted exactly.
    """
    total, found = rows.count(), []
    for size in range(1, len(rows.columns) + 1 if total else 0):
        sets = [s for s in combinations(rows.columns, size) if not any(set(key) <= set(s) for key, _ in found)]
        if not sets:
            break
        # Rows are hashed, so that a set of columns is one value; NULL is a value like others.
        about = rows.agg(*[F.approx_count_distinct(F.xxhash64(*s), SKETCH_ERROR) for s in sets]).first()
        likely = [s for s, n in zip(sets, about, strict=True) if n * (1 + 6 * SKETCH_ERROR) >= (1 - exceptions) * total]
        if likely:
            distinct = rows.agg(*[F.count_distinct(F.struct(*s)) for s in likely]).first()
            found += [(s, total - n) for s, n in zip(likely, distinct, strict=True) if total - n <= exceptions * total]
    return found


def contained_columns(tables: dict[str, DataFrame], keys: dict[str, list[str]], dangling: float = 0.05) -> DataFrame:
    """Columns whose values nearly all occur in a key column of the same type.

    keys: the key columns of each table.  Returns (table_name, column_name,
    key_table, key_column, distinct_values, dangling_values, dangling_rows), where
    at most the share `dangling` of the distinct values is missing from the key.
    All columns are reduced to their distinct values together, and every value
    is looked up once, whatever the number of column pairs.
    """
    columns = None
    for name, rows in tables.items():
        values = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("type"), F.col(c).cast("string").alias("value"))
            for c, kind in rows.dtypes]))
        one = rows.select(F.lit(name).alias("table_name"), values.alias("v")).select("table_name", "v.*")
        columns = one if columns is None else columns.union(one)
    counted = columns.where("value is not null").groupBy("table_name", "column_name", "type", "value").agg(F.count("*").alias("rows"))
    is_key = F.array_contains(F.array(*[F.lit(f"{t}.{c}") for t, some in keys.items() for c in some] or [F.lit("")]),
                              F.concat_ws(".", "table_name", "column_name"))
    # A value has one row per column that holds it, so what meets here is bounded by the number of columns.
    place = F.struct("table_name", "column_name")
    holders = counted.where(is_key).groupBy("type", "value").agg(F.collect_list(place).alias("holders"))
    matched = counted.join(holders, ["type", "value"]).select("table_name", "column_name", "rows", F.explode("holders").alias("key")) \
        .groupBy("table_name", "column_name", "key").agg(F.count("*").alias("known_values"), F.sum("rows").alias("known_rows"))
    sizes = counted.groupBy("table_name", "column_name").agg(F.count("*").alias("distinct_values"), F.sum("rows").alias("all_rows"))
    missing = F.col("distinct_values") - F.col("known_values")
    return matched.join(sizes, ["table_name", "column_name"]).where(place != F.col("key")).where(missing <= dangling * F.col("distinct_values")) \
        .select("table_name", "column_name", F.col("key.table_name").alias("key_table"), F.col("key.column_name").alias("key_column"),
                "distinct_values", missing.alias("dangling_values"), (F.col("all_rows") - F.col("known_rows")).alias("dangling_rows"))
