"""Helpers comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import os

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `folder` registered as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            path = os.path.join(folder, f).replace("'", "''")
            con.execute(f'CREATE VIEW "{f[:-8]}" AS SELECT * FROM read_parquet(\'{path}\')')
    return con


def _norm(v):
    return round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame holds exactly the SQL's rows (as a multiset) under the same column names."""
    rel = con.sql(sql)
    assert df.columns == rel.columns
    got = as_multiset(df.collect())
    want = as_multiset(rel.fetchall())
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    assert got == want, f"only in Spark: {extra}; only in SQL: {missing}"
