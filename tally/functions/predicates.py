"""One-column-against-a-constant predicates over typed tables.

Six comparisons plus LIKE.  Two rules differ from SQL:

* LIKE on an integer column means equality, and LIKE on a string column means
  plain substring containment: '%' and '_' are ordinary characters and an
  empty needle matches every non-NULL value.
* A NULL field never matches, not even for '!='.  Comparing against a constant
  of another type is an error, never a silent coercion.

Operators may also be given by their ordinal: 0 '=', 1 '>', 2 '<', 3 '<=',
4 '>=', 5 'LIKE', 6 '!='.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operator spellings by ordinal.
OPERATORS = ("=", ">", "<", "<=", ">=", "LIKE", "!=")


def _operator(op: str | int) -> str:
    if isinstance(op, int):
        if not 0 <= op < len(OPERATORS):
            raise ValueError(f"unknown operator ordinal {op}")
        return OPERATORS[op]
    name = op.strip().upper()
    if name == "<>":
        name = "!="
    if name not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    return name


def _field_type(df: DataFrame, name: str) -> T.DataType:
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    raise KeyError(f"no field {name!r} in {df.schema.simpleString()}")


def compare(df: DataFrame, field: str, op: str | int, value) -> Column:
    """Boolean column: `field` `op` `value`, never NULL (NULL fields give false)."""
    op = _operator(op)
    dtype = _field_type(df, field)
    col = F.col(field)
    if isinstance(dtype, T.IntegralType):
        if isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"field {field!r} is an integer; constant {value!r} is not")
        if op == "LIKE":
            op = "="
    elif isinstance(dtype, T.StringType):
        if not isinstance(value, str):
            raise TypeError(f"field {field!r} is a string; constant {value!r} is not")
        if op == "LIKE":
            return F.coalesce(F.contains(col, F.lit(value)), F.lit(False))
    else:
        raise TypeError(f"field {field!r} has unsupported type {dtype.simpleString()}")
    lit = F.lit(value)
    cond = {
        "=": col == lit,
        "!=": col != lit,
        ">": col > lit,
        ">=": col >= lit,
        "<": col < lit,
        "<=": col <= lit,
    }[op]
    return F.coalesce(cond, F.lit(False))


def filter_rows(df: DataFrame, field: str, op: str | int, value) -> DataFrame:
    """Rows whose `field` compares true against `value`; duplicates kept."""
    return df.where(compare(df, field, op, value))


def filter_contains(df: DataFrame, field: str, needle: str) -> DataFrame:
    """Rows whose string `field` contains `needle` literally (case-sensitive)."""
    return filter_rows(df, field, "LIKE", needle)
