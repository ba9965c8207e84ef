"""Table catalog: declared names, columns, types and keys.

A catalog line reads ``name (column type [pk], column type [pk], ...)`` with
types ``int`` or ``string`` in any case.  Parsing runs as a Spark job over the
catalog text, so malformed lines fail the job with the offending line in the
message.  The parsed catalog is a small metadata table; `catalog_tables`
brings it to the driver because schemas must be known
when plans are built.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Declared type names and the Spark types they load as.
TYPES = {"int": T.IntegerType(), "string": T.StringType()}


@dataclass(frozen=True)
class ColumnDef:
    name: str
    type: str
    primary_key: bool = False


@dataclass(frozen=True)
class TableDef:
    name: str
    columns: tuple[ColumnDef, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, TYPES[c.type], True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.primary_key]


def _fail(message: str, line) -> F.Column:
    return F.raise_error(F.concat(F.lit(message + ": "), line))


def declared_columns(catalog_lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Every column declaration of every catalog line: line_no, table_name, position,
    column_name, col_type, primary_key.  Errors raise when the result is computed."""
    text = F.col(line)
    shape_ok = text.rlike("\\A[^()]*\\([^()]*\\)[ \\t]*\\z")
    name = F.trim(F.substring_index(text, "(", 1))
    body = F.regexp_extract(text, "\\(([^()]*)\\)", 1)
    parsed = catalog_lines.select(
        F.col(line_no).alias("line_no"),
        text.alias("line"),
        F.when(shape_ok & (name != ""), name).otherwise(_fail("malformed catalog line", text)).alias("table_name"),
        F.posexplode(F.split(body, ",", -1)).alias("pos", "piece"),
    )
    parts = F.split(F.trim(F.col("piece")), " ", -1)
    n_parts = F.size(parts)
    col_type = F.lower(F.get(parts, 1))
    note = F.get(parts, 2)
    return parsed.select(
        "line_no", "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.when((n_parts >= 2) & (n_parts <= 3) & (F.get(parts, 0) != ""), F.get(parts, 0))
        .otherwise(_fail("malformed column declaration", F.col("line"))).alias("column_name"),
        F.when(col_type.isin(list(TYPES)), col_type)
        .otherwise(_fail("unknown column type", F.col("line"))).alias("col_type"),
        F.when(n_parts == 2, F.lit(False)).when(note == "pk", F.lit(True))
        .otherwise(_fail("unknown column annotation", F.col("line"))).alias("primary_key"),
    )


def parse_catalog(catalog_lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """One row per declared column: table_name, position, column_name, col_type, primary_key.

    A later line (higher `line_no`) declaring the same table name replaces the
    earlier one.  Names are case-sensitive; types are reported lower-case.
    Unknown types, unknown annotations and malformed lines raise when the
    result is computed.
    """
    columns = declared_columns(catalog_lines, line_no, line)
    latest = F.max("line_no").over(Window.partitionBy("table_name"))
    return (columns.withColumn("latest", latest)
            .where(F.col("line_no") == F.col("latest"))
            .select("table_name", "position", "column_name", "col_type", "primary_key"))


def catalog_tables(catalog_lines: DataFrame) -> dict[str, TableDef]:
    """Parse the catalog and return its tables by name (driver-side metadata).

    The declarations are few, so the "later line wins" rule is applied here
    rather than with a shuffle.
    """
    rows = declared_columns(catalog_lines).collect()
    latest: dict[str, int] = {}
    for r in rows:
        latest[r["table_name"]] = max(latest.get(r["table_name"], r["line_no"]), r["line_no"])
    grouped: dict[str, list] = {}
    for r in rows:
        if r["line_no"] == latest[r["table_name"]]:
            grouped.setdefault(r["table_name"], []).append(r)
    tables = {}
    for name, cols in grouped.items():
        cols.sort(key=lambda r: r["position"])
        names = [c["column_name"] for c in cols]
        if len(set(names)) != len(names):
            raise ValueError(f"table {name!r} declares a column twice: {names}")
        tables[name] = TableDef(name, tuple(ColumnDef(c["column_name"], c["col_type"], c["primary_key"])
                                            for c in cols))
    return tables


def view_name(name: str, names: Iterable[str]) -> str:
    """The view that holds table `name` among `names`.

    Spark's views ignore case, so of names that differ only in case all but
    the first in order get a suffix.
    """
    alike = sorted(n for n in names if n.lower() == name.lower())
    return name if name == alike[0] else f"{name}__{alike.index(name)}"


def plain_table(name: str, fields: int, types: str | None = None) -> TableDef:
    """A table of columns c0, c1, ... without a key; `types` lists one type per field, by default all are int."""
    kinds = ["int"] * fields if types is None else types.lower().split(",")
    if fields < 1 or len(kinds) != fields:
        raise ValueError(f"{len(kinds)} types for {fields} fields")
    if unknown := set(kinds) - set(TYPES):
        raise ValueError(f"unknown types: {sorted(unknown)}")
    return TableDef(name, tuple(ColumnDef(f"c{i}", kind) for i, kind in enumerate(kinds)))


def register_tables(spark: SparkSession, tables: dict[str, DataFrame], names: Iterable[str] | None = None) -> None:
    """Make each table queryable by name (see `view_name`); a name reused replaces the binding.

    `names` are all names of the catalog if `tables` holds only some of its tables.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(view_name(name, names or tables))


def scan_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    """Every row of the registered table `name`, columns qualified by `alias` (default: the name)."""
    return spark.table(name).alias(alias or name)


def lookup_table(spark: SparkSession, catalog: dict[str, TableDef], name: str) -> DataFrame:
    """The registered table `name`; unknown names fail."""
    if name not in catalog:
        raise KeyError(f"no table named {name!r} in the catalog")
    return spark.table(view_name(name, catalog))
