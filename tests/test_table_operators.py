"""Loading rule, predicates, catalog parsing and reconciliation on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from tally.functions.predicates import filter_contains, filter_rows
from tally.sources.catalog import (ColumnDef, TableDef, catalog_tables, lookup_table, parse_catalog, register_tables,
                                   scan_table)
from tally.sources.delimited import classify_lines, load_table, read_delimited_files
from tally.sources.sinks import pipe_joined

PAIR = TableDef("pair", (ColumnDef("id", "int", True), ColumnDef("name", "string")))


def load(spark, lines):
    df = spark.createDataFrame([(i, "pair", s) for i, s in enumerate(lines)], "line_no int, target string, line string")
    return df


def test_loading_rule(spark):
    # made-up export lines: CR endings, blanks, out-of-range and malformed integers, quoted commas
    lines = ["1,\t pear \r", "", "-2147483648,", "2," + "x" * 130, "1.5,a", "2147483648,a",
             '3,"a,b"', "4", "5,last", "+5,plus", "  ,blank", "\x01 7 \x00,ctl"]
    got = [tuple(r) for r in load_table(load(spark, lines), PAIR).collect()]
    assert got == [(1, "pear"), (-2147483648, ""), (2, "x" * 128), (5, "last"), (5, "plus"), (7, "ctl")]
    reasons = [r["reason"] for r in classify_lines(load(spark, lines), {"pair": PAIR}).orderBy("line_no").collect()]
    assert reasons == [None, "blank", None, None, "bad_int", "bad_int", "field_count", "field_count",
                       None, None, "bad_int", None]


def test_export_prints_null_as_text(spark):
    df = spark.createDataFrame([(1, "pear"), (None, None)], "id int, name string")
    assert [r[0] for r in df.select(pipe_joined(df)).collect()] == ["1|pear", "null|null"]


@pytest.fixture(scope="module")
def people(spark):
    # made-up rows, including a literal percent sign, an empty name and a NULL row
    return spark.createDataFrame([(1, "apple"), (2, "Apple"), (3, "50%"), (4, ""), (None, None)],
                                 "id int, name string")


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_int_predicates(people):
    assert ids(filter_rows(people, "id", "LIKE", 2)) == [2]
    assert ids(filter_rows(people, "id", "!=", 2)) == [1, 3, 4]
    assert ids(filter_rows(people, "id", 4, 3)) == [3, 4]


def test_string_predicates(people):
    assert ids(filter_rows(people, "name", "<", "a")) == [2, 3, 4]
    assert ids(filter_contains(people, "name", "ppl")) == [1, 2]
    assert ids(filter_contains(people, "name", "%")) == [3]
    assert ids(filter_contains(people, "name", "")) == [1, 2, 3, 4]


def test_mixed_types_are_errors(people):
    with pytest.raises(TypeError):
        filter_rows(people, "id", "=", "2")
    with pytest.raises(TypeError):
        filter_rows(people, "name", "=", 2)
    with pytest.raises(KeyError):
        filter_rows(people, "missing", "=", 2)


def test_catalog_parsing(spark):
    lines = spark.createDataFrame([
        (1, "a (x int pk, y STRING)"), (2, "b (z Int)"), (3, "a (q string, r int pk)")], "line_no int, line string")
    tables = catalog_tables(lines)
    assert tables["a"].column_names == ["q", "r"] and tables["a"].key == ["r"]
    assert tables["b"].columns == (ColumnDef("z", "int", False),)


@pytest.mark.parametrize("bad", ["a (x float)", "a (x int key)", "a x int", "(x int)"])
def test_catalog_errors(spark, bad):
    lines = spark.createDataFrame([(1, bad)], "line_no int, line string")
    with pytest.raises(Exception):
        parse_catalog(lines).collect()


def test_unknown_table_fails_lookup(spark):
    with pytest.raises(AnalysisException):
        spark.table("no_such_table_anywhere").collect()


def test_read_delimited_files(spark, scratch):
    # a made-up export file: CRLF endings, a blank line, a bad integer, no final newline
    with open(f"{scratch}/pairs.csv", "wb") as f:
        f.write(b"1, pear\r\n\r\n2x,plum\r\n3,fig")
    accepted, rejected = read_delimited_files(spark, f"{scratch}/pairs.csv", PAIR)
    assert sorted(tuple(r) for r in accepted.collect()) == [(1, "pear"), (3, "fig")]
    assert [(r["line"], r["reason"]) for r in rejected.collect()] == [("2x,plum\r", "bad_int")]


def test_registered_tables_are_queryable_by_name(spark):
    lines = load(spark, ["1,pear", "2,plum"])
    register_tables(spark, {"pairs_for_test": load_table(lines, PAIR)})
    assert sorted(tuple(r) for r in scan_table(spark, "pairs_for_test", "p").select("p.id", "p.name").collect()) == \
        [(1, "pear"), (2, "plum")]
    with pytest.raises(KeyError):
        lookup_table(spark, {"pair": PAIR}, "nothing")


def test_rows_with_storage_position_point_at_their_rows(spark, sf001, scratch):
    import collections
    from urllib.parse import urlparse

    import pyarrow.parquet as pq

    from tally.plans import table_jobs

    rows = table_jobs.rows_with_storage_position(spark, sf001, out_dir=scratch).collect()
    assert len({(r["file"], r["row_index"]) for r in rows}) == len(rows)
    by_file = collections.defaultdict(list)
    for r in rows:
        by_file[r["file"]].append(r)
    for file, file_rows in by_file.items():
        stored = pq.read_table(urlparse(file).path).to_pylist()
        assert sorted(r["row_index"] for r in file_rows) == list(range(len(stored)))
        for r in file_rows:
            assert stored[r["row_index"]] == {c: r[c] for c in ("copy_id", "title", "shelf", "pages")}
    loaded = table_jobs.loaded(spark, sf001, "copies", 1).collect()
    assert collections.Counter(tuple(r) for r in loaded) == \
        collections.Counter((r["copy_id"], r["title"], r["shelf"], r["pages"]) for r in rows)


def test_loading_can_fail_on_malformed_lines(spark):
    assert load_table(load(spark, ["1,a", "", "2,b"]), PAIR, on_error="raise").count() == 2
    with pytest.raises(Exception, match="malformed line"):
        load_table(load(spark, ["1,a", "x,b"]), PAIR, on_error="raise").collect()
