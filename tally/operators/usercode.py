"""Running user code over distributed data.

* `pipe_program` feeds one text column, a line per row, to an external
  program on every partition and turns the lines it prints into rows.  The
  program files are shipped to every worker with ``SparkContext.addFile``;
  a program that exits non-zero fails the task (and, after retries, the job),
  so programs must be safe to run again on the same input.
* `flat_map_rows` runs a Python function that turns each row into zero or
  more rows, with job parameters passed by closure.
* `reduce_groups` folds all values of one key with a Python function, after
  an optional local pre-fold per Arrow batch.  Groups reach the fold as a
  stream of value chunks from a key-sorted partition, so a key with many
  values never has to fit in memory at once; the pre-fold keeps a hot key
  from dominating one task.

All three exchange data with Python in Arrow batches (`mapInArrow`), never row by row through pickled objects.
"""

from __future__ import annotations

import os
import subprocess
import threading
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

PROGRAM_DIR = os.path.join(os.path.dirname(__file__), "programs")

# Example programs shipped with the package: a word-count mapper and reducer
# speaking ``word<TAB>count`` lines on stdin and stdout.
WORD_COUNT_MAP = os.path.join(PROGRAM_DIR, "word_count_map.py")
WORD_COUNT_REDUCE = os.path.join(PROGRAM_DIR, "word_count_reduce.py")

_OUTPUT_BATCH = 8192


def ship_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Ship local files to every worker; returns their names for `pipe_program`.

    Adding a path that was already added is harmless.
    """
    names = []
    for p in paths:
        spark.sparkContext.addFile(p)
        names.append(os.path.basename(p))
    return names


def _run_program(command: list[str], shipped: list[str], batches: Iterator[list[str]]) -> Iterator[list[str]]:
    """Run `command` fed with the lines of `batches`; yield its stdout in lists of lines.

    Input and output move in blocks, not line by line.  Raises when the
    program exits non-zero.
    """
    argv = [SparkFiles.get(a) if a in shipped else a for a in command]
    proc = subprocess.Popen(argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE, stderr=subprocess.PIPE)
    errors: list[BaseException] = []

    def feed() -> None:
        try:
            for lines in batches:
                if lines:
                    proc.stdin.write(("\n".join(lines) + "\n").encode("utf-8"))
        except BrokenPipeError:
            pass
        except BaseException as exc:
            errors.append(exc)
        finally:
            try:
                proc.stdin.close()
            except BrokenPipeError:
                pass

    stderr_tail = bytearray()

    def drain_stderr() -> None:
        for chunk in iter(lambda: proc.stderr.read1(1 << 16), b""):
            stderr_tail.extend(chunk)
            del stderr_tail[:-8192]

    writer = threading.Thread(target=feed, daemon=True)
    reader = threading.Thread(target=drain_stderr, daemon=True)
    writer.start()
    reader.start()
    pending = b""
    while True:
        chunk = proc.stdout.read1(1 << 20)
        if not chunk:
            break
        pending += chunk
        complete, sep, pending = pending.rpartition(b"\n")
        if sep:
            yield complete.decode("utf-8").split("\n")
    if pending:
        yield [pending.decode("utf-8")]
    writer.join()
    code = proc.wait()
    reader.join()
    stderr = bytes(stderr_tail).decode("utf-8", "replace")
    if errors:
        raise errors[0]
    if code != 0:
        raise RuntimeError(f"program {command!r} exited with code {code}: {stderr[-2000:]}")


def pipe_program(df: DataFrame, column: str, command: list[str], files: Iterable[str] = ()) -> DataFrame:
    """Lines printed by `command` fed with `column` (one line per row), as column `line`.

    `files` are local program files shipped to every worker; an argument of
    `command` equal to a shipped file's name is replaced by its worker path.
    NULL values are skipped.  The program runs once per partition, reading
    the partition's values on stdin while its output streams back.
    """
    shipped = ship_files(df.sparkSession, files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = ([v for v in b.column(0).to_pylist() if v is not None] for b in batches)
        for lines in _run_program(command, shipped, inputs):
            if lines:
                yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=["line"])

    return df.select(F.col(column).cast("string")).mapInArrow(run, "line string")


def split_key_value(lines: DataFrame, line: str = "line", key: str = "key", value: str = "value") -> DataFrame:
    """Parse ``key<TAB>value`` lines (split at the first tab; no tab means no value)."""
    has_tab = F.col(line).contains("\t")
    return lines.select(
        F.substring_index(F.col(line), "\t", 1).alias(key),
        F.when(has_tab, F.regexp_extract(F.col(line), "(?s)\\A[^\\t]*\\t(.*)\\z", 1)).alias(value),
    )


def kv_lines(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key<TAB>value`` text lines (column `line`) for feeding a program."""
    return df.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("line"))


def pipe_map_reduce(lines: DataFrame, column: str, map_command: list[str], reduce_command: list[str],
                    files: Iterable[str] = (), combine: bool = False) -> DataFrame:
    """(key, value) from a streaming-style map program and reduce program.

    The map program's ``key<TAB>value`` output is grouped and sorted by key
    before the reduce program sees it.  With `combine`, the reduce program
    also runs on each map partition's sorted output first (it must then be
    associative, as a sum is), so a very common key reaches the shuffle as
    one line per partition.
    """
    files = list(files)
    mapped = split_key_value(pipe_program(lines, column, map_command, files))
    if combine:
        local = kv_lines(mapped.sortWithinPartitions("key"))
        mapped = split_key_value(pipe_program(local, "line", reduce_command, files))
    grouped = kv_lines(mapped.repartition("key").sortWithinPartitions("key"))
    return split_key_value(pipe_program(grouped, "line", reduce_command, files))


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, **params) -> DataFrame:
    """Rows produced by ``fn(row, **params)`` for every input row (zero or more each).

    `row` is a dict of the input columns; `fn` yields tuples matching `schema`.
    """
    out = _arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _row_batches((row for record in batch.to_pylist() for row in fn(record, **params)), out)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _row_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size, made while the rows arrive."""
    rows = iter(rows)
    while part := list(islice(rows, _OUTPUT_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)


def _key_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(key, values) pieces of key-sorted batches, in order; values are numpy arrays, of objects if some are NULL."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, values = batch.column(0), batch.column(1)
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
        for s, e in zip(bounds, bounds[1:]):
            part = values.slice(s, e - s)
            if part.null_count:
                chunk = np.empty(len(part), dtype=object)
                chunk[:] = part.to_pylist()
            else:
                chunk = part.to_numpy(zero_copy_only=False)
            yield keys[s].as_py(), chunk


def _fold_sorted(fn: Callable, schema: pa.Schema) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pieces = _key_runs(batches)
        pending = next(pieces, None)
        while pending is not None:
            key, first = pending
            following: list = [None]

            def values(key=key, first=first, following=following) -> Iterator[np.ndarray]:
                yield first
                for k, chunk in pieces:
                    if k != key:
                        following[0] = (k, chunk)
                        return
                    yield chunk

            chunks = values()
            yield from fn(key, chunks)
            for _ in chunks:
                pass
            pending = following[0]

    return lambda batches: _row_batches(rows(batches), schema)


# Combiners that fold a batch per key in one vectorized call.
VECTOR_COMBINERS = ("sum", "min", "max")


def _fold_batches(combine: Callable | str, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if isinstance(combine, str):
                folded = table.group_by("key").aggregate([("value", combine)]).select(["key", f"value_{combine}"])
                yield from folded.rename_columns(["key", "value"]).cast(schema).to_batches()
                continue
            ordered = table.sort_by("key").combine_chunks().to_batches()
            yield from _row_batches((row for key, values in _key_runs(ordered) for row in combine(key, iter([values]))), schema)
    return run


def reduce_groups(df: DataFrame, key: str, value: str, fn: Callable[..., Iterable[tuple]], schema: str,
                  combine: Callable[..., Iterable[tuple]] | str | None = None) -> DataFrame:
    """Rows from ``fn(key, chunks)`` for every distinct key; `chunks` iterates numpy arrays of values.

    `combine` pre-folds the values of each Arrow batch per key before the
    shuffle, as a map-side combiner would: either a function
    ``combine(key, chunks)`` yielding (key, value) tuples of the input types,
    or the name of a vectorized fold ('sum', 'min' or 'max').  `fn` then
    sees the pre-folded values, so it must accept them in place of raw ones.
    """
    if isinstance(combine, str) and combine not in VECTOR_COMBINERS:
        raise ValueError(f"combine must be a function or one of {VECTOR_COMBINERS}")
    data = df.select(F.col(key).alias("key"), F.col(value).alias("value"))
    if combine is not None:
        data = data.mapInArrow(_fold_batches(combine, to_arrow_schema(data.schema)), data.schema)
    ordered = data.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(_fold_sorted(fn, _arrow_schema(df.sparkSession, schema)), schema)
