"""Jobs that run user code or external programs over the corpus.

The example user code mirrors the classic word-count pieces: a mapper that
emits matching tokens with a job parameter, a summing reducer with the same
function as its combiner, and a pair of shipped programs speaking
``word<TAB>count`` lines.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import WHITESPACE
from tally.operators import usercode as U
from tally.operators.words import explode_tokens
from tally.session import new_job_dir
from tally.sources.sinks import read_kv, write_kv, write_sorted_kv
from tally.sources.tables import read_table, spread
from tally.sources.text import body_lines

_TOKEN = re.compile(f"[^{re.escape(WHITESPACE)}]+")


def _python() -> str:
    """Interpreter used to run the shipped example programs on workers."""
    return "python3" if sys.platform != "win32" else "python"


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text blocks, spread over the cores when the table arrives in too few partitions."""
    return spread(read_table(spark, data_dir, "text_blocks"))


def tokens_containing(row: dict, term: str) -> Iterator[tuple]:
    """Example mapper: (block_id, token_no, word) for each token containing `term`."""
    body = row["body"]
    if body is None:
        return
    for i, m in enumerate(_TOKEN.finditer(body), start=1):
        if term in m.group(0):
            yield row["block_id"], i, m.group(0)


def matching_pieces(row: dict, regex: str, delimiter: str, min_length: int) -> Iterator[tuple]:
    """Example mapper with several parameters: pieces between delimiter characters that match `regex` as a whole."""
    pieces = filter(None, re.split(f"[{re.escape(delimiter)}\r\n]", row["body"] or ""))
    for i, piece in enumerate(pieces, start=1):
        if len(piece) >= min_length and re.fullmatch(regex, piece):
            yield row["block_id"], i, piece


def sum_values(key, chunks: Iterator) -> Iterator[tuple]:
    """Example reducer: one (key, total) row per key."""
    yield key, int(sum(int(c.sum()) for c in chunks))


def flat_map_user_function(spark: SparkSession, data_dir: str, term: str = "ou") -> DataFrame:
    """(block_id, token_no, word): a user mapper emitting every token that contains `term`."""
    return U.flat_map_rows(blocks(spark, data_dir).select("block_id", "body"), tokens_containing,
                           "block_id bigint, token_no int, word string", term=term)


def user_code_job_parameters(spark: SparkSession, data_dir: str, regex: str = ".+ance", delimiter: str = " ",
                             min_length: int = 10) -> DataFrame:
    """(block_id, token_no, word): a user mapper that gets three named job parameters."""
    return U.flat_map_rows(blocks(spark, data_dir).select("block_id", "body"), matching_pieces,
                           "block_id bigint, token_no int, word string", regex=regex, delimiter=delimiter, min_length=min_length)


def reduce_groups_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n): a user reducer summing each word's ones after a vectorized map-side sum."""
    ones = explode_tokens(blocks(spark, data_dir), "body").withColumn("one", F.lit(1).cast("bigint"))
    return U.reduce_groups(ones, "word", "one", sum_values, "word string, n bigint", combine="sum")


def external_program_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """(key, value): corpus lines fed through the shipped map program."""
    lines = body_lines(blocks(spark, data_dir), "body", ())
    mapped = U.pipe_program(lines, "line", [_python(), "word_count_map.py"], [U.WORD_COUNT_MAP])
    return U.split_key_value(mapped)


def external_program_combine_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(map_pairs, combine_pairs, reduce_pairs, total): pairs that each stage of the shipped word count prints.

    Every stage's pairs are stored and counted there, so a task that runs twice counts once.
    """
    out = out_dir or new_job_dir(spark, "external_program_stages")

    def reduced(pairs: DataFrame) -> DataFrame:
        lines = U.kv_lines(pairs.sortWithinPartitions("key"))
        return U.split_key_value(U.pipe_program(lines, "line", [_python(), "word_count_reduce.py"], [U.WORD_COUNT_REDUCE]))

    external_program_map(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/map")
    mapped = spark.read.parquet(f"{out}/map")
    reduced(mapped).write.mode("errorifexists").parquet(f"{out}/combine")
    combined = spark.read.parquet(f"{out}/combine")
    write_kv(reduced(combined.repartition("key")), f"{out}/output", "key", "value")
    stages = [mapped.select(F.lit("map").alias("stage"), F.lit(0).alias("n")), combined.select(F.lit("combine"), F.lit(0)),
              read_kv(spark, f"{out}/output").select(F.lit("reduce"), "n")]
    pairs = stages[0].unionAll(stages[1]).unionAll(stages[2])
    return pairs.agg(*[F.count_if(F.col("stage") == s).alias(f"{s}_pairs") for s in ("map", "combine", "reduce")],
                     F.coalesce(F.sum("n"), F.lit(0)).alias("total"))


def external_program_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts from the shipped map and reduce programs, written as ``word<TAB>n``."""
    out = out_dir or new_job_dir(spark, "external_program_word_count")
    lines = body_lines(blocks(spark, data_dir), "body", ())
    counts = U.pipe_map_reduce(lines, "line", [_python(), "word_count_map.py"],
                               [_python(), "word_count_reduce.py"],
                               [U.WORD_COUNT_MAP, U.WORD_COUNT_REDUCE], combine=True)
    # Kept for the sort: its sampling pass would otherwise run the programs a second time.
    counts = counts.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("n")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_sorted_kv(counts, f"{out}/output", "word", "n")
    finally:
        counts.unpersist()
    return read_kv(spark, f"{out}/output")
