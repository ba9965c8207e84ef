"""Searches in the corpus that a stored index of word positions answers, and words that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.search_index import best_blocks, find_phrases, write_index
from tally.operators.words import neighbour_pairs, significant_pairs
from tally.plans.text_jobs import blocks
from tally.session import new_job_dir
from tally.sources.tables import read_table


def phrase_search_job(spark: SparkSession, data_dir: str, phrases: DataFrame, out_dir: str | None = None) -> DataFrame:
    """(phrase, block_id, hits): index the corpus, then find the `phrases` (column `phrase`) in the index."""
    path = f"{out_dir or new_job_dir(spark, 'phrase_search')}/index"
    write_index(blocks(spark, data_dir), path)
    return find_phrases(spark, path, phrases)


def ranked_search_job(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """(place, block_id, score): index the corpus, then rank its blocks by the saved search terms, read as one question."""
    path = f"{out_dir or new_job_dir(spark, 'ranked_search')}/index"
    write_index(blocks(spark, data_dir), path)
    terms = read_table(spark, data_dir, "search_requests").where("kind = 'term'").select(F.col("pattern").alias("word"))
    return best_blocks(spark, path, terms, k)


def significant_word_pairs(spark: SparkSession, data_dir: str, least_count: int = 2, least_score: float = 10.83) -> DataFrame:
    """(first_word, second_word, n, score): neighbours in a line that recur more often than chance explains."""
    return significant_pairs(neighbour_pairs(blocks(spark, data_dir), "body"), least_count, least_score)
