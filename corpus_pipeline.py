"""A training corpus from raw documents: five stages, each written out before the next one reads it.

Toxic documents go first, then all but one of every group of near duplicates,
then documents that hold benchmark passages.  Personal data is replaced by its
kind, and the texts that are left are encoded.  Every stage takes the session,
the documents that its predecessor kept and the folder with the side tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import byte_pairs, decontamination, ngram_join, privacy, toxicity
from tally.llm.queries import vocabulary
from tally.session import new_job_dir
from tally.sources.tables import read_table


def _with_key(docs: DataFrame) -> DataFrame:
    """Add `row_key`, which is never null; rows that share it have the same id and text, and so the same verdict."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below one half; the model learns from all labelled documents."""
    model = toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    keyed = _with_key(docs)
    toxic = toxicity.score_toxicity(keyed, model, id_col="row_key").where("score >= 0.5").select(F.col("id").alias("row_key"))
    return keyed.join(toxic, "row_key", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = ngram_join.ngram_links(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    keyed = _with_key(docs)
    leaks = decontamination.find_leaks(keyed, read_table(spark, sf_dir, "benchmark"), id_col="row_key").select(F.col("id").alias("row_key"))
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and the words that give it away, by their kind; n_chars follows the new text."""
    # Other columns travel in one of their own, whatever their names.
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    found = privacy.find_personal_data(docs.select("doc_id", "text", others))
    text = privacy.generalised(F.col("text"), F.array_sort(F.concat("identifiers", "terms")))
    hidden = found.select("doc_id", text.alias("text"), "others.*")
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, checked by decoding them again."""
    words = vocabulary()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, words), words)
    return decoded.select(F.col("id").alias("doc_id"), F.col("ids").alias("tokens"), F.size("ids").alias("n_tokens"),
                          F.xxhash64("text").alias("text_hash"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in a fresh shared folder and read back."""
    folder, docs = new_job_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
