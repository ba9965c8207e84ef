"""The operators of this package applied to the standard tables, with production settings.

Each function takes the session and the folder holding the tables, and returns
one row per document, vector, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import (byte_pairs, decontamination, filter_audit, language_id, main_text, ngram_join, privacy, repeated_passages,
                       sharding, token_alignment, toxicity, vector_links)
from tally.session import new_job_dir
from tally.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def vocabulary(folder: str | None = None) -> str:
    """The byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and whether the vector is the one to keep."""
    links = vector_links.vector_links(read_table(spark, data_dir, "embeddings"))
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text decoded from them."""
    words = vocabulary()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, data_dir, "documents"), words), words)

    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2("packed", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their place and the number of edits."""
    leaks = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the identifiers, and all spans."""
    found = privacy.find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        number = privacy.KINDS.index(kind)
        return F.size(F.filter("identifiers", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(privacy.listed(F.col("identifiers")), 256).alias("base_sha256"),
                        privacy.listed(F.array_sort(F.concat("identifiers", "terms"))).alias("spans"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from training, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards along a Hilbert curve through source, length, language and id."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select("doc_id", "source", "n_chars", "lang", F.col("doc_id").alias("age"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(rows, "doc_id", ["source", "n_chars", "lang", "age"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word shingles: links and class of every document."""
    links = ngram_join.ngram_links(read_table(spark, data_dir, "documents"))
    return links.select(F.col("id").alias("doc_id"), "n_links", "class_id")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them stand in repeated passages, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order of the filters."""
    failures = filter_audit.count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_filters(failures)


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a byte-level and a sentencepiece tokenizer cut the documents alike, and how often they link the same tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as f:
        pieces = f.read()
    # Tokens take several times the room of their texts, so fewer documents than usual go to a Python worker at a time.
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    # The tokens are needed twice: for the counts of the whole corpus, and to look these up.
    folder = new_job_dir(spark, "aligned_tokens")
    token_alignment.align_tokens(read_table(session, data_dir, "documents"), vocabulary(), pieces).write.parquet(f"{folder}/tokens")
    aligned = session.read.parquet(f"{folder}/tokens")
    links = token_alignment.describe_links(aligned, token_alignment.link_counts(aligned))
    links.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                 F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")).write.parquet(f"{folder}/links")
    return spark.read.parquet(f"{folder}/links")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in three is held out from training, by a checksum of its id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_id.learn_languages(docs.where(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "bits")
