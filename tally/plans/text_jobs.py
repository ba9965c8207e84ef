"""Corpus jobs over the `text_blocks` table (and its stop list and saved searches).

Each public function takes the session and the folder holding the input
tables and returns a DataFrame.  Functions named ``*_job`` also write their
outputs, as a batch job would, under `out_dir` (a fresh folder under the
session's shared ``spark.checkpoint.dir`` when omitted) and return the rows
read back from what they wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import LINE_BREAK, delimiter_tokens, full_match, is_blank_line, letter_groups, required_letters, tokens
from tally.operators import words as W
from tally.operators.ranking import rank_rows, top_k
from tally.operators.sketches import heavy_hitters
from tally.session import new_job_dir
from tally.sources.sinks import read_buckets, read_kv, write_buckets, write_report, write_sorted_kv
from tally.sources.tables import read_table, spread
from tally.sources.text import body_lines, text_scan

log = logging.getLogger(__name__)


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text blocks, spread over the cores when the table arrives in too few partitions."""
    return spread(read_table(spark, data_dir, "text_blocks"))


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) over every whitespace token of every non-NULL body."""
    return W.word_count(blocks(spark, data_dir), "body")


# ---------------------------------------------------------------- row-level views

def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(block_id, line_no, line): each body cut at LF, CRLF and lone CR."""
    return body_lines(blocks(spark, data_dir), "body", ("block_id",))


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(block_id, token_no, word): whitespace tokens in text order."""
    return W.positioned_tokens(blocks(spark, data_dir), "body", ("block_id",))


def delimiter_tokens_query(spark: SparkSession, data_dir: str, delimiters: str = " ") -> DataFrame:
    """(block_id, token_no, word): tokens split at any delimiter character and at CR, LF."""
    return W.positioned_tokens(blocks(spark, data_dir), "body", ("block_id",), delimiters=delimiters)


def token_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(block_id, token_no, char_no, ch): every code point of every token."""
    toks = W.positioned_tokens(blocks(spark, data_dir), "body", ("block_id",))
    chars = toks.select("block_id", "token_no",
                        F.posexplode(F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))).alias("pos", "ch"))
    return chars.select("block_id", "token_no", (F.col("pos") + 1).cast("int").alias("char_no"), "ch")


# ---------------------------------------------------------------- counts

def per_file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, word, n): word counts of each text file."""
    toks = W.explode_tokens(blocks(spark, data_dir), "body", keep=("file_name",))
    return W.count_words(toks, by=("file_name",))


def vocabulary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, tokens, distinct_words), zeros for files without tokens."""
    toks = blocks(spark, data_dir).select("file_name", F.explode_outer(tokens(F.col("body"))).alias("word"))
    per_word = toks.groupBy("file_name", "word").agg(F.count("word").alias("n"))
    return per_word.groupBy("file_name").agg(
        F.sum("n").cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"))


def initial_counters_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, counter, n): six vowel/ALL counters of each file's distinct words."""
    toks = blocks(spark, data_dir).select("file_name", F.explode_outer(tokens(F.col("body"))).alias("word"))
    distinct = toks.distinct()
    per_file = distinct.groupBy("file_name").agg(*W.initial_counter_columns("word"))
    return W.counters_as_rows(per_file, keep=("file_name",))


def initial_bucket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(bucket, words, tokens) for the six first-character buckets, zeros included."""
    counts = corpus_word_counts(spark, data_dir)
    bucket = W.initial_bucket("word")
    cols = []
    for b in range(W.OTHER_INITIAL_BUCKET + 1):
        cols.append(F.count_if(bucket == b).alias(f"w{b}"))
        cols.append(F.coalesce(F.sum(F.when(bucket == b, F.col("n"))), F.lit(0)).cast("bigint").alias(f"t{b}"))
    totals = counts.agg(*cols)
    pairs = ", ".join(f"{b}, w{b}, t{b}" for b in range(W.OTHER_INITIAL_BUCKET + 1))
    return totals.select(F.expr(f"stack({W.OTHER_INITIAL_BUCKET + 1}, {pairs}) as (bucket, words, tokens)")) \
        .select(F.col("bucket").cast("int"), F.col("words").cast("bigint"), F.col("tokens").cast("bigint"))


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, n) for the words a case-insensitive stop list removes, as written."""
    toks = W.explode_tokens(blocks(spark, data_dir), "body")
    hits = W.keep_stop_words(toks, read_table(spark, data_dir, "stop_words"))
    return W.count_words(hits)


def top_words_excluding_stop_list(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """(rank, word, n): the k most frequent words outside the stop list."""
    toks = W.explode_tokens(blocks(spark, data_dir), "body")
    kept = W.exclude_stop_words(toks, read_table(spark, data_dir, "stop_words"))
    counts = W.count_words(kept)
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def words_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, word, n): all words, most frequent first, ties by word bytes."""
    counts = corpus_word_counts(spark, data_dir)
    return rank_rows(counts, [F.desc("n"), F.asc("word")]).select("rank", "word", "n")


def words_by_word_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, word, n): all words in descending byte order of the word."""
    counts = corpus_word_counts(spark, data_dir)
    return rank_rows(counts, [F.desc("word")]).select("rank", "word", "n")


def lines_with_term(spark: SparkSession, data_dir: str, term: str = "the") -> DataFrame:
    """(block_id, line_no, line, hits): lines holding `term` as a whole token."""
    if not term:
        raise ValueError("term must be non-empty")
    candidates = blocks(spark, data_dir).where(F.col("body").contains(term))
    lines = body_lines(candidates, "body", ("block_id",)).where(F.col("line").contains(term))
    hits = F.size(F.filter(tokens(F.col("line")), lambda w: w == F.lit(term)))
    return lines.select("block_id", "line_no", "line", hits.cast("bigint").alias("hits")) \
        .where(F.col("hits") > 0)


def repeated_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line, blocks, occurrences) for non-blank lines found in two or more blocks."""
    lines = body_lines(blocks(spark, data_dir), "body", ("block_id",)).where(~is_blank_line("line"))
    per_block = lines.groupBy("line", "block_id").agg(F.count(F.lit(1)).alias("k"))
    return per_block.groupBy("line").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("k").cast("bigint").alias("occurrences")) \
        .where(F.col("blocks") >= 2)


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, word, n) for every saved term and pattern search, in one pass.

    Words are counted once per delimiter set.  Terms then join on the word.  A
    pattern is tested on the distinct words that hold three letters it requires,
    and on all of its set only if it requires none.  NULL delimiters mean
    whitespace for term searches and a single space for pattern searches.
    """
    kind = F.col("kind")
    known = F.when(kind.isin("term", "regex"), kind).otherwise(
        F.raise_error(F.concat(F.lit("unknown search kind in request "), F.col("request_id").cast("string"))))
    requests = read_table(spark, data_dir, "search_requests").select(
        "request_id", known.alias("kind"), "pattern",
        F.when(F.col("delimiters").isNull() & (kind == "regex"), " ").otherwise(F.col("delimiters")).alias("delimiters"))
    # Delimiters shape the plan, so the distinct sets are needed here; the requests themselves are not.
    sets = [r["delimiters"] for r in requests.select("delimiters").distinct().orderBy("delimiters").collect()]
    if not sets:
        return spark.createDataFrame([], "request_id bigint, word string, n bigint")
    body = F.col("body")
    cut = [F.struct(F.lit(i).alias("set_id"), (tokens(body) if d is None else delimiter_tokens(body, d)).alias("words"))
           for i, d in enumerate(sets)]
    counts = blocks(spark, data_dir).select(F.explode(F.array(*cut)).alias("s")) \
        .select(F.col("s.set_id").alias("set_id"), F.explode("s.words").alias("word")) \
        .groupBy("set_id", "word").agg(F.count(F.lit(1)).alias("n"))
    # NULL, if it is one of the sets, comes first.
    set_id = F.coalesce(F.array_position(F.array(*map(F.lit, sets)).cast("array<string>"), F.col("delimiters")) - 1, F.lit(0)).cast("int")
    asked = requests.select(F.col("request_id").cast("bigint").alias("request_id"), "kind", "pattern", set_id.alias("set_id"))
    # The words, and still more their letters, can be far larger than Spark expects of the text, so they are never sent to
    # every task: terms go to where their word was counted, and the patterns go to all words.
    terms = counts.join(asked.where("kind = 'term'").withColumnRenamed("pattern", "word").hint("merge"), ["set_id", "word"])
    patterns = asked.where("kind = 'regex'").withColumn("letters", required_letters(F.col("pattern")))
    by_letters = counts.withColumn("letters", F.explode(letter_groups(F.col("word")))).join(F.broadcast(patterns), ["set_id", "letters"])
    by_set = counts.join(F.broadcast(patterns.where("letters is null")), "set_id")
    for candidates in (by_letters, by_set):
        terms = terms.select("request_id", "word", "n").union(
            candidates.where(full_match("word", F.col("pattern"))).select("request_id", "word", "n"))
    return terms


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(words_est): HLL sketch estimate of the corpus vocabulary size."""
    return W.approx_distinct_words(blocks(spark, data_dir), "body")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(word, n_est): the k most frequent words from bounded per-task frequent-items sketches."""
    toks = W.explode_tokens(blocks(spark, data_dir), "body")
    return heavy_hitters(toks, "word", k, error=0.001).select("word", "n_est")


# ---------------------------------------------------------------- jobs writing outputs

def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_job_dir(spark, name)


def text_file_scan_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(file_name, lines, words, chars): write the corpus as text, one folder per file, and measure what was written.

    Blocks keep their order; all line breaks become LF.
    """
    path = f"{_out(spark, out_dir, 'text_files')}/output"
    # The writer ends every block with a line break, so the block's own last one goes.
    text = F.regexp_replace(F.regexp_replace("body", LINE_BREAK, "\n"), "\n\\z", "")
    # A folder can't have an empty name, so every name follows a sign.
    texts = blocks(spark, data_dir).where("body <> ''").select(F.concat(F.lit("+"), "file_name").alias("folder"), "block_no", text.alias("value"))
    texts.repartitionByRange("folder", "block_no").sortWithinPartitions("folder", "block_no") \
        .select("folder", "value").write.mode("errorifexists").partitionBy("folder").text(path)
    return text_scan(spark, path, folders="folder string").groupBy(F.expr("substring(folder, 2)").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.size(tokens("line"))).alias("words"), F.sum(F.length("line")).alias("chars"))


def word_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(word, file_name, block_ids): a stored search index of the corpus.

    The index is sorted by word, so a search for one word reads only the parts
    of the files whose range holds it.
    """
    path = f"{_out(spark, out_dir, 'word_index')}/index"
    found = blocks(spark, data_dir).select("file_name", "block_id", F.explode(F.array_distinct(tokens("body"))).alias("word"))
    index = found.groupBy("word", "file_name").agg(F.sort_array(F.collect_set("block_id")).alias("block_ids"))
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name") \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def char_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``ch<TAB>n`` for every non-whitespace character of the corpus lines, ascending by ch."""
    out = _out(spark, out_dir, "char_count")
    counts = W.char_count(body_lines(blocks(spark, data_dir), "body", ()), "line")
    write_sorted_kv(counts, f"{out}/output", "ch", "n")
    return read_kv(spark, f"{out}/output", key="ch", value="n")


def sorted_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``word<TAB>n`` for the whole corpus, ascending by word bytes end to end."""
    out = _out(spark, out_dir, "sorted_word_count")
    write_sorted_kv(corpus_word_counts(spark, data_dir), f"{out}/output", "word", "n")
    return read_kv(spark, f"{out}/output")


def word_count_with_counters_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word counts and report vowel counters of the distinct words.

    Counters A, E, I, O, U (distinct words starting with that vowel in either
    case) and ALL are gathered while the counts are written, with no second
    pass, and saved as a report beside the output.
    """
    out = _out(spark, out_dir, "word_count_with_counters")
    counters = Observation("initial_counters")
    write_sorted_kv(corpus_word_counts(spark, data_dir), f"{out}/output", "word", "n",
                    observe=(counters, W.initial_counter_columns("word")))
    report = {k: int(v) for k, v in counters.get.items()}
    write_report(spark, f"{out}/counters", report)
    log.info("word count counters: %s", report)
    return read_kv(spark, f"{out}/output")


def initial_split_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write word counts into six outputs by first character, each ascending by word."""
    out = _out(spark, out_dir, "initial_split_word_count")
    counts = corpus_word_counts(spark, data_dir).withColumn("bucket", W.initial_bucket("word"))
    write_buckets(counts, f"{out}/output", "bucket", "word", "n")
    back = read_buckets(spark, f"{out}/output", line="line")
    return back.select("bucket",
                       F.substring_index("line", "\t", 1).alias("word"),
                       F.substring_index("line", "\t", -1).cast("bigint").alias("n"))


def stop_list_word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write counts of the words a case-insensitive stop list does not remove."""
    out = _out(spark, out_dir, "stop_list_word_count")
    toks = W.explode_tokens(blocks(spark, data_dir), "body")
    counts = W.count_words(W.exclude_stop_words(toks, read_table(spark, data_dir, "stop_words")))
    write_sorted_kv(counts, f"{out}/output", "word", "n")
    return read_kv(spark, f"{out}/output")


def regex_token_count_job(spark: SparkSession, data_dir: str, pattern: str = ".+ance", delimiters: str = " ",
                          out_dir: str | None = None) -> DataFrame:
    """Write counts of the tokens (split at `delimiters`) wholly matching `pattern`."""
    out = _out(spark, out_dir, "regex_token_count")
    counts = W.regex_count(blocks(spark, data_dir), "body", pattern, delimiters)
    write_sorted_kv(counts, f"{out}/output", "word", "n")
    return read_kv(spark, f"{out}/output")


def term_search_count_job(spark: SparkSession, data_dir: str, term: str = "the",
                          out_dir: str | None = None) -> DataFrame:
    """Write ``term<TAB>n`` when the term occurs as a token, nothing otherwise."""
    out = _out(spark, out_dir, "term_search_count")
    counts = W.search_count(blocks(spark, data_dir), "body", term)
    write_sorted_kv(counts, f"{out}/output", "word", "n")
    return read_kv(spark, f"{out}/output")
