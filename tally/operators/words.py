"""Word and character statistics over a text column.

Every count here is a built-in aggregation, so Spark adds a map-side partial
aggregate before each shuffle: a very common word costs one row per task in
the shuffle, however often it occurs.  Tokens keep case and punctuation
('in', 'In' and 'in,' are three words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tally.functions.text import (delimiter_tokens, first_char, full_match, lines,
                                  non_blank_characters, tokens)
from tally.session import ensure_checkpoint_dir

# First-character buckets of a word: 0 'a'/'A', 1 'e'/'E', 2 'i'/'I', 3 'o'/'O',
# 4 'u'/'U'; everything else (consonants, digits, quotes, accented vowels) is 5.
VOWELS = ("A", "E", "I", "O", "U")
OTHER_INITIAL_BUCKET = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_tokens(df: DataFrame, text: str, keep: tuple[str, ...] = (), word: str = "word") -> DataFrame:
    """One row per whitespace token of `text`: `keep` columns and `word`."""
    return df.select(*keep, F.explode(tokens(F.col(text))).alias(word))


def explode_delimited(df: DataFrame, text: str, delimiters: str | None = " ",
                      keep: tuple[str, ...] = (), word: str = "word") -> DataFrame:
    """One row per token split at `delimiters` (and always CR, LF)."""
    return df.select(*keep, F.explode(delimiter_tokens(F.col(text), delimiters)).alias(word))


def positioned_tokens(df: DataFrame, text: str, keep: tuple[str, ...] = ("block_id",),
                      delimiters: str | None = None) -> DataFrame:
    """Token occurrences with their 1-based position: `keep`, token_no, word.

    `delimiters` None means whitespace tokens; otherwise the delimiter set.
    """
    arr = tokens(F.col(text)) if delimiters is None else delimiter_tokens(F.col(text), delimiters)
    return df.select(*keep, F.posexplode(arr).alias("pos", "word")) \
        .select(*keep, (F.col("pos") + 1).cast("int").alias("token_no"), "word")


def count_words(words: DataFrame, word: str = "word", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct word (and `by` columns): columns `by`, word, n."""
    return words.groupBy(*by, word).agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text: str = "body") -> DataFrame:
    """(word, n) over all whitespace tokens of `text`; NULL text adds nothing."""
    return count_words(explode_tokens(df, text))


def char_count(df: DataFrame, text: str = "body") -> DataFrame:
    """(ch, n): occurrences of each code point inside tokens, case-sensitive.

    The characters of the tokens are exactly the non-delimiter characters of
    the text, so no tokenizing is needed; the character alphabet is small,
    so the partial aggregate leaves almost nothing to shuffle.
    """
    chars = df.select(F.explode(non_blank_characters(F.col(text))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def search_count(df: DataFrame, text: str, term: str) -> DataFrame:
    """(word, n) for tokens exactly equal to `term`; no row when it never occurs.

    Text that does not contain the term at all is dropped before tokenizing.
    A term holding a delimiter can never equal a token and gives no row.
    """
    if not term:
        raise ValueError("term must be non-empty")
    hits = explode_tokens(df.where(F.col(text).contains(term)), text).where(F.col("word") == term)
    return count_words(hits)


def regex_count(df: DataFrame, text: str, pattern: str, delimiters: str | None = " ") -> DataFrame:
    """(word, n) for tokens wholly matched by `pattern` (Java regex, anchored both ends)."""
    words = explode_delimited(df, text, delimiters)
    return count_words(words.where(full_match(F.col("word"), pattern)))


def initial_bucket(word: Column | str) -> Column:
    """Bucket 0-4 for a word starting with a, e, i, o, u (either case), else 5."""
    ch = first_char(_col(word))
    expr = None
    for i, v in enumerate(VOWELS):
        cond = ch.isin(v, v.lower())
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(OTHER_INITIAL_BUCKET)).cast("int")


def initial_counter_columns(word: Column | str) -> list[Column]:
    """Aggregates A, E, I, O, U (distinct words starting with that vowel) and ALL.

    Meant for a frame holding each distinct word once; NULL words are ignored.
    """
    word = _col(word)
    ch = first_char(word)
    cols = [F.count_if(F.coalesce(ch.isin(v, v.lower()), F.lit(False))).alias(v) for v in VOWELS]
    cols.append(F.count(word).alias("ALL"))
    return cols


def observed_word_count(df: DataFrame, text: str = "body") -> tuple[DataFrame, Observation]:
    """Word counts plus an Observation that fills with the A, E, I, O, U and ALL counters.

    The counters are gathered while the counts are consumed, with no second
    pass.  Read the observation after one action on the counts; put any
    range sort of the counts below `observe` (as the sorted writers do),
    since a sort's sampling pass would otherwise count rows twice.
    """
    observation = Observation("initial_counters")
    return word_count(df, text).observe(observation, *initial_counter_columns("word")), observation


def counters_as_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn the six counter columns into rows (counter, n), without any join."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in (*VOWELS, "ALL"))
    return df.select(*keep, F.expr(f"stack(6, {pairs}) as (counter, n)")) \
        .withColumn("n", F.col("n").cast("bigint"))


def initial_counters(counts: DataFrame, word: str = "word") -> DataFrame:
    """(counter, n) over distinct words: A, E, I, O, U and ALL; zeros are kept."""
    return counters_as_rows(counts.agg(*initial_counter_columns(word)))




def stop_keys(stop_words: DataFrame, stop_word: str = "stop_word") -> DataFrame:
    """Distinct lower-case stop words (column `_stop`)."""
    stops = stop_words.select(F.lower(F.col(stop_word)).alias("_stop")) \
        .where(F.col("_stop").isNotNull()).distinct()
    return stops


def exclude_stop_words(words: DataFrame, stop_words: DataFrame, word: str = "word",
                       stop_word: str = "stop_word") -> DataFrame:
    """Drop words equal to some stop word ignoring case (lower-case forms compared).

    Stop words are used as stored: not trimmed, repeats harmless.  A left anti
    join, so a NULL stop word cannot empty the result as NOT IN would.  The
    join condition only uses the word, so Spark applies it to the tokens
    before the count's shuffle.
    """
    return words.join(stop_keys(stop_words, stop_word), F.lower(F.col(word)) == F.col("_stop"), "left_anti")


def keep_stop_words(words: DataFrame, stop_words: DataFrame, word: str = "word",
                    stop_word: str = "stop_word") -> DataFrame:
    """Only the words that some stop word removes (the complement of `exclude_stop_words`)."""
    return words.join(stop_keys(stop_words, stop_word), F.lower(F.col(word)) == F.col("_stop"), "left_semi")


def approx_distinct_words(df: DataFrame, text: str = "body", lg_k: int = 16) -> DataFrame:
    """One row, words_est: HyperLogLog sketch estimate of the number of distinct words.

    Uses Spark's built-in DataSketches HLL aggregate: each task builds a
    sketch of 2**lg_k registers and only sketches are shuffled.  With
    lg_k = 16 the relative standard error is about 0.4%.
    """
    words = explode_tokens(df, text)
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("words_est"))


def neighbour_pairs(df: DataFrame, text: str = "body") -> DataFrame:
    """(first_word, second_word, n): how often two tokens follow each other within a line."""
    words = df.select(F.explode(lines(F.col(text))).alias("line")).select(tokens(F.col("line")).alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("first_word"), F.expr("slice(words, 2, size(words) - 1)").alias("second_word"))
    return words.select(F.inline(pairs)).toDF("first_word", "second_word") \
        .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def significant_pairs(pairs: DataFrame, least_count: int = 2, least_score: float = 10.83) -> DataFrame:
    """Pairs that occur more often than independent words would: `pairs` plus the log-likelihood ratio `score`.

    10.83 leaves one chance pair in a thousand.  Words are totalled over the
    counted pairs, and rare pairs go before the totals are looked up, so a very
    common word brings one row per partner, not one per occurrence.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    total = F.lit(float(pairs.agg(F.sum("n")).first()[0] or 0))
    firsts = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("a"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("b"))
    n, a, b = F.col("n").cast("double"), F.col("a"), F.col("b")

    def cell(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (cell(n, a * b / total) + cell(a - n, a * (total - b) / total) + cell(b - n, (total - a) * b / total)
                 + cell(total - a - b + n, (total - a) * (total - b) / total))
    return pairs.where(F.col("n") >= least_count).join(firsts, "first_word").join(seconds, "second_word") \
        .where(n > a * b / total).select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") >= least_score)
