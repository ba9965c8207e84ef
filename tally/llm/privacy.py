"""Personal data in texts: direct identifiers, and the words around them that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  Removing them is not enough if the words next to them still point to
the same person.  So the corpus is asked how much each nearby word tells about
an identifier: the share of the identifier's information content that knowing
the word provides.  Words above the disclosure threshold are marked as well.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive quantifiers and the start conditions only keep long runs from being scanned again and again.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for the pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
ANY_CASE = "~"  # no part of a word
WORD_BREAK = r"[^\p{L}\p{M}\p{N}]+"

NEAR_CHARS = 60  # how far from an identifier words are scored
CONTEXT_CHARS = 20  # mentions with equal text this far around are copies and count once
DISCLOSURE = 0.9
PIECE_CHARS = 2000  # long texts are searched in pieces of about this length


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = lambda x: 2 * x - F.when(x > 4, 9).otherwise(0)
    value = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda s, i: s + F.when(i % 2 == 1, doubled(value(i))).otherwise(value(i)))
    return total % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    """The conditions on a match beyond its pattern."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _spans(kind: str, hits: Column, gaps: Column) -> Column:
    """(start, kind, end, value) of the valid hits; the texts between the hits give their positions."""
    order = F.lit(KINDS.index(kind))
    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    start = lambda seen, i: seen["at"] + F.length(F.get(gaps, i))
    step = lambda seen, i: F.struct(
        (start(seen, i) + F.length(F.get(hits, i))).alias("at"),
        F.when(_valid(kind, F.get(hits, i)), F.concat(seen["found"], F.array(F.struct(
            start(seen, i).alias("start"), order.alias("kind"), (start(seen, i) + F.length(F.get(hits, i))).alias("end"),
            F.get(hits, i).alias("value"))))).otherwise(seen["found"]).alias("found"))
    walked = F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), F.struct(F.lit(0).alias("at"), empty.alias("found")),
                         step, lambda seen: seen["found"])
    return F.when(F.size(gaps) > 0, walked).otherwise(empty)


def find_identifiers(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `identifiers`: (start, kind, end, value) of all direct identifiers, by start, then kind.

    Kinds are positions in `KINDS`; positions are code points, the end is
    exclusive.  Matches are leftmost and do not overlap within a kind.  Null
    and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.expr("cast(array() as array<string>)")
    hits = {f"_{k}": F.when(text.contains(HINTS[k]), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none)
            for k, p in PATTERNS.items()}
    # Columns of their own, so that texts are cut once and not once per hit.
    gaps = {f"_{k}_gaps": F.when(F.exists(f"_{k}", partial(_valid, k)), F.split(text, p, -1)).otherwise(none)
            for k, p in PATTERNS.items()}
    spans = {f"_{k}_spans": _spans(k, F.col(f"_{k}"), F.col(f"_{k}_gaps")) for k in PATTERNS}
    return (docs.withColumns(hits).withColumns(gaps).withColumns(spans)
            .withColumn("identifiers", F.array_sort(F.concat(*spans))).drop(*hits, *gaps, *spans))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def _blanked(text: Column) -> Column:
    """The text with blanks in place of its identifiers, so that all positions stay."""
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.greatest(F.lit(0), s["start"] - done["at"])),
                 F.repeat(F.lit(" "), F.greatest(F.lit(0), s["end"] - F.greatest(done["at"], s["start"])))).alias("out"))
    walked = F.aggregate("identifiers", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size("identifiers") > 0, walked).otherwise(text)


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even if their ids are null or repeat."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def revealing_words(found: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    disclosure: float = DISCLOSURE) -> DataFrame:
    """Words that tell too much about an identifier of their document: (row_key, words).

    found: the result of `find_identifiers`.  A word's disclosure of an
    identifier is log(P(identifier | word) / P(identifier)) over the
    identifier's information content -log P(identifier): 1 if the word only
    occurs with it, 0 if the two are independent.  Probabilities come from the
    whole corpus.  P(identifier | word) is smoothed by one sighting of the word
    at random, so a single meeting counts for less than several, and for more
    the larger the corpus is.  Copies of one text are a single meeting.

    Words are scored near identifiers, as written there.  A word that stays
    telling when its most common spelling is counted is meant in any case, and
    returned as ANY_CASE and its lower case: Kim, but not Will.  Every document
    with an identifier gets all words that tell about it, wherever they stand.
    """
    ensure_checkpoint_dir(found.sparkSession)
    text, span = F.col(text_col), F.col("span")
    holders = (found.where(F.size("identifiers") > 0)
               .select(_row_key(id_col, text_col).alias("row_key"), text.alias("text"), "identifiers", _blanked(text).alias("blanked")).checkpoint())
    # One more character on either side shows whether the outermost word is whole.
    low, padded = F.greatest(F.lit(0), span["start"] - NEAR_CHARS), F.concat(F.lit(" "), "blanked", F.lit(" "))
    before = F.regexp_replace(F.substring(padded, low + 1, span["start"] - low + 1), r"^[\p{L}\p{M}\p{N}]+", "")
    after = F.regexp_replace(F.substring(padded, span["end"] + 2, F.lit(NEAR_CHARS + 1)), r"[\p{L}\p{M}\p{N}]+$", "")
    around = F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS)
    context = F.xxhash64(F.substring("text", around + 1, span["start"] - around), F.substring("text", span["end"] + 1, F.lit(CONTEXT_CHARS)))
    mentions = (holders.select("row_key", "text", "blanked", F.explode("identifiers").alias("span"))
                .select("row_key", F.lower(span["value"]).alias("entity"), context.alias("context"), _words(F.concat_ws(" ", before, after)).alias("near")))
    entities = mentions.groupBy("entity").agg(F.count_distinct("row_key").alias("n_entity"))
    together = (mentions.select("row_key", "entity", "context", F.explode(F.array_distinct("near")).alias("term")).groupBy("entity", "term")
                .agg(F.count_distinct("row_key").alias("n_both"), F.count_distinct("context").alias("n_contexts")))
    corpus = found.select(F.explode(F.array_distinct(_words(_blanked(text)))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = found.agg(F.greatest(F.count("*"), F.lit(2)).alias("n_all"))
    share = F.least(F.lit(1 / 1.5), F.col("n_entity") / F.col("n_all"))

    def tells(n_term: str) -> Column:
        given = (F.col("n_contexts") + share) / (F.col("n_contexts") * F.greatest(F.lit(1.0), F.col(n_term) / F.col("n_both")) + 1)
        return 1 - F.log(given) / F.log(share) >= disclosure

    spelt = corpus.withColumn("n_any_case", F.max("n_term").over(Window.partitionBy(F.lower("term"))))
    word = F.when(tells("n_any_case"), F.concat(F.lit(ANY_CASE), F.lower("term"))).otherwise(F.col("term"))
    # Documents meet the words of their identifiers, so no task gathers all documents with a common word.
    telling = (together.join(entities, "entity").join(spelt, "term").join(F.broadcast(total))
               .where(tells("n_term")).groupBy("entity").agg(F.collect_set(word).alias("words")))
    return (mentions.select("row_key", "entity").distinct().join(telling, "entity")
            .groupBy("row_key").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")))


def _places(text: Column, words: Column) -> Column:
    """Spans of all places in `text` where one of `words`, as `revealing_words` returns them, stands."""
    # Pieces end where a word ends.
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE_CHARS}}}+[\p{{L}}\p{{M}}\p{{N}}]*+"), F.lit(0))
    parts = lambda piece: F.split(piece, r"(?<![\p{L}\p{M}\p{N}])(?=[\p{L}\p{M}\p{N}])|(?<=[\p{L}\p{M}\p{N}])(?![\p{L}\p{M}\p{N}])")
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")

    def within(offset: Column, piece: Column, sought: Column) -> Column:
        def step(seen: Column, part: Column) -> Column:
            end = seen["at"] + F.length(part)
            span = F.struct(seen["at"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), end.alias("end"), part.alias("value"))
            told = F.array_contains(sought, part) | F.array_contains(sought, F.concat(F.lit(ANY_CASE), F.lower(part)))
            return F.struct(end.alias("at"), F.when(told, F.concat(seen["found"], F.array(span)))
                            .otherwise(seen["found"]).alias("found"))
        return F.aggregate(parts(piece), F.struct(offset.alias("at"), none.alias("found")), step, lambda seen: seen["found"])

    ends = F.aggregate(pieces, F.array(F.lit(0)), lambda done, piece: F.concat(done, F.array(F.element_at(done, -1) + F.length(piece))))
    spellings = lambda piece: F.concat(_words(piece), F.transform(_words(F.lower(piece)), lambda w: F.concat(F.lit(ANY_CASE), w)))
    placed = F.zip_with(pieces, ends, lambda piece, offset: F.struct(
        piece.alias("piece"), offset.alias("offset"), F.array_intersect(words, spellings(piece)).alias("sought")))
    some = F.filter(placed, lambda p: F.size(p["sought"]) > 0)
    return F.flatten(F.transform(some, lambda p: within(p["offset"], p["piece"], p["sought"])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `identifiers` (see `find_identifiers`) and `terms` to every row of `docs`.

    `terms` are the spans of all words of the text that tell too much about one
    of its identifiers (see `revealing_words`), in the form of `identifiers`.
    Ids may be null or repeat.
    """
    found = find_identifiers(docs, text_col)
    empty = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")
    telling = revealing_words(found, id_col, text_col).toDF("_row_key", "_telling")
    joined = found.withColumn("_row_key", _row_key(id_col, text_col)).join(telling, "_row_key", "left")
    places = F.when(F.col("_telling").isNotNull(), _places(_blanked(F.col(text_col)), F.col("_telling"))).otherwise(empty)
    return joined.withColumn("terms", places).drop("_row_key", "_telling")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span, in order, replaced by its kind in brackets; overlapping spans count as one."""
    name = lambda s: F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit("]"))
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        s["end"].alias("at"), F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), name(s)).alias("out")),
    ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))
    walked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, walked).otherwise(text)
