"""A stored index of word positions, and the searches it answers.

Every posting holds a word, a block, the block's length in tokens and the
word's positions in it.  Postings are spread over PARTS folders by word and
sorted by word inside them, so a search reads the folders of its own words
only.  A common word's postings span many files.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.operators.ranking import top_k
from tally.session import new_job_dir

PARTS = 32
RUN = 4  # words that are looked up together
HASH_ROWS = 1 << 16  # of 64 bits each
SATURATION, LENGTH_SHARE = 1.2, 0.75  # how fast repeats stop counting, and how much a block's length does


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_index(blocks: DataFrame, path: str, body: str = "body", block_id: str = "block_id") -> None:
    """Store the index of all whitespace tokens under `path`; NULL bodies have none.

    Every block makes its own postings, so they are shuffled once, into the order they are stored in.
    """
    found = blocks.select(F.col(block_id).alias("block_id"), tokens(F.col(body)).alias("words")).where(F.size("words") > 0)
    # Sorted by word and position, so that all positions of a word stand together.
    placed = found.select("block_id", F.size("words").alias("length"), F.sort_array(
        F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at")))).alias("placed"))
    firsts = placed.withColumn("firsts", F.filter(
        F.sequence(F.lit(0), F.col("length") - 1),
        lambda k: (k == 0) | (F.get("placed", k)["word"] != F.get("placed", k - 1)["word"])))
    postings = firsts.select("block_id", "length", F.explode(F.transform("firsts", lambda first, k: F.struct(
        F.get("placed", first)["word"].alias("word"),
        F.slice("placed", first + 1, F.coalesce(F.get("firsts", k + 1), F.col("length")) - first)["at"].alias("positions")))).alias("posting")) \
        .select("posting.word", "block_id", "length", "posting.positions").withColumn("part", _part(F.col("word")))
    postings.repartitionByRange("part", "word", "block_id").sortWithinPartitions("part", "word", "block_id") \
        .write.partitionBy("part").parquet(f"{path}/postings")
    found.agg(F.count("*").alias("blocks"), F.sum(F.size("words")).alias("tokens")).write.parquet(f"{path}/totals")


def read_postings(spark: SparkSession, path: str, words: DataFrame) -> DataFrame:
    """The postings of the words in column `word`; other folders aren't read."""
    wanted = words.select("word").distinct()
    parts = [r[0] for r in wanted.select(_part(F.col("word"))).distinct().collect()]  # at most PARTS
    return spark.read.parquet(f"{path}/postings").where(F.col("part").isin(parts)).drop("part").join(wanted, "word", "left_semi")


def _runs(postings: DataFrame) -> DataFrame:
    """(block_id, at, run): every run of 1 to RUN of the postings' words that follow each other directly."""
    in_block = Window.partitionBy("block_id").orderBy("at")
    ahead = postings.select("block_id", F.explode("positions").alias("at"), "word").select(
        "block_id", "at", F.array("word", *[
            F.when(F.lead("at", k).over(in_block) == F.col("at") + k, F.lead("word", k).over(in_block)) for k in range(1, RUN)]).alias("words"))
    # A word that is missing ends the runs before it.
    runs = F.array(*[F.when(F.get("words", F.lit(n - 1)).isNotNull(), F.concat_ws(" ", F.slice("words", 1, n))) for n in range(1, RUN + 1)])
    return ahead.select("block_id", "at", F.explode(runs).alias("run")).where("run is not null")


def find_phrases(spark: SparkSession, path: str, phrases: DataFrame, phrase: str = "phrase") -> DataFrame:
    """(phrase, block_id, hits): where tokens follow each other as in a phrase, overlaps included.

    A phrase is given with single spaces between its tokens.  It is cut into
    pieces of RUN words, the last one shorter, which are looked up as a whole
    among the runs of words in the index.  So the work grows with the postings
    and the hits, however many phrases share a common word.
    """
    words = F.split("phrase", " ")
    cut = F.transform(F.sequence(F.lit(1), F.size(words), F.lit(RUN)), lambda first: F.concat_ws(" ", F.slice(words, first, RUN)))
    # Stored, so that the phrases are made once and Spark knows how many there are before it plans the joins.
    stored = f"{new_job_dir(spark, 'phrases')}/pieces"
    phrases.select(F.col(phrase).alias("phrase")).distinct().select("phrase", F.size(cut).alias("pieces"), F.posexplode(cut).alias("piece", "run")) \
        .write.parquet(stored)
    pieces = spark.read.parquet(stored)
    runs = _runs(read_postings(spark, path, pieces.select(F.explode(F.split("run", " ")).alias("word"))))
    # One bit for each hash of a piece, in a table of bounded size: it rules out most runs before the join with all pieces.
    row, bit = F.expr(f"pmod(xxhash64(run), {HASH_ROWS})"), F.expr("int(pmod(shiftright(xxhash64(run), 32), 64))")
    marks = pieces.select(row.alias("row"), bit.alias("bit")).groupBy("row").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    likely = runs.withColumn("row", row).join(F.broadcast(marks), "row").where(F.getbit("bits", bit) == 1)
    starts = likely.join(pieces, "run").select("phrase", "block_id", (F.col("at") - F.col("piece") * RUN).alias("start"), "pieces")
    return starts.repartition("phrase", "block_id").groupBy("phrase", "block_id", "start", "pieces").agg(F.count("*").alias("fitting")) \
        .where("fitting = pieces").groupBy("phrase", "block_id").agg(F.count("*").alias("hits"))


def words_that_decide(bounds: dict[str, float], least: float) -> list[str]:
    """The words of which a block must hold one to score `least`.

    bounds: the most that each word can add to a score.  The words left out
    can't add up to `least` together.
    """
    total, words = 0.0, sorted(bounds, key=bounds.get)
    for k, word in enumerate(words):
        total += bounds[word]
        if total >= least:
            return words[k:]
    return []


def best_blocks(spark: SparkSession, path: str, words: DataFrame, k: int) -> DataFrame:
    """(place, block_id, score): the `k` blocks most relevant to the words in column `word`.

    A word counts more the fewer blocks hold it, less with every repeat, and
    less in long blocks.  The blocks with the rarest words set a score to beat;
    blocks that hold only words too common to reach it are never scored.
    Scores equal to six decimals go by block_id.
    """
    blocks, total = spark.read.parquet(f"{path}/totals").first()
    postings = read_postings(spark, path, words)
    held = {r["word"]: r["count"] for r in postings.groupBy("word").count().collect()}  # no more than the question has words
    weights = {word: log(1 + (blocks - n + 0.5) / (n + 0.5)) for word, n in held.items()}
    if not weights:
        return spark.createDataFrame([], "place int, block_id long, score double")
    weight = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("word"))
    repeats, relative = F.size("positions"), F.col("length") / (total / blocks)
    gain = weight * (SATURATION + 1) * repeats / (repeats + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative))
    gains = postings.select("word", "block_id", gain.alias("gain"))

    def best(some: DataFrame) -> DataFrame:
        scores = some.groupBy("block_id").agg(F.sum("gain").alias("score"))
        return top_k(scores, [F.desc(F.round("score", 6)), F.asc("block_id")], k, rank="place").select("place", "block_id", "score")

    first, seen = [], 0
    for word in sorted(held, key=held.get):
        if seen < k:
            first.append(word)
            seen += held[word]
    scores = [r["score"] for r in best(gains.where(F.col("word").isin(first))).collect()]
    least = scores[-1] - 1e-6 if len(scores) == k else 0.0
    deciding = words_that_decide({word: (SATURATION + 1) * w for word, w in weights.items()}, least)
    if len(deciding) < len(held):
        gains = gains.join(gains.where(F.col("word").isin(deciding)).select("block_id").distinct(), "block_id", "left_semi")
    return best(gains)
