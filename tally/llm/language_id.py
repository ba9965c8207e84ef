"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts.  A byte is coded in the longest
context that has met it before; each shorter context on the way costs an
escape.  The language whose frozen statistics give a text the shortest code is
its language.  The statistics cover all labelled texts; a context keeps only
bytes that are frequent enough to matter, and its escape takes up the rest, so
the code stays exact while the tree has a size that no corpus exceeds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.word_hashes import slices, text_buffers
from tally.session import ensure_checkpoint_dir

ORDER = 3  # longest context, in bytes
RESOLUTION = 1 << 17  # a language keeps bytes that fall on one of so many places at least, and so no more than these per order
UNKNOWN = "und"
_CELLS = 1 << 20  # code lengths worked out at once


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, the byte itself lowest, and where each row's begin.

    Rows start with ORDER bytes that only serve as context.
    """
    data = data[offsets[0] : offsets[-1]].astype(np.uint32)
    codes = data.copy()
    for k in range(1, ORDER + 1):
        codes[k:] |= data[: len(data) - k] << np.uint32(8 * k)
    first = offsets - offsets[0]
    real = np.ones(len(data), bool)
    for k in range(ORDER):
        real[first[:-1] + k] = False
    return codes[real], first - ORDER * np.arange(len(first))


def _coded(text: Column) -> Column:
    """The form in which texts are coded: lower case, after line breaks that serve as the first context."""
    return F.concat(F.lit("\n" * ORDER), F.lower(text))


class ContextTrees:
    """The trees of all languages, as sorted tables with one column per language.

    kept: rows (language, order, gram, count, total of its context, different
    bytes in its context).
    """

    def __init__(self, languages: list[str], kept: np.ndarray):
        self.languages = languages
        self.tables: list[tuple[np.ndarray, ...]] = []
        for order in range(ORDER + 1):
            language, _, gram, count, total, different = kept[kept[:, 1] == order].T
            grams, at = np.unique(gram, return_inverse=True)
            contexts, above = np.unique(gram >> 8, return_inverse=True)
            share = count / (total + different)
            left = np.ones((len(contexts), len(languages)))
            np.subtract.at(left, (above, language), share)  # an unknown context escapes for free
            escapes = -np.log2(left)
            bits = escapes[np.searchsorted(contexts, grams >> 8)] + self.bits(grams, order - 1)
            bits[at, language] = -np.log2(share)
            self.tables.append((grams, bits, contexts, escapes))

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code length of each gram's last byte in every language, from contexts of `order` bytes down."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8.0)
        known, bits, contexts, escapes = self.tables[order]
        grams = grams & ((1 << 8 * (order + 1)) - 1)
        if not len(known):
            return self.bits(grams, order - 1)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out, new = bits[at], np.flatnonzero(known[at] != grams)
        if len(new):
            above = grams[new] >> 8
            at = np.minimum(np.searchsorted(contexts, above), len(contexts) - 1)
            out[new] = np.where((contexts[at] == above)[:, None], escapes[at], 0) + self.bits(grams[new], order - 1)
        return out


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees of every language of `docs`; rows without a text or a language teach nothing."""
    ensure_checkpoint_dir(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False)
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                data, offsets = text_buffers(batch.column("text").filter(pa.array(codes == k)))
                for i, j in slices(offsets, _CELLS):
                    new, times = np.unique(_grams(data, offsets[i : j + 1])[0], return_counts=True)
                    grams, counts = found.get(lang, (new[:0], times[:0]))
                    merged, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
                    found[lang] = merged, np.bincount(at, np.concatenate([counts, times]), len(merged)).astype(np.int64)
        for lang, (grams, counts) in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64), "n": counts})

    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), _coded(F.col(text_col)).alias("text")).dropna()
    longest = (texts.mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint())
    orders = F.explode(F.array(*[F.struct(F.lit(k).alias("order"), F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram"))
                                 for k in range(ORDER + 1)]))
    grams = (longest.select("lang", "n", orders.alias("g")).groupBy("lang", "g.order", "g.gram")
             .agg(F.sum("n").alias("n")).withColumn("context", F.shiftright("gram", 8)))
    contexts = grams.groupBy("lang", "order", "context").agg(F.sum("n").alias("total"), F.count("*").alias("different"))
    sizes = longest.groupBy("lang").agg(F.sum("n").alias("size"))
    kept = (grams.join(sizes, "lang").where(F.col("n") * RESOLUTION >= F.col("size"))
            .join(contexts, ["lang", "order", "context"]).select("lang", "order", "gram", "n", "total", "different").toPandas())
    languages = sorted(kept["lang"].unique())
    kept["lang"] = kept["lang"].map({lang: k for k, lang in enumerate(languages)})
    return ContextTrees(languages, kept.to_numpy(np.int64).reshape(-1, 6))


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang, score, bits) for every row of `docs`, from its whole text.

    bits: length of the text's code in the language found, the first by name
    among equals; score: how likely it is if all languages are, by their code
    lengths.  Null texts, texts without a letter, and all texts if nothing was
    learned, are UNKNOWN with score 0 and null bits.  Ids may be null or
    repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        size = max(1, _CELLS // max(1, len(trees.languages)))
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            total = np.zeros((len(batch), max(1, len(trees.languages))))
            for i, j in slices(offsets, size) if trees.languages else ():
                grams, first = _grams(data, offsets[i : j + 1])
                full = np.flatnonzero(np.diff(first))
                for at in range(0, len(grams), size):  # a very long text takes several steps
                    end = min(at + size, len(grams))
                    rows = full[(first[full + 1] > at) & (first[full] < end)]
                    total[i + rows] += np.add.reduceat(trees.bits(grams[at:end]), np.maximum(first[rows] - at, 0))
            best = total.argmin(axis=1)
            bits = total[np.arange(len(batch)), best]
            score = 1 / np.exp2(np.maximum(bits[:, None] - total, -1000)).sum(axis=1)
            names = pa.array(trees.languages or [UNKNOWN], pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("written"), names, pa.array(score), pa.array(bits)],
                                             names=["id", "written", "lang", "score", "bits"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.rlike("\\p{L}").alias("written"), _coded(text).alias("text"))
    found = rows.mapInArrow(run, "id long, written boolean, lang string, score double, bits double")
    known = F.col("written") & F.lit(bool(trees.languages))
    return found.select("id", F.when(known, F.col("lang")).otherwise(UNKNOWN).alias("lang"),
                        F.when(known, F.col("score")).otherwise(0.0).alias("score"), F.when(known, F.col("bits")).alias("bits"))
