"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon is learned from labelled texts: the fewest words and word stems
that cover the toxic ones and hardly occur in others.  Words are matched by
one automaton, the trie of the lexicon crossed with a Levenshtein automaton,
so a term also counts when a letter is wrong, missing or added.  The words
around a hit tell a quoted term from a direct one.  A logistic model over both
kinds of hits gives the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.workers import releasing
from tally.session import ensure_checkpoint_dir

SAMPLE_ROWS = 20_000  # labelled rows that the lexicon and the weights are learned from
STEM_CHARS = range(4, 9)
PRECISION = 0.95
LEAST_TEXTS = 3
CHANCE = 0.01
DEPTH = 3  # terms to learn for every toxic text, as another text may hold only one of them
FUZZY_CHARS = 5  # shorter terms have to match exactly
WINDOW = 8  # words on either side in which quotation marks are looked for
KNOWN_WORDS = 400_000
EDGES = "\"'`«»“”„‘’‹›.,;:!?()[]{}<>*_~#%&$|/\\-–—…"
OPENING, CLOSING = "\"“„«‹‘", "\"”“»›’"
# Weights that training starts from and is drawn to: bias, direct, quoted, misspelled, quoted and misspelled, share of words.
PRIOR = np.array([-3.0, 4.0, 1.0, 3.0, 0.5, 0.0])
FEATURES = ("direct", "quoted", "misspelled", "quoted_misspelled", "share")


class TermAutomaton:
    """A lexicon trie crossed with a Levenshtein automaton of distance one, determinised as words need it.

    `match` returns 0 for no term, 1 for a term as written or a word that
    starts with a stem, and 2 for a term with one edit.
    """

    def __init__(self, terms: list[str], stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.strict: set[int] = set()  # nodes that allow no edit
        for kind, words in (("term", terms), ("stem", stems)):
            root = self._child(0, kind)
            for word in words:
                node = self._child(root, "exact" if kind == "stem" or len(word) < FUZZY_CHARS else "fuzzy")
                if kind == "stem" or len(word) < FUZZY_CHARS:
                    self.strict.add(node)
                for c in word:
                    below = self._child(node, c)
                    if node in self.strict:
                        self.strict.add(below)
                    node = below
                self.ends[node] = kind
        self.alphabet = {c for below in self.children for c in below if len(c) == 1}
        roots = frozenset((n, 0) for kind in self.children[0].values() for n in self.children[kind].values())
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.states = [frozenset()]
        self.moves: list[dict[str, int]] = [{}]
        self.verdicts = [0]
        self.start = self._number(roots)

    def _child(self, node: int, c: str) -> int:
        if c not in self.children[node]:
            self.children[node][c] = len(self.children)
            self.children.append({})
        return self.children[node][c]

    def _number(self, state: frozenset) -> int:
        full = set(state)
        for node, edits in state:  # a missing letter: go on without reading one
            if not edits and node not in self.strict:
                full.update((below, 1) for below in self.children[node].values())
        full = frozenset((n, e) for n, e in full if e == 0 or (n, 0) not in full)
        if full not in self.numbers:
            self.numbers[full] = len(self.states)
            self.states.append(full)
            self.moves.append({})
            ends = {e for n, e in full if n in self.ends}
            self.verdicts.append(1 if 0 in ends else 2 if ends else 0)
        return self.numbers[full]

    def _move(self, at: int, c: str) -> int:
        after = set()
        for node, edits in self.states[at]:
            if self.ends.get(node) == "stem":
                after.add((node, 0))  # whatever follows a stem
            if c in self.children[node]:
                after.add((self.children[node][c], edits))
            if not edits and node not in self.strict:
                after.add((node, 1))
                after.update((below, 1) for below in self.children[node].values())
        self.moves[at][c] = number = self._number(frozenset(after))
        return number

    def match(self, word: str) -> int:
        at, moves = self.start, self.moves
        for c in word:
            if c not in self.alphabet:
                c = "\0"
            after = moves[at].get(c)
            at = self._move(at, c) if after is None else after
            if not at:
                return 0
        return self.verdicts[at]


@dataclass
class ToxicityModel:
    """Terms, word stems and the weights of the bias and `FEATURES`."""

    terms: list[str]
    stems: list[str]
    weights: np.ndarray


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens shortly before or at the word and closes at or shortly after it."""
    before = words[max(0, at - WINDOW) : at + 1]
    opened = max((i for i, w in enumerate(before) if w[0] in OPENING), default=-1)
    if opened < 0 or any(w[-1] in CLOSING for w in before[opened:-1]):
        return False
    return any(w.rstrip(".,;:!?")[-1:] in CLOSING for w in words[at : at + WINDOW + 1] if w)


def _features(terms: list[str], stems: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, harmless = TermAutomaton(terms, stems), set()
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(FEATURES)))
            for r, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").lower().split()
                hits = {}
                for word in set(words).difference(harmless):
                    if kind := automaton.match(word.strip(EDGES)):
                        hits[word] = kind
                    else:
                        harmless.add(word)
                if hits:
                    for at, word in enumerate(words):
                        if word in hits:
                            rows[r, 2 * (hits[word] - 1) + _quoted(words, at)] += 1
                    rows[r, 4] = rows[r, :4].sum() / len(words)
                if len(harmless) > KNOWN_WORDS:
                    harmless = set()
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T)], names=["id", *FEATURES])
    return run


def _found(docs: DataFrame, terms: list[str], stems: list[str]) -> DataFrame:
    return docs.select("id", "text").mapInArrow(
        releasing(_features(terms, stems)), "id long, " + ", ".join(f"{name} double" for name in FEATURES))


def _candidates(text: str | None) -> set[str]:
    """Words of a text, each ended by a blank, and their stems."""
    words = {w.strip(EDGES) for w in (text or "").lower().split()}
    return {w + " " for w in words if len(w) > 2} | {w[:n] for w in words for n in STEM_CHARS if len(w) >= n}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            counts = (Counter(), Counter())
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                counts[toxic].update(_candidates(text))
            terms = [*counts[1]]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([1] * len(terms), pa.int32()), pa.array([*counts[1].values()], pa.int64())], names=["term", "toxic", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([*counts[0]], pa.string()), pa.array([0] * len(counts[0]), pa.int32()), pa.array([*counts[0].values()], pa.int64())], names=["term", "toxic", "n"])


def _least_texts(candidates: int, toxic_share: float) -> int:
    """Toxic texts a term must occur in so that chance alone would hardly make one of all candidates a term."""
    return max(LEAST_TEXTS, ceil(log(max(1, candidates) / CHANCE) / -log(min(0.5, max(1e-3, toxic_share)))))


def _cover(texts: dict[str, set[int]], least: int) -> list[str]:
    """Greedy choice of terms until each text has DEPTH of them or no term helps `least` texts.

    Whole words go before stems, and terms that begin alike count as one.
    """
    chosen, left, need = [], dict(texts), Counter({i: DEPTH for ids in texts.values() for i in ids})
    while left:
        left = {t: s for t, ids in left.items() if len(s := {i for i in ids if need[i]}) >= least}
        if not left:
            break
        best = max(left, key=lambda t: (len(left[t]) * (1.0 if t[-1] == " " else 0.9), len(t), t))
        need.subtract(left[best])
        chosen.append(best)
        bare = best.strip()
        left = {t: s for t, s in left.items() if not t.startswith(bare) and not bare.startswith(t.strip())}
    return chosen


def _fit(x: np.ndarray, y: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic weights, drawn to PRIOR where the data say little (Newton's method)."""
    x = np.column_stack([np.ones(len(x)), x])
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + pull * (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(w)), gradient)
        w = w - step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn a lexicon and weights from labelled texts.

    labels: (id, label 0 or 1); rows with a null are left out.  At most
    `sample_rows` of them are used, chosen by a hash of the id, so the driver
    holds a bounded amount.  Without any label the model scores all texts alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    # The sample is bounded by sample_rows, so it may be sent to every executor.
    sample = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), "id").checkpoint())
    counts = sample.dropDuplicates(["text"]).select("text", "toxic").mapInArrow(releasing(_count_terms), "term string, toxic int, n long")
    by_label = [F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "a"), (0, "b"))]
    terms = counts.groupBy("term").agg(*by_label).where("a > 0").checkpoint()
    least = _least_texts(terms.count(), sample.agg(F.avg("toxic")).first()[0] or 0.0)
    telling = {r.term for r in terms.where((F.col("a") >= least) & (F.col("a") >= PRECISION * (F.col("a") + F.col("b")))).select("term").collect()}

    def telling_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_candidates(t) & telling) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.string()))], names=["id", "terms"])

    texts: dict[str, set[int]] = {}
    for row in sample.where("toxic = 1").select("id", "text").mapInArrow(releasing(telling_terms), "id long, terms array<string>").toLocalIterator():
        for term in row.terms:
            texts.setdefault(term, set()).add(row.id)
    lexicon = _cover(texts, least)
    terms, stems = [t[:-1] for t in lexicon if t[-1] == " "], [t for t in lexicon if t[-1] != " "]
    rows = _found(sample, terms, stems).join(F.broadcast(chosen), "id").select(*FEATURES, "toxic").toPandas()
    weights = _fit(_scaled(rows[list(FEATURES)].to_numpy(float)), rows["toxic"].to_numpy(float)) if len(rows) else PRIOR
    return ToxicityModel(terms, stems, weights)


def _scaled(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(x[:, :4]), x[:, 4]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: one row per row of `docs`, (id, score, direct, quoted, misspelled, quoted_misspelled, share).

    The score lies between 0 and 1; 0.5 or more means toxic.  The other columns
    count the hits behind it.  Null and empty texts have no hits and get the
    lowest score that the model gives.  Ids may be null or repeat; other
    columns are ignored.
    """
    found = _found(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), model.terms, model.stems)
    total = F.lit(float(model.weights[0]))
    for name, weight in zip(FEATURES, model.weights[1:], strict=True):
        total = total + F.lit(float(weight)) * (F.col(name) if name == "share" else F.log1p(name))
    return found.select("id", (1 / (1 + F.exp(-total))).alias("score"), *FEATURES)
