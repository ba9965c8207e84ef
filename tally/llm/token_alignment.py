"""Aligns the tokens that two tokenizers make of the same text.

Tokens are byte ranges.  Where a token of each tokenizer ends at the same byte,
the text can be cut: the tokens between two cuts form a group, and the two that
end at a cut are linked.  The token ends of all documents of a batch are merged
in lockstep: one state vector holds a pointer pair per document, and every step
moves the pointer with the smaller end, or both at a cut.  Documents that are
done leave the vector.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.byte_pairs import _byte_alphabet
from tally.llm.word_hashes import slices

LANE_BYTES = 256  # longer documents are merged from several places at once
SLICE_BYTES = 1 << 18
KNOWN_CHUNKS = 100_000  # chunks whose tokens a worker remembers; then it starts afresh

# Neither tokenizer joins a character that isn't white space with a space after it.
_CUT = re.compile(r" (?<=\S )(?=\S)")


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentencepiece model with byte fallback (B), from the content of their files.

    A reads a space and the text; B puts that space there itself.  Strings of
    special tokens are ordinary text for both.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        alphabet = _byte_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        """Drop the remembered chunks."""
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes] = {}
        self.unlike: set[str] = set()  # chunks whose tokens don't spell them

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are not known yet, many at a time where their borders can't be mistaken."""
        plain = [c for c in chunks if c == c.strip() and "▁" not in c]
        for at in range(0, len(plain), 50_000):
            self._learn(plain[at : at + 50_000])
        for chunk in set(chunks).difference(plain):
            self._learn([chunk])

    def _learn(self, chunks: list[str]) -> None:
        texts = [" ".join(chunks[k : k + 64]) for k in range(0, len(chunks), 64)]
        spelt = [(" " + c).encode() for c in chunks]
        found = [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], self.b.encode(texts, num_threads=1)
        flat = [list(chain.from_iterable(ids)) for ids in found]
        whole = b"".join(spelt)
        if any(b"".join(map(tokens.__getitem__, ids)) != whole for ids, tokens in zip(flat, (self.bytes_a, self.bytes_b), strict=True)):
            if len(chunks) == 1:
                self.unlike.add(chunks[0])
                self.known_a[chunks[0]] = self.known_b[chunks[0]] = b""
            else:
                for chunk in chunks:
                    self._learn([chunk])
            return
        ends = np.cumsum([len(c) for c in spelt])
        for ids, sizes, known in zip(flat, (self.sizes_a, self.sizes_b), (self.known_a, self.known_b), strict=True):
            ids = np.array(ids, "<u4")
            cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4).tolist()
            packed = ids.tobytes()
            known.update(zip(chunks, (packed[i:j] for i, j in zip([0, *cuts], cuts)), strict=True))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of A and of B for each text; none if the text is empty or its tokens don't spell it."""
        if len(self.known_a) > KNOWN_CHUNKS:
            self.forget()
        split = [_CUT.split(t) if t else [] for t in texts]
        new = list(set().union(*split).difference(self.known_a))
        if new:
            self.learn(new)
        if self.unlike:
            split = [c if self.unlike.isdisjoint(c) else [] for c in split]
        return tuple([np.frombuffer(b"".join(map(known.__getitem__, chunks)), "<u4") for chunks in split]
                     for known in (self.known_a, self.known_b))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of A and of B end where a token of the other does.

    The ends are ascending byte offsets over all documents of the batch; no
    token is empty, and every document ends in a cut.  first: the offsets where
    documents begin, and the end of the last one.
    """
    # A long document is merged in several lanes: its ends behind any byte can be merged on their own.
    lanes = np.maximum(1, -(-np.diff(first) // LANE_BYTES))
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = np.repeat(first[:-1], lanes) + number * LANE_BYTES
    a, b = np.searchsorted(ends_a, start, "right"), np.searchsorted(ends_b, start, "right")
    stop_a, stop_b = np.append(a[1:], len(ends_a)), np.append(b[1:], len(ends_b))
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while True:
        live = (a < stop_a) & (b < stop_b)
        if not live.all():
            a, b, stop_a, stop_b = a[live], b[live], stop_a[live], stop_b[live]
        if not len(a):
            return cut_a, cut_b
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        cut_a[a[both]] = cut_b[b[both]] = True
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)


def _offsets(rows: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with both tokenizers and cut the tokens into groups.

    byte_level, pieces: content of the tokenizer files.  Returns one row per
    row of `docs`: (id, a_tokens, b_tokens), arrays of token ids in order.  The
    last token of every group stands as -1 - id; these two are linked.
    Null and empty texts have no tokens, nor have texts that the tokens of A
    or B don't spell.  Ids may be null or repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)  # not kept: the process may live on with other work
        for batch in batches:
            column = batch.column("text").fill_null("")
            sizes = np.concatenate([[0], np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False))])
            for i, j in slices(sizes, SLICE_BYTES):
                a, b = pair.encode(column.slice(i, j - i).to_pylist())
                first_a, first_b = _offsets(a), _offsets(b)
                flat_a, flat_b = np.concatenate(a), np.concatenate(b)
                ends_a, ends_b = np.cumsum(pair.sizes_a[flat_a]), np.cumsum(pair.sizes_b[flat_b])
                cut_a, cut_b = common_ends(ends_a, ends_b, np.append(0, ends_a)[first_a])
                lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(np.where(cut, -1 - ids.astype(np.int32), ids), pa.int32()))
                         for ids, cut, first in ((flat_a, cut_a, first_a), (flat_b, cut_b, first_b))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), *lists], names=["id", "a_tokens", "b_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, a_tokens array<int>, b_tokens array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, links): how often each two tokens are linked in all documents.

    Of two linked tokens one is the end of the other, so there are never more
    rows than all tokens of both vocabularies have bytes, whatever the corpus.
    """
    last = [F.filter(c, lambda token: token < 0).alias(c) for c in ("a_tokens", "b_tokens")]
    pairs = aligned.select(*last).select(F.inline(F.arrays_zip("a_tokens", "b_tokens"))).toDF("a", "b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("links")).select((-1 - F.col("a")).alias("a_id"), (-1 - F.col("b")).alias("b_id"), "links")


class _Groups:
    """The tokens of one side of a batch, and where groups and documents end."""

    def __init__(self, column: pa.Array):
        tokens = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.last = tokens < 0
        self.ids = np.where(self.last, -1 - tokens, tokens)
        self.ends = np.flatnonzero(self.last) + 1
        self.group = np.cumsum(self.last) - self.last  # of every token


def _listing(a: _Groups, b: _Groups, names: np.ndarray) -> list[str]:
    """The groups of each document as text: `a1,a2|b1;a3|b2,b3`; names holds every id followed by a comma, a bar and a semicolon."""
    ids, marks = np.empty(len(a.ids) + len(b.ids), np.int64), np.zeros(len(a.ids) + len(b.ids), np.int64)
    at_a = np.arange(len(a.ids)) + np.append(0, b.ends)[a.group]
    at_b = np.arange(len(b.ids)) + a.ends[b.group]
    ids[at_a], ids[at_b] = a.ids, b.ids
    marks[at_a[a.last]], marks[at_b[b.last]] = 1, 2
    parts, cuts = names[marks, ids].tolist(), (a.first + b.first).tolist()
    return ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]


def describe_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Figures of every document's links, and its groups as text.

    counts: as `link_counts` returns them; their number is bounded by the
    vocabularies, so they are sent to every executor.  Returns one row per row
    of `aligned`: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).
    n_best: links whose count is the highest of their B token; count_sum: the
    counts of all links added up.
    """
    known = counts.toPandas().to_numpy(np.int64).reshape(-1, 3)
    links = (known[:, 0] << 32) | known[:, 1]
    order = np.argsort(links)
    top = np.zeros(int(known[:, 1].max(initial=0)) + 1, np.int64)
    np.maximum.at(top, known[:, 1], known[:, 2])
    shared = aligned.sparkSession.sparkContext.broadcast((links[order], known[order, 2], top, int(known[:, :2].max(initial=0)) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, top, ids = shared.value
        names = None
        for whole in batches:
            sizes = whole.column("a_tokens").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for i, j in slices(np.concatenate([[0], np.cumsum(sizes)]), SLICE_BYTES):
                batch = whole.slice(i, j - i)
                a, b = (_Groups(batch.column(c)) for c in ("a_tokens", "b_tokens"))
                highest = max(a.ids.max(initial=0), b.ids.max(initial=0))
                if names is None or highest >= names.shape[1]:  # some tokens may never be linked
                    names = np.array([[f"{k}{mark}" for k in range(max(ids, highest + 1))] for mark in ",|;"], dtype=object)
                mine, first = (a.ids[a.last] << 32) | b.ids[b.last], np.searchsorted(a.ends, a.first, "right")
                count = counts[np.searchsorted(links, mine)] if len(mine) else mine
                best = count == top[mine & 0xFFFFFFFF]
                n, (n_best, total) = np.diff(first), (np.diff(np.concatenate([[0], np.cumsum(x)])[first]) for x in (best, count))
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "n_a": np.diff(a.first), "n_b": np.diff(b.first), "n_groups": n,
                                                  "n_links": n, "n_best": n_best, "count_sum": total, "groups": _listing(a, b, names)})

    numbers = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return aligned.select("id", "a_tokens", "b_tokens").mapInArrow(run, f"id long, {numbers}, groups string")
