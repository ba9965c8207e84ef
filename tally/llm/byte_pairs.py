"""Byte-pair encoding and decoding of texts with an existing byte-level vocabulary.

Words are encoded by guess and check.  A greedy longest match proposes the
tokens of every new word.  A proposal is right exactly if every two neighbours
are compatible, that is, if their joined bytes encode to just these two
tokens; all neighbours of a batch are looked up together in a sorted table of
known pairs.  Only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.workers import releasing

# The word pattern that byte-level vocabularies of this kind were made with.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 150_000  # words whose tokens a worker remembers; then it starts afresh
KNOWN_PAIRS = 2_000_000
SHORT_WORD = 64  # words of at most so many bytes are merged side by side
HEAD = 4
CHUNK_SIZE = 1 << 20


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with the byte-level vocabulary file `content` (JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = _byte_alphabet()
        raw = {token: bytes(alphabet[c] for c in token) for token in spec["model"]["vocab"]}
        self.ids = {raw[token]: i for token, i in spec["model"]["vocab"].items()}
        self.rank_of, self.merged = {}, []  # rank of a pair of tokens; the token it becomes, by rank
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.rank_of[self.ids[raw[left]], self.ids[raw[right]]] = rank
            self.merged.append(self.ids[raw[left] + raw[right]])
        self.reach: dict[bytes, int] = {}  # length of the longest token that starts with these HEAD bytes
        for token in self.ids:
            self.reach[token[:HEAD]] = max(len(token), self.reach.get(token[:HEAD], 0))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.lengths = [len(token) for token in self.bytes]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.size = size
        # The merges once more, as sorted codes of their pairs.
        codes = np.array([left * (size + 1) + right for left, right in self.rank_of], np.int64)
        order = np.argsort(codes)
        self.codes, self.ranks = np.append(codes[order], -1), np.append(np.array([*self.rank_of.values()], np.int32)[order], 0)
        self.results = np.array(self.merged, np.int32)
        self.words = regex.compile(WORD_PATTERN)
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.known: dict[str, bytes] = {}
        self.forget()
        self.pairs, self.compatible = np.zeros(0, np.int64), np.zeros(0, bool)

    def merge(self, parts: list[int]) -> list[int]:
        """Merge neighbours in rank order until none can be merged: the definition of the encoding.

        A heap of ranked neighbours over a linked list keeps long words near linear.
        """
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        parts = list(parts)
        heap = [(self.rank_of[p], i, *p) for i in range(len(parts) - 1) if (p := (parts[i], parts[i + 1])) in self.rank_of]
        heapify(heap)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (parts[a], parts[b]) in self.rank_of:
                    heappush(heap, (self.rank_of[parts[a], parts[b]], a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens; pairs that never merge come after all others."""
        codes = left.astype(np.int64) * (self.size + 1) + right
        at = np.searchsorted(self.codes[:-1], codes)
        return np.where(self.codes[at] == codes, self.ranks[at], len(self.merged)).astype(np.int32)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """`merge` for many words, as packed ids; short words of similar length take their steps together."""
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        while order and len(words[order[-1]]) > SHORT_WORD:
            k = order.pop()
            out[k] = np.array(self.merge([self.single[b] for b in words[k]]), "<u4").tobytes()
        for at in range(0, len(order), 2048):
            group = order[at : at + 2048]
            for k, ids in zip(group, self._merge_short([words[k] for k in group]), strict=True):
                out[k] = ids
        return out

    def _merge_short(self, words: list[bytes]) -> Iterator[bytes]:
        """One row of tokens per word; every step merges the best pair of each row that still has one."""
        sizes = np.array([len(w) for w in words])
        parts = np.full((len(words), int(sizes.max()) + 2), self.size, np.int32)
        parts[np.arange(parts.shape[1]) < sizes[:, None]] = np.array(self.single, np.int32)[np.frombuffer(b"".join(words), np.uint8)]
        done, live = parts.copy(), np.arange(len(words))
        ranks, columns = self._ranks(parts[:, :-1], parts[:, 1:]), np.arange(parts.shape[1] - 1)
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            more = best < len(self.merged)
            done[live[~more]] = parts[~more]
            live, parts, ranks, at, best = (x[more] for x in (live, parts, ranks, at, best))
            rows = np.arange(len(live))
            # The merged token takes the place of its left part, and all that follows moves up.
            later = columns > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            parts[rows, at] = self.results[best]
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, at + 1])
            inner = at > 0
            ranks[rows[inner], at[inner] - 1] = self._ranks(parts[rows[inner], at[inner] - 1], parts[rows[inner], at[inner]])
        real = done != self.size
        packed, ends = done[real].astype("<u4").tobytes(), np.cumsum(real.sum(axis=1) * 4).tolist()
        return (packed[a:b] for a, b in zip([0, *ends], ends))

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches from the left: the tokens of all words, and where each word's begin."""
        ids, reach, lengths, out, first = self.ids, self.reach, self.lengths, [], [0]
        for word in words:
            at, end = 0, len(word)
            while at < end:
                size = reach.get(word[at : at + HEAD], HEAD - 1)
                while (token := ids.get(word[at : at + size])) is None:
                    size -= 1
                out.append(token)
                at += lengths[token]
            first.append(len(out))
        return np.array(out, np.int64), np.array(first)

    def _compatible(self, codes: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens (left * size + right) stays as it is when encoded together."""
        if len(self.pairs) > KNOWN_PAIRS:
            self.pairs, self.compatible = self.pairs[:0], self.compatible[:0]
        wanted = np.unique(codes)
        new = np.setdiff1d(wanted, self.pairs, assume_unique=True)
        if len(new):
            left, right = (x.tolist() for x in np.divmod(new, self.size))
            joined = self.merge_all([self.bytes[a] + self.bytes[b] for a, b in zip(left, right, strict=True)])
            pairs = np.column_stack([left, right]).astype("<u4").tobytes()
            fits = np.array([ids == pairs[8 * k : 8 * k + 8] for k, ids in enumerate(joined)])
            merged = np.concatenate([self.pairs, new])
            order = np.argsort(merged, kind="stable")
            self.pairs, self.compatible = merged[order], np.concatenate([self.compatible, fits])[order]
        return self.compatible[np.searchsorted(self.pairs, codes)]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet."""
        raw = [w.encode() for w in words]
        flat, first = self.propose(raw)
        inner = np.ones(max(0, len(flat) - 1), dtype=bool)
        inner[first[1:-1] - 1] = False  # the last token of a word and the first of the next
        at = np.flatnonzero(inner)
        wrong = at[~self._compatible(flat[at] * self.size + flat[at + 1])] if len(at) else at
        failing = np.unique(np.searchsorted(first, wrong, side="right") - 1).tolist()
        packed, ends = flat.astype("<u4").tobytes(), (first * 4).tolist()
        self.known.update(zip(words, (packed[a:b] for a, b in zip(ends, ends[1:])), strict=True))
        self.known.update(zip([words[k] for k in failing], self.merge_all([raw[k] for k in failing]), strict=True))

    def split(self, text: str) -> list[str]:
        """The words of a text; strings of special tokens stand alone."""
        if self.specials is None or not any(t in text for t in self.special):
            return self.words.findall(text)
        out = []
        for part in self.specials.split(text):
            out += [part] if part in self.special else self.words.findall(part)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [self.split(t) for t in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            self.learn(new)
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, words)), "<u4") for words in split]

    def forget(self) -> None:
        """Drop the remembered words."""
        self.known = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    """The content of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_CODECS: dict[int, BytePairCodec] = {}


def _codec(content: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    key = hash(content)
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(content)
    return _CODECS[key]


def _ranges(sizes: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to about CHUNK_SIZE each."""
    start, end, total = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= CHUNK_SIZE:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, strings of special tokens included as these tokens.

    vocabulary: content of a byte-level vocabulary file (see `read_vocabulary`).
    Returns one row per row of `docs`: (id, ids array<int>).  Null and empty
    texts have no ids; ids may be null or repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for i, j in _ranges(pc.binary_length(texts).to_pylist()):
                rows = codec.encode(texts.slice(i, j - i).to_pylist())
                first = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(first, np.concatenate(rows).view(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), lists], names=["id", "ids"])
        codec.forget()  # the process may live on with other work

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(releasing(run), "id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode (id, ids) rows, as `encode_texts` returns them, to (id, ids, packed, text).

    packed holds the ids as little-endian unsigned 32-bit integers, the form of
    token files.  Null ids decode to an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            column = batch.column("ids")
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)
            first = np.concatenate([[0], np.cumsum(lengths)])
            for i, j in _ranges(lengths):
                texts = pa.array([codec.decode(values[a:b]) for a, b in zip(first[i:j], first[i + 1 : j + 1])], pa.string())
                packed = pa.array([values[a:b].astype("<u4").tobytes() for a, b in zip(first[i:j], first[i + 1 : j + 1])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(i, j - i), column.slice(i, j - i), packed, texts],
                                                 names=["id", "ids", "packed", "text"])

    return encoded.select("id", "ids").mapInArrow(releasing(run), "id long, ids array<int>, packed binary, text string")
