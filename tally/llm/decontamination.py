"""Finds benchmark passages inside documents, edited ones included.

A passage counts as leaked if a document holds it with at most one word in
five inserted, deleted or replaced.  Windows as long as the passage are
embedded by a random walk that turns edit distance into Hamming distance, and
meet the passages in repeated bit-sampling hash tables; whatever meets is
verified by exact edit distance.

The walks drift apart over long passages, so these are searched by their parts:
if the whole has at most one edit per five words, so has one of its parts.

Few windows have to be embedded: one with at most k edits of an n-word passage
shares at least n - 2 - 3k of its word triples, so windows with fewer triples
of any passage are passed over without losing a leak.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.word_hashes import mix, slices, text_buffers, words_of
from tally.llm.workers import releasing

EDIT_SHARE = 5  # one edit per so many words
LEAST_WORDS = 6  # shorter passages are found as exact copies only
LEAST_EXACT = 2  # a single word is no passage: it turns up in any text
WALKS, TABLES, SAMPLED = 6, 12, 3  # chosen so that a passage with all edits allowed is met with probability 0.99
PART_WORDS = 20  # passages of twice this length are cut into parts; the walks meet up to there
BLOCK_CHARS = 20_000_000  # passages searched in one pass over the documents

# Case and ASCII punctuation don't tell words apart.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana, bopomofo and Han.
_UNSPACED = np.array([(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF),
                      (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])
# Their punctuation, and that of full width.
_MARKS = np.array([(0x3000, 0x3004), (0x3008, 0x3020), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)])


def _within(points: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which code points lie in one of the sorted ranges."""
    k = np.searchsorted(ranges[:, 0], points, side="right") - 1
    return (k >= 0) & (points <= ranges[k, 1])


def _cut_characters(plain: np.ndarray) -> np.ndarray:
    """Blank the punctuation of scripts without spaces; returns where their characters start and end."""
    at = np.flatnonzero(plain >= 0xE0)
    if not len(at):
        return at
    size = np.where(plain[at] >= 0xF0, 4, 3)
    a, b, c, d = (plain[np.minimum(at + k, len(plain) - 1)].astype(np.int64) & 0x3F for k in range(4))
    points = np.where(size == 4, (a & 7) << 18 | b << 12 | c << 6 | d, (a & 15) << 12 | b << 6 | c)
    marks = at[_within(points, _MARKS)]
    plain[marks[:, None] + np.arange(3)] = 32
    single = _within(points, _UNSPACED) & (plain[at] != 32)
    return np.concatenate([at[single], at[single] + size[single]])


def plain_words(data: np.ndarray, offsets: np.ndarray):
    """The words of some rows without regard to case and punctuation; in scripts without spaces, every character is one."""
    low = int(offsets[0])
    plain = _PLAIN[data[low : int(offsets[-1])]]
    accented = np.flatnonzero(plain[:-1] == 0xC3) + 1  # upper-case Latin letters with accents
    plain[accented[(plain[accented] <= 0x9E) & (plain[accented] != 0x97)]] += 32
    return words_of(plain, offsets - low, _cut_characters(plain))


def random_walk_keys(windows: np.ndarray) -> np.ndarray:
    """Keys of the rows of `windows` (word hashes) in each of WALKS * TABLES tables.

    Each walk reads a row three times as slowly as it moves at most: at every
    step it copies the current word, and a random bit of that word tells
    whether it moves on.  So after an edit two walks soon fall into step again.
    """
    count, size = windows.shape
    padded = np.column_stack([windows, np.zeros(count, np.uint64)])
    keys, rows = np.zeros((WALKS * TABLES, count), np.uint64), np.arange(count)
    for walk in range(WALKS):
        random = np.random.default_rng(1000 * size + walk)
        sampled = [set(random.choice(2 * size, min(SAMPLED, size), replace=False).tolist()) for _ in range(TABLES)]
        factors = random.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        at = np.zeros(count, np.int64)
        for step in range(2 * size):
            word = padded[rows, at]
            for table in range(TABLES):
                if step in sampled[table]:
                    k = walk * TABLES + table
                    keys[k] = mix(keys[k] * np.uint64(31) + word + np.uint64(1))
            at = np.minimum(at + ((word * factors[step]) >> np.uint64(63)).astype(np.int64), size)
    return keys


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, first, last) of the run of `words` closest to `item`; last is exclusive."""
    n = len(words)
    cost, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
    steps = np.arange(n + 1)
    for k, word in enumerate(item):
        above = cost + 1
        across = cost[:-1] + (words != word)
        new, origin = above.copy(), start.copy()
        better = across < above[1:]
        new[1:][better], origin[1:][better] = across[better], start[:-1][better]
        new[0], origin[0] = k + 1, 0
        # Insertions: the cheapest cell to the left plus the distance to it.
        level = new - steps
        lowest = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lowest, steps, 0))
        cost, start = lowest + steps, origin[source]
    last = int(cost.argmin())
    return int(cost[last]), int(start[last]), last


class PassageIndex:
    """Hash tables over passages: (item id, word hashes)."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = [(i, w) for i, w in items if len(w) >= LEAST_WORDS]
        # Short passages by length: their sorted hashes and their ids.
        self.short = {}
        for size in range(LEAST_EXACT, LEAST_WORDS):
            if some := sorted((int(self.runs(w, size)[0]), i) for i, w in items if len(w) == size):
                self.short[size] = np.array([h for h, _ in some], np.uint64), [i for _, i in some]
        # (passage, first word in it, words) of every part.
        self.parts = [(k, int(at[0]), w[at]) for k, (_, w) in enumerate(self.items)
                      for at in np.array_split(np.arange(len(w)), max(1, len(w) // PART_WORDS))]
        # Every triple with the parts it stands in and its place there, sorted by triple.
        triples = [self.triples(w) for *_, w in self.parts] or [np.zeros(0, np.uint64)]
        sizes = [len(t) for t in triples]
        every = np.concatenate(triples)
        order = np.argsort(every, kind="stable")
        self.known = every[order]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([np.arange(n) for n in sizes])[order]
        self.sizes = np.array([len(w) for *_, w in self.parts], np.int64)
        self.marks = np.zeros(1 << 24, bool)  # a quick look before the exact one
        self.marks[self.known >> np.uint64(40)] = True
        self.by_size: dict[int, list[int]] = defaultdict(list)
        for k, (*_, words) in enumerate(self.parts):
            self.by_size[len(words)].append(k)
        self.tables = {}
        for size, members in self.by_size.items():
            keys = random_walk_keys(np.array([self.parts[k][2] for k in members]))
            order = np.argsort(keys, axis=1, kind="stable")
            self.tables[size] = (np.take_along_axis(keys, order, axis=1), np.array(members)[order])

    @staticmethod
    def triples(words: np.ndarray) -> np.ndarray:
        return mix(words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7))

    @staticmethod
    def runs(words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of all runs of `size` words."""
        out = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            out = mix(out * np.uint64(31) + words[k : k + len(out)] + np.uint64(1))
        return out

    def copies(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """The exact copies of short passages, in the form of `leaks`."""
        out = []
        for size, (known, names) in self.short.items():
            runs = self.runs(words, size)
            low, high = np.searchsorted(known, runs, "left"), np.searchsorted(known, runs, "right")
            at = np.flatnonzero(high > low)
            rows = np.searchsorted(first, at, side="right") - 1
            end: dict[int, int] = {}
            for start, row in zip(at.tolist(), rows.tolist(), strict=True):
                if start + size > first[row + 1]:
                    continue  # runs into the next text
                if start < end.get(low[start], 0):
                    continue  # inside the copy found last
                end[low[start]] = start + size
                begin = start - int(first[row])
                out += [(row, name, begin, begin + size, 0) for name in names[low[start] : high[start]]]
        return out

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(size, first word) of the windows that share enough triples with one part of that size."""
        triples = self.triples(words)
        at = np.flatnonzero(self.marks[triples >> np.uint64(40)])
        low, high = (np.searchsorted(self.known, triples[at], side) for side in ("left", "right"))
        count = high - low
        entry = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        at, owner, place = np.repeat(at, count), self.owner[entry], self.place[entry]
        order = np.lexsort((at, owner))
        at, owner, place = at[order], owner[order], place[order]
        size = self.sizes[owner]
        edits = size // EDIT_SHARE
        least = np.maximum(1, size - 2 - 3 * edits)
        last = np.minimum(np.arange(len(at)) + least - 1, len(at) - 1)
        full = (np.arange(len(at)) + least <= len(at)) & (owner[last] == owner) & (at[last] - at <= size + edits)
        change = np.zeros(len(at) + 1, np.int64)
        np.add.at(change, np.flatnonzero(full), 1)
        np.add.at(change, np.flatnonzero(full) + least[full], -1)
        inside = np.cumsum(change[:-1]) > 0
        start, size = (at - place)[inside], size[inside]
        fits = (start >= 0) & (start + size <= len(words))
        both = np.unique(np.column_stack([size[fits], start[fits]]), axis=0)
        return both[:, 0], both[:, 1]

    def candidates(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(part, first word) of the windows that meet a part of a passage in a table."""
        found = set()
        # Windows may reach beyond the text where words are missing from the passage.
        beyond = int(self.sizes.max()) // EDIT_SHARE
        words = np.pad(words, beyond)
        sizes, starts = self.windows(words)
        for size in np.unique(sizes).tolist():
            keys, members = self.tables[size]
            of_size = starts[sizes == size]
            for part in np.array_split(of_size, len(of_size) // 50_000 + 1):
                for mine, theirs, who in zip(random_walk_keys(words[part[:, None] + np.arange(size)]), keys, members, strict=True):
                    low, high = np.searchsorted(theirs, mine, "left"), np.searchsorted(theirs, mine, "right")
                    for k in np.flatnonzero(high > low):
                        found.update((int(m), int(part[k]) - beyond) for m in who[low[k] : high[k]])
        return found

    def leaks(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(row, item id, first word, end word, edits) of every leaked passage; words count from the row's start."""
        out = self.copies(words, first)
        if len(words) < 3 or not self.items:
            return out
        near: dict[tuple[int, int], list[int]] = defaultdict(list)
        for part, start in self.candidates(words):
            item, offset, sought = self.parts[part]
            middle = min(start + len(sought) // 2, len(words) - 1)
            near[item, int(np.searchsorted(first, middle, side="right")) - 1].append(start - offset)
        for (item, row), starts in near.items():
            name, sought = self.items[item]
            margin, end = len(sought) // EDIT_SHARE + 3, -1
            # Edits before a part shift where the passage seems to start.
            shift = len(sought) // EDIT_SHARE if len(sought) >= 2 * PART_WORDS else 0
            for start in sorted(set(starts)):
                if start + shift < end:
                    continue  # inside the passage found last
                low, high = max(int(first[row]), start - margin), min(int(first[row + 1]), start + len(sought) + margin)
                if np.isin(sought, words[low:high]).sum() < len(sought) - len(sought) // EDIT_SHARE:
                    continue  # too few of its words, in whatever order
                edits, a, b = best_match(sought, words[low:high])
                if edits <= len(sought) // EDIT_SHARE and low + b > end:
                    end = low + b
                    out.append((row, name, low + a - int(first[row]), end - int(first[row]), edits))
        return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the passages of `benchmark` in whole documents.

    Returns one row per passage found: (id, item_id, first_word, end_word,
    edits); words are runs of letters and digits, or single characters in
    scripts without spaces, counted from 0 in the document, the end is
    exclusive.  Passages of two to five words are found as exact copies.  Null
    and empty texts leak nothing, nor do passages of a single word.  Equal passages are each reported; ids of
    documents may be null or repeat; other columns are ignored.  A benchmark
    larger than BLOCK_CHARS is searched in several passes, so what is sent to
    the executors stays bounded.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long"), F.col(item_text_col)).where(F.col(item_text_col).isNotNull())
    out = None
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            data, offsets = text_buffers(pa.array([t for _, t in shared.value], pa.string()))
            words = plain_words(data, offsets) if len(offsets) > 1 else None
            index = PassageIndex([(i, words.hashes[words.first[k] : words.first[k + 1]]) for k, (i, _) in enumerate(shared.value)])
            for batch in batches:
                data, offsets = text_buffers(batch.column("text"))
                ids, found = batch.column("id").to_pylist(), []
                for i, j in slices(offsets, 1 << 20):
                    part = plain_words(data, offsets[i : j + 1])
                    found += [(ids[i + row], *leak) for row, *leak in index.leaks(part.hashes, part.first)]
                columns = [pa.array([f[k] for f in found], pa.int64()) for k in range(5)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "first_word", "end_word", "edits"])

        passes = rows.mapInArrow(releasing(run), "id long, item_id long, first_word long, end_word long, edits long")
        out = passes if out is None else out.union(passes)
    return out
