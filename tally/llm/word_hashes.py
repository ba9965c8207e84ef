"""Word and shingle hashes straight from Arrow text columns, without a Python object per word.

A word is a maximal run of characters other than ASCII white space
(`[^\\x20\\x09-\\x0D]+`), taken as written.  Equal words have equal 64-bit
hashes in every batch and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_PIECE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _PIECE + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some rows: word i spans bytes starts[i]:ends[i]; row r has words first[r]:first[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte range, in pieces that fit in cache; long ranges fold piece by piece."""
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + _PIECE, side="right"))
        if j <= i:  # one word longer than a piece
            total, length = 0, int(ends[i]) - low
            for at in range(0, length, _PIECE):
                part = data[low + at : min(low + at + _PIECE, int(ends[i]))].astype(np.uint64) + np.uint64(1)
                total = (total * _BASE + int((part * _POWER[: len(part)]).sum(dtype=np.uint64))) & _MASK
            out[i] = total
            i += 1
            continue
        part = data[low : int(ends[j - 1])].astype(np.uint64)
        part += np.uint64(1)
        part *= _POWER[: len(part)]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part, out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the len + 1 row offsets of a text column; nulls are empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    return np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8), offsets


def words_of(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The words of the rows that `offsets` cuts from `data`; byte positions count from the first row.

    Words also end at the positions in `cuts`, which count from the first row too.
    """
    low, high = int(offsets[0]), int(offsets[-1])
    data, offsets = data[low:high], offsets - low
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.empty_like(solid)
    before[1:] = solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    before[heads] = False
    if cuts is not None:
        before[cuts[cuts < len(data)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    if cuts is not None:
        after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(_range_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def slices(offsets: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges holding about `size` bytes each; a longer row stands alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def shingles_of(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and the len + 1 offsets of the rows.

    A row with fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    last = np.repeat(words.first[1:], made) - 1
    padded = np.append(words.hashes, np.uint64(0))
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        here = at + k
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + np.where(here <= last, padded[np.minimum(here, len(words.hashes))], np.uint64(k + 1))
    return mix(out), first
