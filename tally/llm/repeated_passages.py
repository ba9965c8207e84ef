"""Removes passages that already stand elsewhere in the corpus.

A window of `WINDOW` words is a repeat if the same words start earlier: in a
document with a smaller id, or before it in the same document.  Every word
that a repeated window covers is removed.

Windows are compared by hash.  Each task sorts the windows of a few megabytes
of text and settles the repeats among them itself, so however common a passage
is, a task passes on one copy of it.  What is left goes to shards by hash, as
packed arrays, and each shard finds the earliest start of every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.word_hashes import mix, slices, text_buffers, words_of

WINDOW = 20
SHARD_BYTES = 1 << 22  # text whose windows meet in one shard
SLICE_BYTES = 1 << 23


def window_hashes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every window that lies within one row."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(len(hashes) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k : len(out) + k]
    end = np.repeat(first[1:], np.diff(first))[: len(out)]
    at = np.flatnonzero(np.arange(len(out)) + WINDOW <= end)
    return mix(out[at]), at


def repeats(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows start earlier as well, among those given."""
    order = np.lexsort((starts, ids, hashes))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return again


def _pack(values: np.ndarray, size: int) -> bytes:
    """The low `size` bytes of each value."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].tobytes()


def _narrow(values: np.ndarray) -> bytes:
    """Values from 0 up, in as few bytes each as the largest needs."""
    return _pack(values, max(1, (int(values.max(initial=0)).bit_length() + 7) // 8))


def _unpack(packed: bytes, size: int) -> np.ndarray:
    """Undo `_pack`; the size follows from the number of values."""
    out = np.zeros((len(packed) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(packed, np.uint8).reshape(-1, size)
    return out.view("<u8").ravel()


def _windows(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Packed windows for each of 2**bits shards; repeats that the task itself found travel along without a hash."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        ids = batch.column("id").to_numpy()
        for i, j in slices(offsets, SLICE_BYTES):
            words = words_of(data, offsets[i : j + 1])
            hashes, at = window_hashes(words.hashes, words.first)
            row = np.searchsorted(words.first, at, side="right") - 1
            owner, start = ids[i:j][row], at - words.first[row]
            again = repeats(hashes, owner, start)
            shard = np.where(again, mix(owner.astype(np.uint64)), hashes) >> np.uint64(64 - bits)
            order = np.lexsort((again, shard))
            hashes, owner, start, again, shard = (x[order] for x in (hashes, owner, start, again, shard))
            bounds = np.append(np.flatnonzero(np.diff(shard, prepend=np.uint64(1 << 63))), len(shard))
            rows = []
            for a, b in zip(bounds, bounds[1:]):
                new = b - int(again[a:b].sum())
                low = int(owner[a:b].min())
                rows.append((int(shard[a]), int(b - a), low, _pack(hashes[a:new], 7), _narrow(owner[a:b] - low), _narrow(start[a:b])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                             names=["shard", "n", "low", "hashes", "owners", "starts"])


def _opened(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, owners, starts) of packed rows."""
    for row in rows.select(["n", "low", "hashes", "owners", "starts"]).to_pylist():
        owner, start = (_unpack(row[c], len(row[c]) // row["n"]).astype(np.int64) for c in ("owners", "starts"))
        yield _unpack(row["hashes"], 7), owner + row["low"], start


def _settle(table: pa.Table, bits: int) -> pa.Table:
    """The repeated windows of one shard, packed for each of 2**bits groups of documents."""
    hashes, owners, starts, done = [], [], [], []
    for mine, owner, start in _opened(table):
        hashes.append(mine)
        owners.append(owner[: len(mine)])
        starts.append(start[: len(mine)])
        done.append((owner[len(mine) :], start[len(mine) :]))
    again = repeats(*map(np.concatenate, (hashes, owners, starts)))
    owner = np.concatenate([np.concatenate(owners)[again], *[d[0] for d in done]])
    start = np.concatenate([np.concatenate(starts)[again], *[d[1] for d in done]])
    group = (mix(owner.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    owner, start, group = owner[order], start[order], group[order]
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    rows = [(int(group[a]), int(b - a), int(owner[a:b].min()), b"", _narrow(owner[a:b] - owner[a:b].min()), _narrow(start[a:b]))
            for a, b in zip(bounds, bounds[1:])]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                names=["documents", "n", "low", "hashes", "owners", "starts"])


def _by_document(table: pa.Table) -> pa.Table:
    """(id, first words of its repeated windows) for one group of documents."""
    opened = list(_opened(table))
    owner, start = (np.concatenate([o[k] for o in opened]) for k in (1, 2))
    order = np.argsort(owner, kind="stable")
    owner, start = owner[order], start[order].astype(np.int32)
    heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    bounds = np.append(heads, len(owner)).astype(np.int32)
    return pa.table({"id": pa.array(owner[heads]), "repeats": pa.Array.from_buffers(
        pa.binary(), len(heads), [None, pa.py_buffer(bounds * 4), pa.py_buffer(start)])})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words that repeated windows cover."""
    for batch in batches:
        data, offsets = text_buffers(batch.column("text"))
        covered = batch.column("repeats").to_pylist()
        for i, j in slices(offsets, SLICE_BYTES):
            low = int(offsets[i])
            words = words_of(data, offsets[i : j + 1])
            raw, kept, removed = data[low : int(offsets[j])].tobytes(), [], []
            for r in range(j - i):
                a, b = words.first[r], words.first[r + 1]
                keep = np.ones(b - a, bool)
                if covered[i + r]:
                    change = np.zeros(b - a + 1, np.int64)
                    start = np.frombuffer(covered[i + r], np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + WINDOW, -1)
                    keep = np.cumsum(change[:-1]) == 0
                s, e = words.starts[a:b][keep].tolist(), words.ends[a:b][keep].tolist()
                kept.append(b" ".join([raw[x:y] for x, y in zip(s, e, strict=True)]).decode())
                removed.append(int(b - a - len(s)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(i, j - i), pa.array(kept, pa.string()), pa.array(np.diff(words.first)), pa.array(removed, pa.int64())],
                names=["id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove repeated passages of `WINDOW` or more words from whole documents.

    Returns one row per row of `docs`: (id, text, n_words, n_removed); text holds
    the words that stay, joined by one space.  Words are runs of characters
    other than ASCII white space.  Windows are judged on the input, not on what
    is left.  Null and empty texts have no words; rows with a null id neither
    repeat others nor are repeated.  Ids are unique longs; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(31, max(4, (size // SHARD_BYTES).bit_length()))
    packed = rows.where("id is not null").mapInArrow(partial(_windows, bits=bits), "shard long, n long, low long, hashes binary, owners binary, starts binary")
    packing = "n long, low long, hashes binary, owners binary, starts binary"

    def settle(table: pa.Table) -> pa.Table:
        return _settle(table, bits)

    found = packed.groupBy("shard").applyInArrow(settle, f"documents long, {packing}")
    by_document = found.groupBy("documents").applyInArrow(_by_document, "id long, repeats binary")
    return rows.join(by_document, "id", "left").mapInArrow(_cut, "id long, text string, n_words long, n_removed long")
