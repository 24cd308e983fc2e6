"""Numpy helpers for tasks that work on whole Arrow batches of texts.

Texts stay in one byte buffer; word and window hashes come from differences of
prefix sums, so the cost per byte is a few vectorised passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers; similar inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers[0][:n], _powers[1][:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start in them (plus the end); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), starts


def row_chunks(starts: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes together, or one longer row alone."""
    lo, rows = 0, len(starts) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + limit, "right")) - 1)
        yield lo, min(hi, rows)
        lo = min(hi, rows)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit hash per span [start, end); equal bytes give equal hashes at any place."""
    inverse = _power_tables(len(sums))[1]
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without white space, A-Z lower-cased) and each row's first word (plus the end).

    ``starts`` are the rows' starts in ``data`` and its end.
    """
    data = _LOWER[data]
    inside = ~_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    edges = starts[(starts > 0) & (starts < len(data))]
    before[edges] = False
    after[edges - 1] = False
    first = np.flatnonzero(inside & ~before)
    last = np.flatnonzero(inside & ~after) + 1
    return span_hashes(prefix_sums(data), first, last), np.searchsorted(first, starts)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles.

    Shorter rows have one shingle, their whole word sequence; rows without words have none.
    """
    data, starts = text_buffer(column)
    for lo, hi in row_chunks(starts):
        base, end = starts[lo], starts[hi]
        words, at = word_hashes(data[base:end], starts[lo:hi + 1] - base)
        joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size):
            joined = joined * np.uint64(_BASE) + words[j:j + len(joined)]
        joined = mix(joined)
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for word in words[a:b]:
                    whole = mix(np.array([whole ^ word]))[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal keys from a stream of batches that is sorted by them."""
    held: list[pa.RecordBatch] = []

    def key_of(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(k)[row].as_py() for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            column = batch.column(k)
            changed[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        if held and key_of(held[-1], held[-1].num_rows - 1) != key_of(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
