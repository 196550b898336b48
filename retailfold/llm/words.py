"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the control characters 9 to 13. In UTF-8
those separators never occur inside a character, so words can be found and hashed on the raw bytes
of a whole Arrow batch without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; bounds the temporary arrays (about 60 bytes for each byte of text).
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = _BYTES.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that all bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES_LOWER = _VALUES[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the n + 1 offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every row.

    Returns the 64-bit hashes in text order and n + 1 offsets into them, one range for each row.
    A word's hash does not depend on where it stands; words may be of any length.
    """
    values = _VALUES_LOWER if lower else _VALUES
    up, down = (_powers(base, min(len(data), BLOCK_BYTES) + 1) for base in (_BASE, _INVERSE))
    hashes, firsts = [], []
    at, n, open_word = 0, len(data), False
    breaks = offsets[1:-1]
    while at < n:
        end = min(n, at + BLOCK_BYTES)
        block = data[at:end]
        inside = ~SEPARATOR[block]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        row_starts = breaks[np.searchsorted(breaks, at) : np.searchsorted(breaks, end)] - at
        start[row_starts] = inside[row_starts]
        continues = bool(open_word and inside[0] and not (len(row_starts) and row_starts[0] == 0))
        if continues:
            start[0] = True
        first = np.flatnonzero(start)
        if len(first):
            powers = values[block] * up[: len(block)]
            powers[~inside] = 0
            word = np.add.reduceat(powers, first) * down[first]
            if continues:
                hashes[-1][-1:] += word[:1] * np.uint64(pow(_BASE, at - int(firsts[-1][-1]), 1 << 64))
                word, first = word[1:], first[1:]
            if len(word):
                hashes.append(word)
                firsts.append(first + at)
        open_word = bool(inside[-1])
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(firsts), offsets)


def row_blocks(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each (at least one row), to bound memory."""
    lengths = np.diff(text_bytes(batch.column(column))[1])
    if not len(lengths):
        return
    part = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def windows(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words that lies within a row; a shorter row with words gives one run of all its words."""
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    starts = np.repeat(offsets[:-1] - out_offsets[:-1], n) + np.arange(out_offsets[-1])
    ends = np.repeat(offsets[1:], n)
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    short = np.flatnonzero(starts + size > ends)
    for i in range(size):
        word = padded[starts + i]
        word[short[starts[short] + i >= ends[short]]] = 0
        out = out * np.uint64(_BASE) + word
    return mix(out), out_offsets
