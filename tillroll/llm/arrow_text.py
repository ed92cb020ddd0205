"""Vectorised word splitting and hashing over Arrow text columns.

The words of a whole record batch are found and hashed with a few numpy passes
over its UTF-8 buffer, so the cost per document does not include a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE = 1 << 15  # numpy's temporaries then stay in the processor's cache
_BASE = 0x9E3779B97F4A7C15 | 1

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

PUNCTUATION_AND_SPACE = np.ones(256, bool)
for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    PUNCTUATION_AND_SPACE[low:high] = False


class Words(NamedTuple):
    """Words of a batch: 64-bit hashes, byte spans, and the first word of each row (one more than rows)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Split record batches to about ``most`` bytes, which bounds what a task's arrays take."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row bounds in them. A null is empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    for _ in range(2):
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One random 64-bit value per byte; capital ASCII letters share those of small ones."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


def hashed_words(column: pa.Array, separator: np.ndarray) -> Words:
    """Words (longest runs of bytes outside ``separator``) of each row, hashed with A-Z as a-z."""
    data, rows = text_bytes(column)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at, end, size = 0, len(data), PIECE
    values = sums = np.zeros(0, np.uint64)  # reused, as fresh large arrays cost more than the arithmetic
    while at < end:
        stop = min(at + size, end)
        part = data[at:stop]
        gap = separator.take(part)
        if stop < end:
            breaks = np.flatnonzero(gap)
            inner = rows[np.searchsorted(rows, stop, "right") - 1]
            cut = max(breaks[-1] + 1 if len(breaks) else 0, inner - at)
            if cut <= 0:  # one word fills the piece
                size *= 2
                continue
            stop, part, gap = at + cut, part[:cut], gap[:cut]
        first = np.ones(len(part) + 1, bool)  # positions before which a word must end
        first[1:] = np.append(gap[1:], True) if len(part) else True
        opens = np.ones(len(part), bool)
        opens[1:] = gap[:-1]
        low, high = np.searchsorted(rows, (at, stop), "left")
        edges = rows[low:high] - at
        opens[edges] = True
        first[edges] = True
        starts = np.flatnonzero(~gap & opens)
        ends = np.flatnonzero(~gap & first[1:]) + 1
        up, down = _powers(size)
        if size >= len(sums):
            values, sums = np.empty(size, np.uint64), np.zeros(size + 1, np.uint64)
        own = values[:len(part)]
        _byte_values().take(part, out=own, mode="clip")
        own *= up[:len(part)]
        np.cumsum(own, out=sums[1:len(part) + 1])
        found.append((mixed((sums[ends] - sums[starts]) * down[starts]), starts + at, ends + at))
        at, size = stop, PIECE
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(rows), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return Words(hashes, starts, ends, np.searchsorted(starts, rows, "left"))
