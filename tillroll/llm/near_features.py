"""Shingle sets and MinHash signatures of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillroll.llm.arrow_text import WHITE_SPACE, hashed_words, mixed

SHINGLE = 5
CHUNKS = 14
CHUNK_SYMBOLS = 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
ODD = np.uint64(0x9FB21C651E98DF25)
SALTS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) >> np.uint64(32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each text, sorted, and the bounds of each text's set.

    A text of fewer than ``SHINGLE`` words has one shingle, its whole word sequence.
    """
    words = hashed_words(texts, WHITE_SPACE)
    count = np.diff(words.rows)
    total = np.zeros(max(len(words.hashes) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        total *= ODD
        total += words.hashes[k:k + len(total)]
    total = mixed(total)
    sets, bounds = [], np.zeros(len(count) + 1, np.int64)
    for i, (start, n) in enumerate(zip(words.rows[:-1].tolist(), count.tolist())):
        if n >= SHINGLE:
            own = np.sort(total[start:start + n - SHINGLE + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif n:
            own = np.frombuffer(xxhash.xxh3_64_digest(words.hashes[start:start + n].tobytes()), np.uint64)
        else:
            own = total[:0]
        sets.append(own)
        bounds[i + 1] = bounds[i] + len(own)
    return np.concatenate(sets) if sets else total[:0], bounds


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols: a row per non-empty set, a column per hash function."""
    folded, starts = (sets >> np.uint64(32)).astype(np.uint32), bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), SYMBOLS), np.uint16)
    low = sets.astype(np.uint32) | np.uint32(1)
    for k in range(SYMBOLS):
        hashed = (folded ^ np.uint32(SALTS[k])) * np.uint32(int(SALTS[k]) * 2 + 1 & 0xFFFFFFFF)
        hashed ^= hashed >> np.uint32(15)
        hashed *= low
        least = np.minimum.reduceat(hashed, starts) if len(starts) else hashed[:0]
        out[:, k] = mixed(least.astype(np.uint64)) >> np.uint64(48)
    return out
