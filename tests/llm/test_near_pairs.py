"""Comparing the members of many buckets at once."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd

from tillroll.llm.near_dedup import SKETCH, bucket_keys, pairs_across
from tillroll.llm.near_features import SYMBOLS

BUCKETS = 20_000


def test_many_small_buckets_are_compared_together():
    random = np.random.default_rng(3)
    signatures = random.integers(0, 1 << 16, (BUCKETS, SYMBOLS), np.uint16)
    keys = bucket_keys(signatures)[:, 0].view(np.int64)

    def sketches() -> list[bytes]:
        return [row.tobytes() for row in np.sort(random.integers(0, 1 << 32, (BUCKETS, SKETCH), np.uint32), axis=1)]

    first, other = sketches(), sketches()
    second = [a if i % 2 else b for i, (a, b) in enumerate(zip(first, other))]  # every other pair is alike
    nodes = np.arange(2 * BUCKETS)
    group = pd.DataFrame({
        "key": np.tile(keys, 2), "node": nodes, "label": nodes, "block": 0, "i": 0, "j": 0, "n_shingles": 500,
        "signature": [s.tobytes() for s in signatures] * 2, "sketch": first + second})
    start = time.monotonic()
    found = pairs_across(group)
    assert time.monotonic() - start < 6
    assert sorted(map(tuple, found.to_numpy())) == [(i, i + BUCKETS) for i in range(1, BUCKETS, 2)]
