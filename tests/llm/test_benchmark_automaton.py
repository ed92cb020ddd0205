"""The automaton of benchmark windows: a direct search finds the same, and it stays small."""

import pickle
import tracemalloc

import numpy as np

from tillroll.llm.decontaminate import BenchmarkAutomaton


def direct(items, words, window):
    hit, found = np.zeros(len(words), bool), set()
    for name, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at:at + size]) in windows:
                hit[at:at + size] = True
                found.add(name)
    return hit, found


def test_finds_what_a_direct_search_finds():
    random = np.random.default_rng(3)
    for _ in range(200):
        words, window = int(random.integers(1, 6)), int(random.integers(2, 6))
        # Few different words, so that windows overlap, repeat and belong to several items; ids repeat too.
        items = [(f"item{i % 7}", random.integers(0, words, random.integers(0, 12)).astype(np.uint64)) for i in range(9)]
        automaton = BenchmarkAutomaton(items, window)
        for _ in range(3):
            text = random.integers(0, 7, random.integers(0, 50)).astype(np.uint64)
            hit, found = automaton.find(text)
            expected_hit, expected = direct(items, text, window)
            assert (hit == expected_hit).all() and found == expected


def test_a_worker_holds_few_bytes_per_word():
    random = np.random.default_rng(4)
    items = [(f"item{i}", random.integers(0, 5000, 100).astype(np.uint64)) for i in range(500)]
    stored = pickle.dumps(BenchmarkAutomaton(items))
    tracemalloc.start()
    automaton = pickle.loads(stored)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(automaton.names) == 500 and held < 200 * 50_000
