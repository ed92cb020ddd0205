"""Removal of benchmark passages found by streaming documents through a suffix automaton."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillroll.llm.arrow_text import PUNCTUATION_AND_SPACE, hashed_words, small_batches, text_bytes
from tillroll.llm.language_id import SuffixAutomaton

WINDOW = 10
MOST_BENCHMARK_BYTES = 8_000_000  # every Python worker holds the automaton, about 20 times its text


class BenchmarkAutomaton:
    """A generalised suffix automaton over the words of all items, which finds their windows in a text.

    A window is ``window`` consecutive words of an item, or a whole item of fewer words.

    Nearly every state has a single transition, and its window a single item. These lie in
    flat arrays with one entry per state; dictionaries hold only the others.
    """

    def __init__(self, items: Iterable[tuple[object, np.ndarray]], window: int = WINDOW):
        items = [(item, words) for item, words in items if len(words)]
        self.window = window
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.vocabulary = np.unique(np.concatenate([words for _, words in items])) if items else np.zeros(0, np.uint64)
        numbered = [np.searchsorted(self.vocabulary, words).tolist() for _, words in items]
        automaton = SuffixAutomaton()
        for words in numbered:
            last = 0
            for word in words:
                last = automaton.extend(last, word)
        self.link, self.length = array("i", automaton.link), array("i", automaton.length)
        self.word, self.next = array("i", [-1]) * len(self.link), array("i", [-1]) * len(self.link)
        self.more_next: dict[int, int] = {}
        for state, nexts in enumerate(automaton.next):
            for word, after in nexts.items():
                if self.word[state] < 0:
                    self.word[state], self.next[state] = word, after
                else:
                    self.more_next[state << 32 | word] = after
        self.names = [item for item, _ in items]
        self.owner = array("i", [-1]) * len(self.link)
        self.more_owners: dict[int, set[int]] = {}
        self.short: dict[int, set[int]] = {}
        for number, words in enumerate(numbered):
            if len(words) < window:
                state = 0
                for word in words:
                    state = self._after(state, word)
                self.short.setdefault(state, set()).add(number)
            else:
                for _, _, state in self._matches(words, {}):
                    if self.owner[state] < 0:
                        self.owner[state] = number
                    elif self.owner[state] != number:
                        self.more_owners.setdefault(state, set()).add(number)

    def _after(self, state: int, word: int) -> int:
        """The state that a word leads to, or -1."""
        return self.next[state] if self.word[state] == word else self.more_next.get(state << 32 | word, -1)

    def _matches(self, words: list[int], short: dict[int, set[int]]) -> Iterator[tuple[int, int, int]]:
        """Windows that end at each word: (first word, word after the last, state)."""
        link, length, window, after_word = self.link, self.length, self.window, self._after
        state = size = 0
        for at, word in enumerate(words, 1):
            after = after_word(state, word)
            while after < 0 and state:
                state = link[state]
                size = length[state]
                after = after_word(state, word)
            if after < 0:
                continue
            state = after
            size += 1
            if size >= window:
                while length[link[state]] >= window:
                    state = link[state]
                size = window
                yield at - window, at, state
            if short:
                ending = state if length[state] <= size else link[state]
                while ending > 0:
                    if ending in short:
                        yield at - length[ending], at, ending
                    ending = link[ending]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Which words of a text lie in a window, and the items whose windows occur."""
        hit, found = np.zeros(len(hashes), bool), set()
        if not len(self.vocabulary) or not len(hashes):
            return hit, set()
        numbers = np.searchsorted(self.vocabulary, hashes)
        known = self.vocabulary.take(numbers, mode="clip") == hashes
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        for start, end in zip(edges[::2], edges[1::2]):  # a window holds known words only
            if end - start >= self.shortest:
                for first, after, state in self._matches(numbers[start:end].tolist(), self.short):
                    hit[start + first:start + after] = True
                    if after - first < self.window:
                        found |= self.short[state]
                    else:
                        found.add(self.owner[state])
                        found |= self.more_owners.get(state, set())
        return hit, {self.names[number] for number in found}


def without_spans(text: str, starts: np.ndarray, ends: np.ndarray, hit: np.ndarray) -> str:
    """The text without its runs of hit words, which become a single space."""
    raw, edges = text.encode(), np.flatnonzero(np.diff(hit, prepend=False, append=False))
    kept, at = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(raw[at:starts[first]])
        at = ends[after - 1]
    return b" ".join([*kept, raw[at:]]).decode()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measure each document's overlap with benchmark items and cut the overlapping spans from its text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The
    documents stream past the automaton of all items without a shuffle. Benchmarks are
    written by hand and stay small; one of over ``MOST_BENCHMARK_BYTES`` is refused before
    anything is collected.

    A null text has no words. Items with a null or empty text have no windows; items that
    repeat an item_id count once, and items without one hit words but aren't listed.
    Returns the columns ``keep``, n_words, n_hit, items (their ids as text, sorted) and
    clean_text, one row per row of ``docs``.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; at most {MOST_BENCHMARK_BYTES} fit one automaton")
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").collect()
    words = hashed_words(pa.array([r["text"] for r in rows], pa.string()), PUNCTUATION_AND_SPACE)
    items = [(r["item_id"], words.hashes[words.rows[i]:words.rows[i + 1]]) for i, r in enumerate(rows)]
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkAutomaton(items, window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in small_batches(batches):
            texts = batch.column("text")
            found = hashed_words(texts, PUNCTUATION_AND_SPACE)
            origin = text_bytes(texts)[1]
            hits, lists, clean = [], [], {}
            for i, (low, high) in enumerate(zip(found.rows[:-1], found.rows[1:])):
                hit, names = automaton.find(found.hashes[low:high])
                hits.append(int(hit.sum()))
                lists.append(sorted(names - {None}))
                if hits[-1]:
                    clean[i] = without_spans(texts[i].as_py(), found.starts[low:high] - origin[i],
                                             found.ends[low:high] - origin[i], hit)
            if clean:
                whole = texts.to_pylist()
                texts = pa.array([clean.get(i, text) for i, text in enumerate(whole)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f"kept_{i}") for i in range(len(keep))), pa.array(np.diff(found.rows)),
                 pa.array(hits, pa.int64()), pa.array(lists, pa.list_(pa.string())), texts], schema.names)

    own = StructType([StructField(f"kept_{i}", docs.schema[c].dataType) for i, c in enumerate(keep)])
    schema = StructType([*own, StructField("n_words", LongType()), StructField("n_hit", LongType()),
                         StructField("items", ArrayType(StringType())), StructField("clean_text", StringType())])
    return docs.select("text", *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep))).mapInArrow(scan, schema).select(
        *(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)), "n_words", "n_hit", "items", "clean_text")
