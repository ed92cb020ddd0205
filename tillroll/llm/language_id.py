"""Language identification by cross-parsing against labelled text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.arrow_text import small_batches, text_bytes

SAMPLE_ROWS = 200
EXCERPT = 400
LEARNED_BYTES = 30_000
BLOCK = 256
UNKNOWN = "und"


class SuffixAutomaton:
    """All substrings of a sequence: transitions, suffix links and longest lengths of its states."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def extend(self, last: int, symbol: int) -> int:
        """Append a symbol after the state ``last``; returns the state of the longer sequence."""
        nexts, link, length = self.next, self.link, self.length
        if symbol in nexts[last]:
            state = nexts[last][symbol]
            return state if length[state] == length[last] + 1 else self._split(last, symbol, state)
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in nexts[at]:
            nexts[at][symbol] = new
            at = link[at]
        if at >= 0:
            state = nexts[at][symbol]
            link[new] = state if length[state] == length[at] + 1 else self._split(at, symbol, state)
        return new

    def _split(self, at: int, symbol: int, state: int) -> int:
        """Separate the sequences of ``state`` that are no longer than the one through ``at``."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[state])
        self.link[state] = copy
        while at >= 0 and self.next[at].get(symbol) == state:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy


def _letters(texts: pa.Array) -> pa.Array:
    """Lower-cased texts in which each run of other characters than letters is one space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM]+", " ")


@lru_cache(maxsize=2)
def _parsers(samples: tuple[bytes, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Symbols of bytes, and per language a table from state and symbol to twice the next state's row, odd at a phrase's end.

    Where the current phrase can't go on, the next one begins with the symbol.
    """
    known = sorted(set(b"".join(samples)))
    symbols = np.zeros(256, np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    width, tables = len(known) + 1, []
    for sample in samples:
        automaton, last = SuffixAutomaton(), 0
        for byte in sample:
            last = automaton.extend(last, int(symbols[byte]))
        begin = np.full(width, len(automaton.next) * width, np.int32)  # after an unknown byte: a state that matches nothing
        for symbol, state in automaton.next[0].items():
            begin[symbol] = state * width
        table = np.tile(begin * 2 + 1, (len(automaton.next) + 1, 1))
        for state, following in enumerate(automaton.next):
            for symbol, to in following.items():
                table[state, symbol] = to * width * 2
        tables.append(table.ravel())
    return symbols, tables


def phrases(texts: pa.Array, samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """How many phrases each text (row) splits into against each sample (column), and the texts' lengths in bytes.

    A phrase is the longest match with any part of the sample; a sample's parsing of a text
    starts anew every ``BLOCK`` bytes, which lets all blocks of a batch advance together.
    """
    symbols, tables = _parsers(samples)
    data, rows = text_bytes(texts)
    lengths = np.diff(rows)
    per_row = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), per_row)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start = rows[:-1][owner] + number * BLOCK
    size = np.minimum(rows[1:][owner] - start, BLOCK)
    order = np.argsort(-size, kind="stable")
    start, size, owner = start[order], size[order], owner[order]
    counts = np.zeros((len(lengths), len(tables)))
    for low in range(0, len(start), 4096):
        begin, left = start[low:low + 4096], size[low:low + 4096]
        states = np.zeros((len(tables), len(begin)), np.int32)
        ends = np.ones((len(tables), len(begin)), np.int32)
        for step in range(int(left[0])):
            live = int(np.searchsorted(-left, -step, "left"))
            symbol = symbols.take(data.take(begin[:live] + step))
            for i, table in enumerate(tables):
                moved = table.take(states[i, :live] + symbol)
                ends[i, :live] += moved & 1
                np.right_shift(moved, 1, out=states[i, :live])
        for i in range(len(tables)):
            counts[:, i] += np.bincount(owner[low:low + 4096], weights=ends[i], minlength=len(lengths))
    return counts, lengths


def labelled_samples(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Up to ``sample_rows`` excerpts of ``excerpt`` characters per language, of the texts with the smallest hashes.

    Copies of a text count once. Each language keeps its own text, up to ``LEARNED_BYTES``, however
    little another one has. The documents' ids play no part.
    """
    spread = F.xxhash64("text")
    start = 1 + F.pmod(spread, F.greatest(F.char_length("text") - excerpt, F.lit(1)))
    best = Window.partitionBy("lang").orderBy("hash", "part")
    chosen = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", spread.alias("hash"), F.substr("text", start.cast("int"), F.lit(excerpt)).alias("part")).distinct()
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= sample_rows)
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "part"))).alias("parts"))
        .orderBy("lang").collect()
    )
    texts = {r["lang"]: " ".join(_letters(pa.array([p["part"] for p in r["parts"]])).to_pylist()).encode() for r in chosen}
    return {lang: text[:LEARNED_BYTES] for lang, text in texts.items() if text.strip()}


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """Predict each text's language: the one whose labelled text describes it at the least cost.

    A phrase costs the logarithm of the places it can point to: the sample's bytes and one of
    each byte value. A long sample gives longer phrases at a higher price, so samples of any
    lengths compare. The score is the winner's share (1 if only one language is known). A null text or one without a letter is ``und``
    with score 0, and so is every text when nothing was learned. Ties go to the first
    language by name. Returns doc_id, lang_pred and score, one row per row of ``docs``.
    """
    names, learned = list(samples), tuple(samples.values())
    price = np.log([len(sample) + 256 for sample in learned])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column = batch.column("text").fill_null("")
            some = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
            best, score = np.zeros(len(column), int), np.zeros(len(column))
            if learned:
                counts, _ = phrases(_letters(column), learned)
                cost = counts * price
                share = np.exp(-np.minimum(cost - cost.min(axis=1, keepdims=True), 700))
                best, score = cost.argmin(axis=1), 1 / share.sum(axis=1)
            known = some & bool(learned)
            found = np.where(known, np.array([*names, UNKNOWN], object)[np.where(known, best, len(names))], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
