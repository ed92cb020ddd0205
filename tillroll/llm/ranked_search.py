"""Ranked lexical search with K2-treaps over the grid of terms and documents.

Documents are searched in blocks. A block's postings are points of a grid with a row per
term and a column per document. A compressed quadtree holds its cells that aren't empty,
each with the largest impact inside. A query follows the paths of all its terms' rows
together: its state is a range of documents and, per term, the cell that holds the term's
row over that range. The weighted maxima of these cells add up to a bound on every score
in the range, so ranges are opened in order of their bounds until none can hold a better
document than those found.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.arrow_text import PUNCTUATION_AND_SPACE, hashed_words, small_batches
from tillroll.llm.storage import saved

BLOCK_ROWS = 1 << 14
OPENED_AT_ONCE = 256
QUERY_BYTES = 8_000_000
SIDES = np.arange(2)
#: By the mask of a cell's filled quarters and a quarter: how many filled ones come before it, -1 if it is empty itself.
PLACE = np.array([[bin(mask & (1 << q) - 1).count("1") if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


def spread(x: np.ndarray) -> np.ndarray:
    """Put a 0 before every bit of 31-bit integers."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Best:
    """The ``k`` best documents of a query so far: highest score first, then smallest id (null first)."""

    def __init__(self, k: int):
        self.k, self.found = k, []

    def add(self, scores: list[int], keys: list[tuple]) -> None:
        self.found = sorted([*self.found, *((-s, key) for s, key in zip(scores, keys))])[:self.k]

    def limit(self, keys: list[tuple]) -> tuple[int, int]:
        """The score to reach, and the number of ``keys`` (sorted) that do with just this score."""
        if len(self.found) < self.k:
            return 1, len(keys)
        score, key = self.found[-1]
        return -score, bisect_right(keys, key)


class ImpactTreap:
    """A block's quadtree over points (row, column, impact), its cells stored level by level from the root."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = spread(rows) << 1 | spread(columns)
        order = np.argsort(codes, kind="stable")
        codes, most = codes[order], impacts[order].astype(np.int64)
        levels = [(most, np.zeros(len(most), np.int64), np.zeros(len(most), np.int8))]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            filled = np.bitwise_or.reduceat(1 << (codes & 3), first).astype(np.int8)
            most, codes = np.maximum.reduceat(most, first), codes[first] >> 2
            levels.append((most, first, filled))
        levels.reverse()
        starts = np.cumsum([len(level[0]) for level in levels])
        self.most = np.concatenate([*(level[0] for level in levels), [0]])
        self.filled = np.concatenate([*(level[2] for level in levels), [0]])
        self.children = np.concatenate([*(level[1] + start for level, start in zip(levels, starts)), [0]])
        self.nothing = len(self.most) - 1

    def search(self, rows: np.ndarray, weights: np.ndarray, keys: list[tuple], best: Best) -> None:
        """Add to ``best`` every document (key of its column) that belongs there; scores are sums of weight times impact."""
        inside = rows >> self.height == 0  # the block has no postings of higher rows
        rows, weights = rows[inside], weights[inside]
        if not len(rows):
            return
        cells = np.zeros((1, len(rows)), np.int64)
        levels, ranges, bounds = np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([self.most[0] * weights.sum()])
        least, ties = best.limit(keys)
        while len(bounds):
            if len(bounds) > OPENED_AT_ONCE:
                now = np.zeros(len(bounds), bool)
                now[np.argpartition(bounds, -OPENED_AT_ONCE)[-OPENED_AT_ONCE:]] = True
            else:
                now = np.ones(len(bounds), bool)
            parents, depth = cells[now], levels[now]
            quarters = (rows >> (self.height - 1 - depth)[:, None] & 1)[:, None] * 2 + SIDES[:, None]
            places = PLACE[self.filled[parents][:, None], quarters]
            below = np.where(places < 0, self.nothing, self.children[parents][:, None] + places).reshape(-1, len(rows))
            own = (np.repeat(depth + 1, 2), (ranges[now][:, None] * 2 + SIDES).ravel(), (self.most[below] * weights).sum(1))
            ended = (own[0] == self.height) & (own[2] >= least)
            if ended.any():
                best.add(own[2][ended].tolist(), [keys[i] for i in own[1][ended]])
                least, ties = best.limit(keys)
            cells = np.concatenate([cells[~now], below])
            levels, ranges, bounds = (np.concatenate([old[~now], new]) for old, new in zip((levels, ranges, bounds), own))
            open_ = (levels < self.height) & ((bounds > least) | (bounds == least) & (ranges << self.height - levels < ties))
            cells, levels, ranges, bounds = cells[open_], levels[open_], ranges[open_], bounds[open_]


def item_terms(items: DataFrame) -> list[tuple[object, np.ndarray]]:
    """The distinct hashed terms of each item_id; rows that share an id are one item."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = hashed_words(batch.column("text"), PUNCTUATION_AND_SPACE)
            terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.rows, words.rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    own = items.select("item_id", "text").mapInArrow(hashed, f"item_id {kind}, terms array<bigint>")
    found: dict[object, list] = {}
    for row in own.collect():
        found.setdefault(row["item_id"], []).extend(row["terms"])
    return [(item, np.unique(np.array(terms, np.int64)).view(np.uint64)) for item, terms in found.items() if terms]


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each text's number of terms and how often it holds those of ``vocabulary``: doc_id, n_terms, terms and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches):
            words = hashed_words(batch.column("text"), PUNCTUATION_AND_SPACE)
            at = np.searchsorted(known, words.hashes)
            hit = known.take(at, mode="clip") == words.hashes if len(known) else np.zeros(len(at), bool)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(words.rows))
            found, counts = np.unique(rows[hit] << 32 | at[hit], return_counts=True)
            bounds = pa.array(np.searchsorted(found >> 32, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (found & 0xFFFFFFFF, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.rows)), *lists], ["doc_id", "n_terms", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_terms bigint, terms array<int>, counts array<int>").where("n_terms > 0")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join the batches of a task to blocks of up to ``BLOCK_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            if held and sum(b.num_rows for b in held) + part.num_rows > BLOCK_ROWS:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ranking for items that one task can hold."""
    spark = docs.sparkSession
    queries = item_terms(items)
    vocabulary = np.unique(np.concatenate([terms for _, terms in queries])) if queries else np.zeros(0, np.uint64)
    stored = saved(postings(docs, vocabulary), "postings")
    n_docs, n_words = stored.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    place = np.empty(len(held), np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(held))  # rare terms side by side leave large cells empty
    numbered = [np.searchsorted(vocabulary, terms) for _, terms in queries]
    shared = spark.sparkContext.broadcast((place, [(place[t], weights[t]) for t in (t[held[t] > 0] for t in numbered)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of, rows_and_weights = shared.value
        best = [Best(k) for _ in rows_and_weights]
        for block in _blocks(batches):
            block = block.sort_by([("missing", "descending"), ("doc_id", "ascending")]).combine_chunks()
            terms, counts = (block[c].combine_chunks() for c in ("terms", "counts"))
            n, tf = block["n_terms"].to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            if not len(tf):
                continue
            columns = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
            lengths = 10 + 90 * n * n_docs // n_words
            treap = ImpactTreap(row_of[terms.flatten().to_numpy()], columns, 1_000_000_000 * tf // (1000 * tf + 8 * lengths[columns]))
            keys = [(i is not None, i) for i in block["doc_id"].to_pylist()]
            for (rows, own), found in zip(rows_and_weights, best):
                treap.search(rows, own, keys, found)
        found = [(item, key[1], -score) for item, own in enumerate(best) for score, key in own.found]
        numbers, ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored.withColumn("missing", F.col("doc_id").isNull()).mapInArrow(search, f"item int, doc_id {kind}, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)],
                                  f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item, of all documents.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A term weighs
    more the fewer documents hold it; its repeats in a document add ever less, and less in long
    documents (as in BM25, in whole numbers). Scores are exact, and equal ones rank by doc_id, null first.
    Items are searched for in portions of about ``QUERY_BYTES``, each over all documents.

    Null and empty texts hold no terms: such documents are never found, such items find nothing. Rows
    that share an item_id are one item; rows that share a doc_id are found one by one.
    Returns item_id, rank (from 1), doc_id and score.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // QUERY_BYTES) or 1
    found = None
    for part in range(parts):
        own = _ranked(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k)
        found = own if found is None else found.unionByName(own)
    return found
