"""Near-duplicate groups by a multi-index join of MinHash signatures.

A signature of ``SYMBOLS`` 16-bit MinHash symbols is split into ``CHUNKS`` chunks. If two
signatures differ in fewer than 2 * ``CHUNKS`` symbols, some chunk differs in at most one
(pigeonhole). Enumerating the position of that one error gives each chunk a key per
position, over its other symbols, so every such pair meets in a bucket of equal keys. At
a similarity of 0.75 one pair in a million meets in none.

Buckets are searched in two steps that never list all pairs of a group. First each member
is compared with its bucket's smallest one, which joins most groups. Then only buckets
that still hold several groups are searched exhaustively, by signature and sketch, for
pairs across groups. Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.arrow_text import mixed, small_batches
from tillroll.llm.near_features import CHUNK_SYMBOLS, CHUNKS, SYMBOLS, shingle_sets, signatures
from tillroll.llm.storage import checkpointed, saved, small_side

PERCENT = 75
FARTHEST = SYMBOLS // 2
SKETCH = 192
SKETCH_ERROR = 0.14  # four and a half standard deviations of a partial sketch's estimate
NO_HASH = np.uint64(1 << 32)  # fills up a sketch of fewer than ``SKETCH`` hashes
BLOCK_ROWS = 1000
TASK_ROWS = 20_000
PAIRS_AT_ONCE = 50_000
SKETCHES_AT_ONCE = 5_000


def features(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, set_digest, signature, and sketch (the ``SKETCH`` smallest hashes of the set)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, bounds = shingle_sets(batch.column("text"))
            rows = iter(signatures(sets, bounds))
            short = (sets >> np.uint64(32)).astype(np.uint32)
            out = [(xxhash.xxh3_128_digest(sets[a:b].tobytes()), next(rows).tobytes(),
                    short[a:min(b, a + SKETCH)].tobytes()) if b > a else (None, None, None)
                   for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), *(pa.array(c, pa.binary()) for c in zip(*out))],
                ["doc_id", "n_shingles", "set_digest", "signature", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {kind}, n_shingles long, set_digest binary, signature binary, sketch binary")


def bucket_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of each signature (row): one per chunk and position left out of it."""
    chunks = symbols.astype(np.uint64).reshape(len(symbols), CHUNKS, CHUNK_SYMBOLS)
    keys = np.zeros((len(symbols), CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for left_out in range(CHUNK_SYMBOLS):
        for at in range(CHUNK_SYMBOLS):
            if at != left_out:
                keys[:, :, left_out] = (keys[:, :, left_out] << np.uint64(16)) | chunks[:, :, at]
    return mixed(keys.reshape(len(symbols), -1)) + np.arange(SYMBOLS, dtype=np.uint64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        keys = bucket_keys(symbols).view(np.int64)
        nodes = np.repeat(batch.column("node").to_numpy(), SYMBOLS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(nodes)], ["key", "node"])


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node connected to each node of ``pairs`` (a, b): node and label.

    Each round hooks every label to its smallest neighbour and contracts the pairs.
    """
    pairs = checkpointed(pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                         .where("high != low").distinct())
    labels = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct().withColumn("label", F.col("node"))
    while not pairs.isEmpty():
        parents = checkpointed(pairs.groupBy("high").agg(F.min("low").alias("parent")))

        def hooked(df: DataFrame, name: str) -> DataFrame:
            own = parents.select(F.col("high").alias("hooked"), "parent")
            return df.join(own, df[name] == own["hooked"], "left").withColumn(
                name, F.coalesce("parent", name)).drop("hooked", "parent")

        labels = checkpointed(hooked(labels, "label"))
        moved = hooked(hooked(pairs, "high"), "low")
        pairs = checkpointed(moved.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                             .where("high != low").distinct())
    return labels


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``PERCENT`` percent similar."""
    needed = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .join(nodes.select("node", "set_digest", "first_id"), "node"), "needed")
    ids = needed.select(F.col("first_id").alias("doc_id")).distinct()
    own = docs.select("doc_id", "text").alias("d").join(
        small_side(ids).alias("i"), F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")), "left_semi").select("text")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets, bounds = shingle_sets(batch.column("text"))
            digests = [xxhash.xxh3_128_digest(sets[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.ListArray.from_arrays(bounds.astype(np.int32), sets.view(np.int64))],
                ["set_digest", "shingles"])

    sets = saved(own.mapInArrow(shingles, "set_digest binary, shingles array<long>")
                 .join(needed.select("set_digest", "node"), "set_digest")
                 .groupBy("node").agg(F.first("shingles").alias("shingles")), "shingles")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def padded_sketches(sketches: list[bytes]) -> np.ndarray:
    """One row of ``SKETCH`` hashes per set, filled up with ``NO_HASH``."""
    out = np.full((len(sketches), SKETCH), NO_HASH, np.uint64)
    for row, sketch in zip(out, sketches):
        row[:len(sketch) // 4] = np.frombuffer(sketch, np.uint32)
    return out


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sets of each row, given by their smallest hashes, can be similar enough. Sketches of small sets are complete."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = both != NO_HASH
    repeats = np.zeros(both.shape, bool)
    repeats[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    place = np.cumsum(real & ~repeats, axis=1, dtype=np.int32)
    partial = (a[:, -1] != NO_HASH) | (b[:, -1] != NO_HASH)
    union = np.where(partial, np.minimum(place[:, -1], SKETCH), place[:, -1])
    common = (repeats & (place <= union[:, None])).sum(axis=1)
    return common >= (PERCENT / 100 - np.where(partial, SKETCH_ERROR, 0.01)) * union


def pairs_across(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of differently labelled members of a bucket that may be similar, each from one of the buckets it shares.

    The members of all buckets are compared together, some ``PAIRS_AT_ONCE`` pairs at a time. In a pair of
    blocks only members of different blocks are, as each block also comes alone.
    """
    group = group.sort_values(["key", "label"], ignore_index=True)
    keys, labels, nodes, blocks, sizes = (group[c].to_numpy() for c in ("key", "label", "node", "block", "n_shingles"))
    one_block = group["i"].iloc[0] == group["j"].iloc[0]
    symbols = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(-1, SYMBOLS)
    shared_keys, sketches = bucket_keys(symbols).view(np.int64), padded_sketches(group["sketch"].tolist())

    # Members of the bucket's largest group need no comparison of their own: the others meet them.
    runs = group.groupby(["key", "label"], sort=False)["node"].transform("size")
    largest = runs.groupby(keys).transform("idxmax").to_numpy()
    others = np.flatnonzero(labels != labels[largest])
    start, end = np.searchsorted(keys, keys[others], "left"), np.searchsorted(keys, keys[others], "right")
    until = np.cumsum(end - start)
    found = [np.empty((0, 2), np.int64)]
    for turn in np.split(np.arange(len(others)), np.flatnonzero(np.diff(until // PAIRS_AT_ONCE)) + 1):
        width = (end - start)[turn]
        a = np.repeat(others[turn], width)
        b = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(start[turn], width)
        for fits in (
            lambda: (labels[a] != labels[b]) & (one_block | (blocks[a] != blocks[b])),
            lambda: 100 * np.minimum(sizes[a], sizes[b]) >= PERCENT * np.maximum(sizes[a], sizes[b]),
            lambda: (symbols[a] != symbols[b]).sum(axis=1) <= FARTHEST,
            lambda: shared_keys[a, (shared_keys[a] == shared_keys[b]).argmax(axis=1)] == keys[a],
        ):
            kept = fits()
            a, b = a[kept], b[kept]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        for some in np.array_split(pairs, 1 + len(pairs) // SKETCHES_AT_ONCE):
            near = some[may_be_similar(sketches[some[:, 0]], sketches[some[:, 1]])]
            found.append(np.sort(nodes[near], axis=1))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def across_groups(members: DataFrame, buckets: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) between groups that still share a bucket.

    Buckets of over ``BLOCK_ROWS`` members are searched as pairs of blocks, so no task holds more than two blocks.
    """
    labelled = checkpointed(members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    several = labelled.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    several = checkpointed(several.where("low != high").select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"), "n"))
    total = several.agg(F.sum("n")).first()[0] or 0
    parts = max(1, total // BLOCK_ROWS)
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    spread = (
        labelled.join(several, "key").withColumn("block", block).withColumn("other", other)
        .select("key", "node", "label", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                F.when(F.col("blocks") == 1, F.pmod("key", F.lit(parts))).otherwise(F.col("key")).alias("part"))
        .join(nodes.select("node", "n_shingles", "signature", "sketch"), "node")
    )
    # Comparing takes much longer than reading, so the tasks are made by rows and not by bytes.
    spread = spread.repartition(1 + total // TASK_ROWS, "part", "i", "j")
    return spread.groupBy("part", "i", "j").applyInPandas(pairs_across, "a long, b long").distinct()


def near_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked by near-equal text and keep the smallest doc_id of each group.

    Words are split at ASCII white space with A-Z lower-cased. A document's set holds its
    distinct 5-word shingles (of fewer words: the whole sequence); two are linked if their
    sets' intersection is at least 75% of the union. A text that is null or has no words
    has an empty set and stays alone. Rows that repeat a doc_id keep their own sets. A null
    doc_id is larger than any other, and a group of only such rows has a null component_id.

    Returns doc_id, n_shingles, component_id and kept, one row per row of ``docs``.
    """
    found = saved(features(docs), "features")
    nodes = saved(
        found.where("set_digest IS NOT NULL").groupBy("set_digest").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    keys = saved(nodes.select("node", "signature").mapInArrow(_keyed, "key long, node long"), "keys")
    buckets = saved(keys.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("n")).where("n > 1"), "buckets")
    members = saved(keys.join(buckets, "key"), "members")
    to_center = checkpointed(members.where("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct())
    links = checkpointed(confirmed(to_center, nodes, docs))
    labels = components(links)
    late = checkpointed(across_groups(members.select("key", "node"), buckets, nodes, labels))
    if not late.isEmpty():
        labels = components(links.unionByName(confirmed(late, nodes, docs)))
    grouped = nodes.select("node", "set_digest", "first_id").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    classes = saved(grouped.join(smallest, "label").select("set_digest", "component_id"), "classes")
    component = F.when(F.col("set_digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", "set_digest").join(classes, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
