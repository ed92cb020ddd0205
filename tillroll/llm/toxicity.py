"""Toxicity scores from logistic regression fitted by follow-the-regularised-leader (FTRL-proximal)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.arrow_text import PUNCTUATION_AND_SPACE, hashed_words, mixed, small_batches
from tillroll.llm.storage import checkpointed

BITS = 22
DISTANCES = (1, 2, 3)
SAMPLE_ROWS = 20_000
PASSES = 5
TOXIC = 0.7


def hashed_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that each text of a batch holds, once per text, and their rows, in order of row.

    The n-grams are the words, pairs of neighbours, and skip-grams of two words with one or two
    others between. ``wanted`` marks the buckets to return; without it all are.
    """
    words = hashed_words(texts, PUNCTUATION_AND_SPACE)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    found = []
    for distance in (0, *DISTANCES):
        grams, owners = words.hashes, rows
        if distance:
            near = rows[distance:] == rows[:-distance]
            first, second = words.hashes[:-distance][near], words.hashes[distance:][near]
            grams, owners = mixed(first * np.uint64(2 * distance + 1) ^ mixed(second)), rows[distance:][near]
        buckets = (grams >> np.uint64(64 - BITS)).astype(np.int64)
        if wanted is not None:
            known = wanted[buckets]
            buckets, owners = buckets[known], owners[known]
        found.append(owners << BITS | buckets)
    distinct = np.unique(np.concatenate(found))
    return (distinct & (1 << BITS) - 1).astype(np.int32), distinct >> BITS


class FollowTheLeader:
    """Logistic regression with a learning rate per coordinate and weights that L1 keeps at 0.

    A coordinate's rate falls with the gradients it has seen, so rare n-grams still learn
    quickly. Its weight follows from two sums, ``z`` and ``n``, and stays 0 while the
    evidence ``z`` is within ``l1``.
    """

    def __init__(self, size: int, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        """One step on a text with the features ``at``."""
        at = np.append(at, len(self.z) - 1)
        own = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(own.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * own
        self.n[at] = n + gradient**2


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one model on the sample, which arrives in order of ``sample_order``."""
    texts, labels, last = [], [], None
    for batch in small_batches(batches):
        buckets, rows = hashed_features(batch.column("text"))
        parts = np.split(buckets, np.searchsorted(rows, np.arange(1, batch.num_rows)))
        for order, label, own in zip(batch.column("sample_order").to_pylist(), batch.column("toxic").to_pylist(), parts):
            if order != last:  # a row that repeats both id and text
                texts.append(own)
                labels.append(label)
            last = order
    model = FollowTheLeader(1 << BITS)
    for _ in range(PASSES):
        for own, label in zip(texts, labels):
            model.learn(own, label)
    weights = model.weights()
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(weights[at])], ["bucket", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Learn the weights that are not 0, by bucket; the bucket after the last one holds the bias.

    Learns from at most ``sample_rows`` distinct texts with a label, those with the smallest
    hashes, so numbering the documents anew changes nothing. A text is toxic if any label of
    any of its copies says so. Labels without a value or a document are left out.
    """
    order = F.xxhash64(F.coalesce("text", F.lit("")))
    labelled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = checkpointed(
        docs.select("doc_id", order.alias("sample_order")).join(labelled, "doc_id")
        .groupBy("sample_order").agg(F.min("doc_id").alias("sample_id"), F.max("toxic").cast("int").alias("toxic"))
        .orderBy("sample_order").limit(sample_rows))
    rows = docs.select("doc_id", "text", order.alias("text_order")).join(
        F.broadcast(sample), (F.col("doc_id") == F.col("sample_id")) & (F.col("text_order") == F.col("sample_order")))
    found = rows.select("text", "toxic", "sample_order").repartition(1).sortWithinPartitions("sample_order").mapInArrow(
        _fitted, "bucket int, weight double").collect()
    return {r["bucket"]: r["weight"] for r in found}


def score_toxicity(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Each document's probability of being toxic: doc_id, score and predicted (1 from ``TOXIC`` on).

    Every text is read whole. A null or empty text has no n-grams and gets the score of the
    bias alone; without weights all scores are 0.5. One row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((1 << BITS) + 1, np.float32)
        dense[list(shared.value)] = list(shared.value.values())
        used = dense != 0
        for batch in small_batches(batches):
            buckets, rows = hashed_features(batch.column("text"), used)
            sums = np.bincount(rows, weights=dense[buckets], minlength=batch.num_rows) + float(dense[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))
