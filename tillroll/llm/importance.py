"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.arrow_text import PUNCTUATION_AND_SPACE, WHITE_SPACE, hashed_words, small_batches
from tillroll.llm.storage import checkpointed

BITS = 20
BLOCKS = 256
SMOOTHING = 1.0
TOLERATED = 2.0
SAMPLE_ROWS = 20_000
NOT_A_MARK = ~PUNCTUATION_AND_SPACE | WHITE_SPACE
REPEATS = 4
PHRASE = 4
AGAIN = np.uint64(0x5851F42D4C957F2D)


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a batch, and their rows.

    The n-grams are the words, the runs of punctuation, and a marker, the same for all
    words, for each word at which a phrase of up to ``PHRASE`` words has repeated ``REPEATS`` times.
    """
    words, marks = hashed_words(texts, PUNCTUATION_AND_SPACE), hashed_words(texts, NOT_A_MARK)
    word_rows, mark_rows = (np.repeat(np.arange(len(texts)), np.diff(w.rows)) for w in (words, marks))
    repeated = np.zeros(len(word_rows), bool)
    for size in range(1, PHRASE + 1):
        same = (words.hashes[size:] == words.hashes[:-size]) & (word_rows[size:] == word_rows[:-size])
        so_far, least = np.append(0, np.cumsum(same)), REPEATS * size
        repeated[least + size - 1:] |= so_far[least:] - so_far[:-least] == least
    again = np.flatnonzero(repeated)
    hashes = np.concatenate([words.hashes, marks.hashes, np.full(len(again), AGAIN)])
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate([word_rows, mark_rows, word_rows[again]])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of a partition's texts, and of those in the target sample, as blocks of buckets."""
    raw, target = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
    for batch in small_batches(batches):
        buckets, rows = hashed_grams(batch.column("text"))
        chosen = np.asarray(batch.column("target").fill_null(False).to_numpy(zero_copy_only=False), bool)
        raw += np.bincount(buckets, minlength=1 << BITS)
        target += np.bincount(buckets[chosen[rows]], minlength=1 << BITS)
    yield _blocks(raw, target)


def _blocks(raw: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
    parts = [[x.tobytes() for x in counts.reshape(BLOCKS, -1)] for counts in (raw, target)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(BLOCKS), pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], ["block", "raw", "target"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks that reach this partition, one at a time."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, *counts in zip(*(c.to_pylist() for c in batch.columns)):
            own = sums.setdefault(block, [np.zeros((1 << BITS) // BLOCKS, np.int64) for _ in counts])
            for total, part in zip(own, counts):
                total += np.frombuffer(part, np.int64)
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()),
             *(pa.array([own[i].tobytes() for own in sums.values()], pa.binary()) for i in (0, 1))],
            ["block", "raw", "target"])


def log_ratios(texts: DataFrame) -> np.ndarray:
    """Per bucket, how much likelier the target model is to write it than the raw model (natural log).

    ``texts`` has text and target; the raw model counts every row and the target model
    those marked. Counts are smoothed towards a ratio of 1, so rare n-grams say little.
    """
    schema = "block int, raw binary, target binary"
    parts = texts.mapInArrow(_counted, schema).repartition("block").mapInArrow(_summed, schema).collect()
    raw, target = np.zeros((BLOCKS, (1 << BITS) // BLOCKS)), np.zeros((BLOCKS, (1 << BITS) // BLOCKS))
    for part in parts:
        raw[part["block"]] = np.frombuffer(part["raw"], np.int64)
        target[part["block"]] = np.frombuffer(part["target"], np.int64)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    if not target.any():
        return np.zeros(1 << BITS, np.float32)
    return np.log((target + SMOOTHING) / (expected + SMOOTHING)).ravel().astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Each document's log importance weight: the sum over its n-grams' log ratios, as far as they speak against it.

    Ratios above -``TOLERATED`` count as 0, so neither a long text's noise nor much
    good prose makes up for n-grams that the target never has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(ratios + np.float32(TOLERATED), 0))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            buckets, rows = hashed_grams(batch.column("text"))
            sums = np.bincount(rows, weights=shared.value[buckets], minlength=batch.num_rows).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums)], ["doc_id", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and the seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, name: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of a column without nulls, by histograms over ever narrower ranges."""
    low, high, wanted = *values.agg(F.min(name), F.max(name)).first(), k
    inside = values.select(name)
    while low < high:
        width = (high - low) / bins
        index = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        found = inside.groupBy(index.alias("bin")).agg(
            F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect()
        for row in found:
            if row["n"] >= wanted:
                break
            wanted -= row["n"]
        if (row["low"], row["high"]) == (low, high):  # floating point can't split the range further
            break
        low, high = row["low"], row["high"]
        inside = inside.where(F.col(name).between(low, high))
    return low


def select_quality(docs: DataFrame, labels: DataFrame, keep_good: float = 0.99, seed: int = 17,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Sample documents without replacement in proportion to their importance weight for clean text.

    The target is text labelled quality 1 and not toxic. Of the labelled rows at most
    ``sample_rows``, those with the smallest hash of doc_id, are used: three quarters fit
    the target model and one quarter sets the sample's size k, the number of documents
    that weigh as much as the best ``keep_good`` of held-out good ones. Counts of raw text
    cover all documents. Gumbel top-k then takes the k largest log weights plus noise;
    rows that tie with the last one taken stay too.

    A null or empty text has no n-grams and weighs 1. Without labels nothing is rejected.
    Returns doc_id, log_weight, sample_key and kept, one row per row of ``docs``.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    sample = checkpointed(
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg(F.min(F.coalesce(good, F.lit(False))).alias("good"))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).orderBy("order").limit(sample_rows)
        .select("doc_id", "good", (F.pmod("order", F.lit(4)) == 0).alias("held_out")))
    target = sample.where("good AND NOT held_out").select("doc_id", F.lit(True).alias("target"))
    ratios = log_ratios(docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left").select("text", "target"))
    weighed = checkpointed(log_weights(docs, ratios).withColumn(
        "sample_key", F.col("log_weight") + gumbel(F.col("doc_id"), seed)))
    least = weighed.join(F.broadcast(sample.where("good AND held_out")), "doc_id", "left_semi").agg(
        F.percentile("log_weight", 1 - keep_good)).first()[0]
    k = weighed.where(F.col("log_weight") >= least).count() if least is not None else 0
    limit = kth_largest(weighed, "sample_key", k) if k else float("-inf")
    return weighed.withColumn("kept", F.col("sample_key") >= F.lit(limit))
