"""Removal of repeated passages by content-defined chunking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.arrow_text import WHITE_SPACE, mixed, small_batches, text_bytes
from tillroll.llm.storage import saved

WINDOW = 16
NEAR = 12
LONGEST = 1024
LEAST_RUN = 80
PIECE = 1 << 15
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear rolling hash after each byte, over its last 16 bytes.

    The hash doubles and adds the byte's gear value at each step. Terms of 2, 4, 8 and 16
    bytes are summed by shifting the sums of half the length, without a loop over bytes.
    """
    out = np.empty(len(data), np.uint32)
    for at in range(0, len(data), PIECE):
        low = max(0, at - 15)
        hashes = GEAR.take(data[low:at + PIECE])
        for step in (1, 2, 4, 8):
            hashes[step:] += hashes[:-step] << np.uint32(step)
        out[at:at + PIECE] = hashes[at - low:]
    return out


def chunk_bounds(data: np.ndarray, rows: np.ndarray) -> list[list[int]]:
    """Each row's start, the cuts inside it, and its end.

    A cut can follow white space or precede a character of three or more bytes. It is made where
    no other such place within ``NEAR`` bytes has a lower hash. This depends on the bytes around
    it only, and long stretches without a cut hardly occur.
    """
    after = np.append(data[1:], np.uint8(0))
    places = np.flatnonzero((WHITE_SPACE.take(data) & ~WHITE_SPACE.take(after)) | (after >= 0xE0))
    row = np.searchsorted(rows, places, "right")
    inside = (places - rows[row - 1] >= WINDOW - 1) & (places + 1 < rows[row])  # the hash has seen no other row
    places, row = places[inside], row[inside]
    hashes, apart = gear_hashes(data)[places], places + row * (NEAR + 1)
    lowest = np.ones(len(places), bool)
    for step in range(1, NEAR + 1):
        near = apart[step:] - apart[:-step] <= NEAR
        if not near.any():
            break
        lowest[step:] &= ~near | (hashes[step:] <= hashes[:-step])
        lowest[:-step] &= ~near | (hashes[:-step] <= hashes[step:])
    cuts = places[lowest] + 1
    bounds = np.searchsorted(cuts, rows)
    found = []
    for i, (start, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
        own = [start]
        for cut in [*cuts[bounds[i]:bounds[i + 1]].tolist(), end]:
            while cut - own[-1] > LONGEST:
                last = own[-1] + LONGEST
                while data[last] & 0xC0 == 0x80:  # not inside a character
                    last -= 1
                own.append(last)
            own.append(cut)
        found.append(own)
    return found


def passages(raw: bytes, bounds: list[int]) -> list[tuple[int, int, int]]:
    """Start, end and 64-bit digest of a text's passages, in order.

    These are the shortest runs of whole chunks with at least ``LEAST_RUN`` bytes, one from each
    chunk's start and one up to each chunk's end, as far as the text has them.
    """
    at = np.array(bounds)
    n, each = len(at), np.arange(len(at))
    to, since = np.searchsorted(at, at + LEAST_RUN), np.searchsorted(at, at - LEAST_RUN, "right") - 1
    pairs = np.unique(np.concatenate([(each * n + to)[to < n], (since * n + each)[since >= 0]]))
    return [(start, end, xxhash.xxh3_64_intdigest(raw[start:end]))
            for start, end in zip(at[pairs // n].tolist(), at[pairs % n].tolist())]


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, rows = text_bytes(batch.column("text"))
        raw = data.tobytes()
        own = [np.unique(np.array([digest for _, _, digest in passages(raw, bounds)], np.uint64))
               for bounds in chunk_bounds(data, rows)]
        counts = np.array([len(x) for x in own], np.int64)
        ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(own)), counts)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(own).view(np.int64))], ["doc_id", "digest"])


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def kept_parts(raw: bytes, bounds: list[int], shared: set[int], foreign: set[int]) -> tuple[int, int, list[bytes]]:
    """Bytes in shared passages, bytes dropped, and the parts that stay of one text."""
    seen: dict[int, int] = {}  # where a passage first ended
    repeats, drops = [], []
    for start, end, digest in passages(raw, bounds):
        if digest in foreign:
            drops.append((start, end))
        elif digest in seen:
            drops.append((max(start, seen[digest]), end))  # the first one stays whole if they overlap
        if digest in shared:
            repeats.append((start, end))
        seen.setdefault(digest, end)
    drops = joined(drops)
    edges = [bounds[0], *(x for span in drops for x in span), bounds[-1]]
    n_shared, n_dropped = (sum(end - start for start, end in spans) for spans in (joined(repeats + drops), drops))
    return n_shared, n_dropped, [raw[a:b] for a, b in zip(edges[::2], edges[1::2])]


def dedup_passages(docs: DataFrame) -> DataFrame:
    """Drop passages that a document with a smaller doc_id, or an earlier part of the same text, already has.

    Texts are cut where a gear hash of the last bytes says so, so an insertion moves only
    the cuts next to it and the chunks after it still match. What is compared are runs of
    chunks with at least ``LEAST_RUN`` bytes: shorter repeats are taken for common phrases, and
    a text made of several of them stays. A null text has no passages; null doc_ids come after all
    others, and rows that repeat a doc_id count as one document.

    Returns doc_id, n_bytes, n_shared (bytes of passages that repeat anywhere), n_dropped and
    clean_text, one row per row of ``docs``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = saved(docs.select("doc_id", "text").mapInArrow(_chunked, f"doc_id {kind}, digest long"), "chunks")
    owners = saved(chunks.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "owners")
    foreign = ~F.col("doc_id").eqNullSafe(F.col("owner"))
    repeated = saved(chunks.join(owners, "digest").groupBy("doc_id").agg(
        F.collect_set("digest").alias("shared"), F.collect_set(F.when(foreign, F.col("digest"))).alias("foreign")), "repeated")
    known = repeated.select(F.col("doc_id").alias("known_id"), "shared", "foreign")
    texts = docs.select("doc_id", "text").join(known, F.col("doc_id").eqNullSafe(F.col("known_id")), "left").drop("known_id")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, rows = text_bytes(batch.column("text"))
            raw, out = data.tobytes(), []
            lists = [[set(np.array(x.values).view(np.uint64).tolist()) if x.is_valid else set() for x in batch.column(c)]
                     for c in ("shared", "foreign")]
            for bounds, shared, other in zip(chunk_bounds(data, rows), *lists):
                n_shared, n_dropped, parts = kept_parts(raw, bounds, shared, other)
                out.append((n_shared, n_dropped, b"".join(parts).decode()))
            shares, drops, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(shares, pa.int64()), pa.array(drops, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_bytes", "n_shared", "n_dropped", "clean_text"])

    return texts.mapInArrow(clean, f"doc_id {kind}, n_bytes long, n_shared long, n_dropped long, clean_text string")
