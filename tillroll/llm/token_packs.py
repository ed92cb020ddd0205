"""Token ids packed into fixed-length training sequences."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
SEGMENT = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
CACHED = 300_000
BLOCK_TOKENS = 1 << 20


class Vocabulary(dict):
    """Token ids of text segments as bytes, computed when first asked for.

    A segment is white space and the characters up to the next white space. The split
    pattern always breaks a text between segments, so their ids join to those of the text.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1

    def __missing__(self, segment: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        self[segment] = ids = np.array(self.encoding.encode_ordinary(segment), np.int32).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, SEGMENT.findall(text))), np.int32)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per Python process."""
    return Vocabulary(path)


class BestFit:
    """Open sequences by free room, with a segment tree over the amounts of room.

    Node 1 is the root; a node is set if a sequence has an amount of room below it, so
    the smallest sufficient room is found in steps that grow with the tree's depth.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def put(self, sequence: int, room: int) -> None:
        self.open.setdefault(room, []).append(sequence)
        node = room + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = True
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and its room."""
        tree, node = self.tree, size + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: go up until there is a right sibling
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            tree[node] = False
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = False
        return sequence, room


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: place pieces, longest first, where the least room is left over."""
    tree, sequences = BestFit(capacity), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        place = tree.take(sizes[piece])
        if place is None:
            place = len(sequences), capacity
            sequences.append([])
        sequence, room = place
        sequences[sequence].append(piece)
        if room > sizes[piece]:
            tree.put(sequence, room - sizes[piece])
    return sequences


def pack_tokens(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Encode every text and pack all tokens into sequences of ``capacity`` ids.

    ``ranks_path`` is a byte-pair rank file that the driver can read; Spark sends it to the
    executors. Each document ends with the first free id. A document longer than a sequence
    is split into full pieces and a rest, so no token is lost. Documents are packed within
    blocks of about ``BLOCK_TOKENS`` tokens of one partition: no shuffle, bounded memory, and
    little room lost. A null or empty text is its end id alone.

    Returns one row per sequence: input_ids (little-endian 32-bit ids, padded with the end
    id), n_tokens (without padding), cu_seqlens (where segments begin and the last one
    ends, which is where positions restart), doc_ids and doc_offsets (the document and
    first token of each segment).
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = ranks_path.rsplit("/", 1)[-1]

    def packed(block: list[tuple[object, np.ndarray]], end: int, id_type: pa.DataType) -> pa.RecordBatch:
        pieces = [(doc, at, ids[at:at + capacity]) for doc, ids in block for at in range(0, len(ids), capacity)]
        rows = []
        for sequence in pack([len(ids) for _, _, ids in pieces], capacity):
            own = [pieces[i] for i in sequence]
            bounds = np.cumsum([0, *(len(ids) for _, _, ids in own)])
            matrix_row = np.full(capacity, end, np.int32)
            matrix_row[:bounds[-1]] = np.concatenate([ids for _, _, ids in own])
            rows.append((matrix_row.tobytes(), int(bounds[-1]), bounds, [p[0] for p in own], [p[1] for p in own]))
        kinds = pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["input_ids", "n_tokens", "cu_seqlens", "doc_ids", "doc_offsets"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        last, block, size, id_type = np.array([words.end], np.int32), [], 0, pa.null()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([words.encode(text.as_py() or ""), last])
                block.append((doc, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield packed(block, words.end, id_type)
                    block, size = [], 0
        if block:
            yield packed(block, words.end, id_type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, "input_ids binary, n_tokens int, cu_seqlens array<int>, "
                f"doc_ids array<{kind}>, doc_offsets array<long>")
