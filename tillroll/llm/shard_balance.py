"""Corpus shards of near-equal bytes by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from tillroll.llm.storage import checkpointed

GRAIN = 500
SLOT_ROWS = 20_000


def least_loaded(sizes: Iterable[tuple[object, int]], shards: int) -> dict[object, int]:
    """Give each item, largest first, to the shard with the least load so far (ties: the lower number)."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes, equal texts together.

    A row weighs its text's UTF-8 bytes plus 1; a null text counts as empty. Groups
    of equal texts over 1/``GRAIN`` of a shard are scheduled one by one; the others
    are first bundled by hash, so the schedule has at most 2 * ``GRAIN`` * ``shards``
    items however large the corpus is. Slots number each shard's rows from 0 without
    gaps. Repeated rows, and rows with a null doc_id, get slots of their own.

    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot and grown_shard
    (null: this law has no stable placement for a grown shard count).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = checkpointed(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit("second"), text).alias("check"),
    ))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    bundles = GRAIN * shards
    groups = checkpointed(rows.groupBy("key", "check").agg(F.sum("size").alias("bytes")))
    heavy = F.col("bytes") * bundles > total
    alone = [((r["key"], r["check"]), r["bytes"]) for r in groups.where(heavy).collect()]
    bundle = F.pmod("key", F.lit(bundles)).cast("long")
    bundled = groups.where(~heavy).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes"))
    items = alone + [((r["bundle"], None), r["bytes"]) for r in bundled.collect()]
    placed = least_loaded(((("g", *k) if k[1] is not None else ("b", k[0], 0), size) for k, size in items), shards)

    spark = docs.sparkSession
    own = spark.createDataFrame([(k, c, s) for (kind, k, c), s in placed.items() if kind == "g"],
                                "key long, check long, own_shard int")
    shared = spark.createDataFrame([(k, s) for (kind, k, _), s in placed.items() if kind == "b"],
                                   "bundle long, shared_shard int")
    parts = max(1, -(-count // (SLOT_ROWS * shards)))
    sharded = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(own), ["key", "check"], "left")
        .join(F.broadcast(shared), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "shared_shard"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return sharded.join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.row_number().over(inside) - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
