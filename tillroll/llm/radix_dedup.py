"""Exact deduplication by distributed radix partitioning, most significant bytes first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from tillroll.llm.storage import saved, small_side

FIRST_DIGIT = 64
GROWTH = 16
WIDEST_DIGIT = 1 << 20
BROADCAST_DIGITS = 100_000


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group rows by equal text and keep the row with the largest doc_id of each group.

    A text is read as its byte length followed by its bytes. Each level splits the
    groups by their next bytes (a digit); groups of one row and groups whose texts
    have ended are settled, and only the others carry their remaining bytes to the
    next, wider digit. Groups are counted by partial aggregation, so a group that
    holds a third of all rows stays spread over the tasks. Texts are compared byte
    by byte; the returned SHA-256 plays no part in it.

    A null text counts as empty. A null doc_id is smaller than any other; rows that
    repeat both doc_id and text are all kept or all dropped.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row of ``docs``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    live = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("length"),
                       F.lit(0).cast("long").alias("group"), text.cast("binary").alias("rest"))
    settled, done, width = [], 0, FIRST_DIGIT
    while True:
        cut = live.withColumn("digit", F.substring("rest", 1, width))
        keys = ["length", "group", "digit"]
        groups = cut.groupBy(*keys).agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
        shared = saved(groups.where("group_size > 1").withColumn("next", F.monotonically_increasing_id()), "digits")
        done += width
        narrow = width == FIRST_DIGIT
        level = saved(
            cut.join(small_side(shared, BROADCAST_DIGITS) if narrow else shared, keys, "left").select(
                "doc_id", "text_sha256", "length", F.coalesce("next", F.lit(-1)).alias("group"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.when(F.col("next").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.when(F.col("next").isNotNull() & (F.col("length") > done),
                       F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
            ), "level")
        settled.append(level.where("rest IS NULL"))
        live = level.where("rest IS NOT NULL").select("doc_id", "text_sha256", "length", "group", "rest")
        if live.isEmpty():
            break
        width = min(width * GROWTH, WIDEST_DIGIT)
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
