"""Surrogate keys and member discovery for the normalized store.

``new_members`` is the anti join that finds values not yet stored (NULL
matches NULL, so a missing attribute is a member like any other).
``number_rows`` gives rows consecutive ids in a total order without pulling
them into one partition: rows are range-partitioned on the order, numbered
within each partition, and shifted by the row counts of the partitions
before them. Only the per-partition counts (one row per partition) are
broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

ROWS_PER_PARTITION = 100_000


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def new_members(batch: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key tuple is not in ``existing`` (NULL-safe)."""
    right = existing.select(*keys)
    return batch.join(right, null_safe_keys(batch, right, keys), "left_anti")


def number_rows(df: DataFrame, order: list[Column], id_col: str, base: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... following ``order``.

    ``order`` must be a total order (unique keys) for the ids to be
    reproducible. ``base`` may be a scalar column such as the largest id
    already stored.
    """
    spark = df.sparkSession
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = partitions or min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + df.count() // ROWS_PER_PARTITION)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Stored once: each evaluation would sample its own range bounds, and rows and counts must agree on them.
    checkpoint_root(spark)
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint().withColumn("_rn", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    df.unpersist()
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base_col + F.col("_off") + F.col("_rn") + 1).cast("int"))
        .drop("_pid", "_mid", "_rn", "_off")
    )


def max_id(existing: DataFrame, id_col: str) -> Column:
    """The largest stored id as a scalar subquery, 0 for an empty table."""
    return F.coalesce(existing.agg(F.max(id_col).alias("m")).select("m").scalar(), F.lit(0))


def first_seen_order(natural_keys: list[str], first_date: str = "first_date") -> list[Column]:
    """Members ordered by first sale date, then natural key with NULLs first."""
    return [F.col(first_date).asc_nulls_first()] + [F.col(k).asc_nulls_first() for k in natural_keys]


def assign_keys(new: DataFrame, existing: DataFrame, id_col: str, natural_keys: list[str], first_date: str = "first_date") -> DataFrame:
    """Give new members ids after the largest stored one, in first-seen order."""
    return number_rows(new, first_seen_order(natural_keys, first_date), id_col, max_id(existing, id_col))
