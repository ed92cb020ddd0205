"""Integrity checks of warehouse tables, as queries that return offending rows.

Parquet tables carry no key constraints, so each constraint is a query:
NULL or repeated primary keys and foreign keys without a parent. Loads run
the relevant checks before publishing and raise on any hit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "check_name", "key_value", "n"]


def _key_text(keys: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def check_primary_key(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """NULL keys and keys on more than one row (counted with a partial aggregate)."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    nulls = grouped.where(any_null).select(
        F.lit(table).alias("table_name"), F.lit("null_key").alias("check_name"),
        _key_text(keys).alias("key_value"), F.col("n").cast("bigint").alias("n"),
    )
    repeats = grouped.where(~any_null & (F.col("n") > 1)).select(
        F.lit(table).alias("table_name"), F.lit("repeated_key").alias("check_name"),
        _key_text(keys).alias("key_value"), F.col("n").cast("bigint").alias("n"),
    )
    return nulls.unionByName(repeats)


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: list[str], table: str, parent_keys: list[str] | None = None) -> DataFrame:
    """Non-NULL child keys without a parent row, counted per key.

    The child is aggregated per key before the anti join, so the join sees
    one row per distinct key.
    """
    parent_keys = parent_keys or keys
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counted = child.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    p = parent.select(*[F.col(pk).alias(k) for pk, k in zip(parent_keys, keys)]).distinct()
    orphans = counted.join(p, keys, "left_anti")
    return orphans.select(
        F.lit(table).alias("table_name"), F.lit("orphan").alias("check_name"),
        _key_text(keys).alias("key_value"), F.col("n").cast("bigint").alias("n"),
    )


class IntegrityError(RuntimeError):
    pass


def raise_on_violations(violations: DataFrame, what: str, sample: int = 10) -> None:
    hits = violations.limit(sample).collect()
    if hits:
        raise IntegrityError(f"{what}: {[tuple(r) for r in hits]}")
