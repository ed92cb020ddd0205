"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.session import checkpoint_root, work_folder

BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and gives the planner the true size of the table.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint; Spark drops its files once nothing refers to them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a stored narrow table if it holds at most ``limit`` rows.

    A larger table is returned as it is and joins by shuffle.
    """
    return F.broadcast(df) if df.count() <= limit else df
