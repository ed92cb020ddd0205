"""Runs, late days and repeated ids against reference SQL that rebuilds each run's view of the feed."""

import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillroll.operators.timeline import repeated_keys
from tillroll.plans import feed_history as H


@pytest.mark.parametrize("name", ["load_journal", "days_to_reload", "check_stored_keys"])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(H, name)(spark, folder), duck(folder), getattr(H, f"{name.upper()}_SQL"))


def test_an_id_in_very_many_files_takes_no_longer_per_file(spark):
    n = 60_000
    lines = spark.range(n).select(
        F.lit("A").alias("invoice_id"), F.col("id").alias("file_id"), F.lit(True).alias("is_valid"), F.lit(1).alias("v1"),
        F.lit(1).alias("v2"), F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("date"),
        F.timestamp_seconds("id").alias("arrived_at"))
    began = time.monotonic()
    found = repeated_keys(lines).groupBy("status", F.size("held_dates").alias("n")).count().collect()
    assert sorted(tuple(r) for r in found) == [("moved", 1, 1), ("moved", 2, 1), ("moved", 3, n - 3)]
    assert time.monotonic() - began < 30
