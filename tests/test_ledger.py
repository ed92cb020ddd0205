"""Daily loads from the invoice ledger against loads of the whole feed, and what they read."""

import datetime as dt

import pytest
from tillroll import schemas as S
from tillroll.operators.ledger import TABLES, InvoiceLedger
from tillroll.session import checkpoint_root
DAYS = [[5], [6], [7, 5]]


def deliver(spark, path, lines):
    spark.createDataFrame(lines, S.RAW_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_lines_are_not_shuffled_to_find_the_few_in_conflict(spark):
    checkpoint_root(spark)
    lines = spark.createDataFrame([], TABLES["lines"]).checkpoint()
    conflicts = spark.createDataFrame([("100-00-0001",)], "invoice_id string").checkpoint()
    plan = InvoiceLedger._as_conflicts(lines, conflicts)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
