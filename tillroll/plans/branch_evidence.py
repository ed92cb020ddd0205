"""How well the sales of a branch support each version of its city history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.history import version_on_date
from tillroll.plans.feed_checks import BRANCH_HISTORY_SCD2_SQL
from tillroll.plans.loads import Loader
from tillroll.plans.sales import ADMITTED_SALES_SQL
from tillroll.session import work_folder
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse


def version_evidence(warehouse: Warehouse) -> DataFrame:
    """Per branch version: its days with sales, and the sales that name its city, another one or none.

    Reads the stored history and city counts, no sales. A version that many of its sales
    contradict points at lines delivered under the wrong branch code.
    """
    counts = warehouse.read("nds.branch_cities")
    history = warehouse.read("nds.branches")
    linked = version_on_date(counts, history, "branch_name").select("branch_id", "date", "n", F.col("city").alias("named"))
    same = F.col("named") == F.col("city")
    return history.join(linked, "branch_id").groupBy("branch_name", "version", "city", "start_ts", "end_ts").agg(
        F.count_distinct("date").alias("n_days"),
        F.sum("n").alias("n_sales"),
        F.sum(F.when(same, F.col("n")).otherwise(0)).alias("n_agreeing"),
        F.sum(F.when(~same, F.col("n")).otherwise(0)).alias("n_contradicting"),
        F.sum(F.when(F.col("named").isNull(), F.col("n")).otherwise(0)).alias("n_without_city"),
    )


def branch_version_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sales with branch history and show how their cities support each version."""
    loader = Loader(spark, Feed(spark, folder), Warehouse(spark, work_folder(spark, "branch_evidence")), branch_history=True)
    loader.load_all()
    return version_evidence(loader.warehouse)


BRANCH_VERSION_EVIDENCE_SQL = ADMITTED_SALES_SQL + f""", known AS ({BRANCH_HISTORY_SCD2_SQL}),
history AS (
  SELECT branch_name, version, city, start_ts, end_ts FROM known
  UNION ALL SELECT branch, CAST(1 AS SMALLINT), NULL, min(date), DATE '5999-01-01' FROM admitted
  GROUP BY branch HAVING count(city) = 0)
SELECT h.branch_name, h.version, h.city, h.start_ts, h.end_ts, count(DISTINCT a.date) AS n_days, count(*) AS n_sales,
  count(*) FILTER (a.city = h.city) AS n_agreeing, count(*) FILTER (a.city <> h.city) AS n_contradicting,
  count(*) FILTER (a.city IS NULL) AS n_without_city
FROM history h JOIN admitted a ON a.branch IS NOT DISTINCT FROM h.branch_name
  AND (a.date >= h.start_ts OR h.version = 1) AND a.date < h.end_ts
GROUP BY 1, 2, 3, 4, 5"""
