"""What makes customers buy more units per sale: the query over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import price_effect
from tillroll.operators.conform import SPELLINGS
from tillroll.plans.sales import ADMITTED_SALES_SQL, feed_sales


def price_and_location_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of unit price and branch on the units bought per sale, by product category."""
    return price_effect.price_and_location_effect(feed_sales(spark, folder))


_LISTED = ", ".join(f"'{x}'" for x in SPELLINGS["product_line"])
# Every sale's distances from its branch's means are written out, then summed.
PRICE_AND_LOCATION_EFFECT_SQL = ADMITTED_SALES_SQL + f""", sold AS (
  SELECT coalesce(list_filter([{_LISTED}], lambda x: lower(x) = lower(trim(product_line, ' ')))[1], product_line) AS line,
    branch, CAST(unit_price AS DOUBLE) AS x, CAST(quantity AS DOUBLE) AS y
  FROM admitted WHERE unit_price IS NOT NULL AND quantity IS NOT NULL),
apart AS (
  SELECT *, x - avg(x) OVER place AS dx, y - avg(y) OVER place AS dy, min(x) OVER place < max(x) OVER place AS varies
  FROM sold WINDOW place AS (PARTITION BY line, branch)),
sums AS (
  SELECT line, count(*) AS n, count(DISTINCT coalesce('=' || branch, '')) AS places, min(y) < max(y) AS differ,
    sum(dx * dy) FILTER (varies) / sum(dx * dx) FILTER (varies) AS slope, sum(dy * dy) AS a, var_samp(y) AS b
  FROM apart GROUP BY line)
SELECT line AS product_line, n AS n_sales, places AS n_branches, round(slope, 9) AS price_effect,
  CASE WHEN n > places AND differ THEN round(1 - a / (n - places) / b, 9) END AS location_share FROM sums"""
