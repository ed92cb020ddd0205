"""Queries on how the feed grew: what each scheduled run found, which days need another load, which ids came again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import timeline as T
from tillroll.plans.sales import ADMITTED_SALES_SQL, annotated_feed
from tillroll.plans.warehouse_queries import run_days
from tillroll.session import work_folder
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse


def arrived(spark: SparkSession, folder: str) -> DataFrame:
    return T.arrived_lines(annotated_feed(spark, folder), Feed(spark, folder).files)


def load_journal(spark: SparkSession, folder: str) -> DataFrame:
    """The journal of all scheduler runs, stored as a warehouse table and read back."""
    warehouse = Warehouse(spark, work_folder(spark, "load_journal"))
    warehouse.append("stage.load_journal", T.load_journal(arrived(spark, folder), run_days(Feed(spark, folder).runs)))
    return warehouse.read("stage.load_journal")


def days_to_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Business days to load again, as sales arrived or turned into conflicts after their last run."""
    return T.days_to_reload(arrived(spark, folder), run_days(Feed(spark, folder).runs))


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice ids that a file repeats from earlier files, and whether their values still agree."""
    return T.repeated_keys(arrived(spark, folder))


# All lines with their arrival (no manifest row: after everything else) and their parsed values as one struct.
_ARRIVED_SQL = ADMITTED_SALES_SQL + """, arrived AS (
  SELECT c.invoice_id, c.file_id, c.is_valid, c.p_date AS date, c.p_total AS total,
    coalesce(CAST(f.arrived_at AS TIMESTAMP), TIMESTAMP '9999-12-31') AS arrival,
    {'a': branch, 'b': city, 'c': customer_type, 'd': gender, 'e': product_line, 'f': p_unit_price, 'g': p_quantity,
     'h': p_tax, 'i': p_total, 'j': p_date, 'k': p_time, 'l': payment, 'm': p_cogs, 'n': p_margin, 'o': p_income,
     'p': p_rating} AS v
  FROM checked c LEFT JOIN feed_files f ON c.file_id = f.file_id),
runs AS (
  SELECT run_id, CAST(scheduled_for AS TIMESTAMP) AS t, CASE WHEN is_manual = 1 THEN
      CASE WHEN regexp_full_match(today, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(today, '%m/%d/%Y') AS DATE) - 1 END
    ELSE CAST(timezone('UTC', scheduled_for) + INTERVAL 3 HOUR AS DATE) - 1 END AS d
  FROM run_requests),
"""
# Every run's view of the feed is built in full, then admitted.
LOAD_JOURNAL_SQL = _ARRIVED_SQL + """seen AS (
  SELECT r.run_id, r.d, a.* FROM runs r JOIN arrived a ON a.arrival <= r.t
  WHERE a.invoice_id IN (SELECT invoice_id FROM arrived WHERE date = r.d) OR a.date = r.d),
verdicts AS (
  SELECT run_id, invoice_id, count(DISTINCT v) AS n FROM seen WHERE is_valid GROUP BY ALL),
sales AS (
  SELECT run_id, count(*) AS n_sales, CAST(sum(total) AS DECIMAL(28,4)) AS revenue
  FROM (SELECT DISTINCT run_id, invoice_id, total FROM seen JOIN verdicts USING (run_id, invoice_id)
        WHERE is_valid AND n = 1 AND date = d) GROUP BY run_id),
refused AS (
  SELECT s.run_id, count(*) AS n_refused FROM seen s LEFT JOIN verdicts w
    ON s.run_id = w.run_id AND s.invoice_id = w.invoice_id
  WHERE s.date = s.d AND (NOT s.is_valid OR w.n > 1) GROUP BY s.run_id)
SELECT run_id, d AS business_day,
  CASE WHEN d IS NOT NULL THEN row_number() OVER (PARTITION BY d ORDER BY t, run_id) END AS attempt,
  CASE WHEN d IS NULL THEN 'skipped' WHEN coalesce(n_sales, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status,
  coalesce(n_sales, 0) AS n_sales, revenue, coalesce(n_refused, 0) AS n_refused
FROM runs LEFT JOIN sales USING (run_id) LEFT JOIN refused USING (run_id)"""
DAYS_TO_RELOAD_SQL = _ARRIVED_SQL + """last AS (SELECT d, max(t) AS t FROM runs WHERE d IS NOT NULL GROUP BY d),
seen AS (
  SELECT l.d, a.* FROM last l JOIN arrived a ON a.arrival <= l.t
  WHERE is_valid AND a.invoice_id IN (SELECT invoice_id FROM arrived WHERE date = l.d)),
stored AS (
  SELECT d AS date, invoice_id FROM seen GROUP BY ALL HAVING count(DISTINCT v) = 1 AND min(date) = d),
differ AS (
  SELECT coalesce(a.date, s.date) AS date, a.total, s.invoice_id IS NULL AS missing, a.invoice_id IS NULL AS revoked
  FROM admitted a FULL JOIN stored s ON a.invoice_id = s.invoice_id AND a.date = s.date
  WHERE a.invoice_id IS NULL OR s.invoice_id IS NULL)
SELECT date, any_value(t) AS last_run, count(*) FILTER (missing) AS n_missing,
  CAST(sum(total) FILTER (missing) AS DECIMAL(28,4)) AS missing_revenue, count(*) FILTER (revoked) AS n_revoked
FROM differ LEFT JOIN last ON date = d GROUP BY date"""
CHECK_STORED_KEYS_SQL = _ARRIVED_SQL + """valid AS (SELECT * FROM arrived WHERE is_valid)
SELECT a.file_id, a.invoice_id,
  CASE WHEN count(DISTINCT b.v) = 1 THEN 'repeat' WHEN count(DISTINCT b.date) > 1 THEN 'moved' ELSE 'changed' END AS status,
  list_sort(list_distinct(list(b.date) FILTER (b.file_id <> a.file_id))) AS held_dates
FROM (SELECT DISTINCT file_id, invoice_id, arrival FROM valid) a
JOIN valid b ON a.invoice_id = b.invoice_id AND (b.arrival < a.arrival OR (b.arrival = a.arrival AND b.file_id <= a.file_id))
GROUP BY a.file_id, a.invoice_id HAVING count(*) FILTER (b.file_id <> a.file_id) > 0"""
