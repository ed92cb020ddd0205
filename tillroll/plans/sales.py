"""Shared starting points of the query plans: admitted sales and the star.

Each builder is lazy. Reports that never look at the holiday flag build the
star without the holiday lookup, so their plans do not read the holiday list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.admit import admitted_sales
from tillroll.operators.star import holiday_flags, star_from_sales
from tillroll.operators.validate import annotate_lines
from tillroll.sources.feed import Feed


def annotated_feed(spark: SparkSession, folder: str) -> DataFrame:
    feed = Feed(spark, folder)
    return annotate_lines(feed.lines, feed.files)


def feed_sales(spark: SparkSession, folder: str, dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Admitted sales of the whole feed or of a range of dates, stage columns, one row per invoice."""
    within = F.col("parsed.date").between(*map(F.lit, dates)) if dates else None
    return admitted_sales(annotated_feed(spark, folder), within)


def feed_star(spark: SparkSession, folder: str, with_holidays: bool = True,
              dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The star over the whole feed or a range of dates; ``is_holiday`` uses calendar ``base``.

    With ``with_holidays=False`` the holiday flag is left NULL and the
    holiday list is not read.
    """
    sales = feed_sales(spark, folder, dates)
    holidays = holiday_flags(Feed(spark, folder).holidays) if with_holidays else None
    return star_from_sales(sales, holidays)


def _decimal_sql(col: str, precision: int, scale: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+([.][0-9]{{1,{scale}}})?') "
        f"THEN TRY_CAST({col} AS DECIMAL({precision},{scale})) END"
    )


_TIME_SQL = """CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
      AND TRY_CAST(regexp_extract(time, '^([0-9]{1,2}):', 1) AS INT) <= 23
      AND TRY_CAST(regexp_extract(time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT) <= 59
      AND COALESCE(TRY_CAST(NULLIF(regexp_extract(time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1), '') AS INT), 0) <= 59
    THEN printf('%02d:%02d:%02d',
      TRY_CAST(regexp_extract(time, '^([0-9]{1,2}):', 1) AS INT),
      TRY_CAST(regexp_extract(time, '^[0-9]{1,2}:([0-9]{2})', 1) AS INT),
      COALESCE(TRY_CAST(NULLIF(regexp_extract(time, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})$', 1), '') AS INT), 0))
    END"""

_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

# Reference SQL (DuckDB) of the admitted sales and the star, written
# independently of the DataFrame code as common table expressions over the
# views invoice_feed, feed_files and holiday_list. Query SQL appends its own
# SELECT (and further CTEs) after this prefix.
ADMITTED_SALES_SQL = f"""WITH bad_files AS (
  SELECT file_id FROM feed_files
  WHERE NOT list_has_all(header, ['Invoice ID', 'Branch', 'City', 'Customer type', 'Gender', 'Product line',
    'Unit price', 'Quantity', 'Tax 5%', 'Total', 'Date', 'Time', 'Payment', 'cogs', 'gross margin percentage',
    'gross income', 'Rating'])
),
typed AS (
  SELECT l.*,
    {_decimal_sql('unit_price', 18, 4)} AS p_unit_price,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS SMALLINT) END AS p_quantity,
    {_decimal_sql('tax_5perc', 18, 4)} AS p_tax,
    {_decimal_sql('total', 18, 4)} AS p_total,
    {_DATE_SQL.format(c='date')} AS p_date,
    {_TIME_SQL} AS p_time,
    {_decimal_sql('cogs', 18, 4)} AS p_cogs,
    {_decimal_sql('gross_margin_perc', 12, 9)} AS p_margin,
    {_decimal_sql('gross_income', 18, 4)} AS p_income,
    {_decimal_sql('rating', 4, 2)} AS p_rating,
    b.file_id IS NOT NULL AS bad_header
  FROM invoice_feed l LEFT JOIN bad_files b ON l.file_id = b.file_id
),
checked AS (
  SELECT *,
    (invoice_id IS NOT NULL AND length(invoice_id) <= 15)
    AND (branch IS NULL OR length(branch) <= 50) AND (city IS NULL OR length(city) <= 50)
    AND (customer_type IS NULL OR length(customer_type) <= 25) AND (gender IS NULL OR length(gender) <= 25)
    AND (payment IS NULL OR length(payment) <= 25) AND (product_line IS NULL OR length(product_line) <= 100)
    AND (unit_price IS NULL OR p_unit_price IS NOT NULL) AND (quantity IS NULL OR p_quantity IS NOT NULL)
    AND (tax_5perc IS NULL OR p_tax IS NOT NULL) AND (total IS NULL OR p_total IS NOT NULL)
    AND p_date IS NOT NULL AND (time IS NULL OR p_time IS NOT NULL)
    AND (cogs IS NULL OR p_cogs IS NOT NULL) AND (gross_margin_perc IS NULL OR p_margin IS NOT NULL)
    AND (gross_income IS NULL OR p_income IS NOT NULL) AND (rating IS NULL OR p_rating IS NOT NULL)
    AND NOT bad_header AS is_valid
  FROM typed
),
versions AS (
  SELECT DISTINCT invoice_id, branch, city, customer_type, gender, product_line,
    p_unit_price AS unit_price, p_quantity AS quantity, p_tax AS tax, p_total AS total, p_date AS date,
    p_time AS time, payment, p_cogs AS cogs, p_margin AS gross_margin_perc, p_income AS gross_income,
    p_rating AS rating
  FROM checked WHERE is_valid
),
admitted AS (
  SELECT * FROM versions
  WHERE invoice_id IN (SELECT invoice_id FROM versions GROUP BY invoice_id HAVING count(*) = 1)
),
holidays AS (
  SELECT DISTINCT calendar, {_DATE_SQL.format(c='holiday')} AS holiday_date
  FROM holiday_list WHERE {_DATE_SQL.format(c='holiday')} IS NOT NULL
),
star AS (
  SELECT a.invoice_id, a.date, a.time, a.branch AS branch_name, a.city, a.customer_type, a.gender,
    a.payment AS payment_method, a.product_line, a.unit_price, a.quantity, a.tax, a.total, a.cogs,
    a.gross_margin_perc, a.gross_income, a.rating,
    CAST(dayofyear(a.date) AS INT) AS day, CAST(weekofyear(a.date) AS INT) AS week_number,
    CAST(month(a.date) AS INT) AS month, CAST(year(a.date) AS INT) AS year,
    CAST(isodow(a.date) AS INT) AS week_day,
    a.date IN (SELECT holiday_date FROM holidays WHERE calendar = 'base') AS is_holiday
  FROM admitted a
),
saved AS (
  SELECT * FROM star
  WHERE date BETWEEN DATE '2019-01-01' AND DATE '2019-03-30' AND year BETWEEN 2019 AND 2019
    AND month BETWEEN 1 AND 3
)
"""

# The five headline figures as DuckDB aggregate expressions.
HEADLINE_SQL = """count(*) AS sales_count,
  CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_ticket,
  CAST(sum(total) AS DECIMAL(28,4)) AS revenue,
  CAST(sum(cogs) AS DECIMAL(28,4)) AS cogs,
  CAST(sum(gross_income) AS DECIMAL(28,4)) AS profit"""
