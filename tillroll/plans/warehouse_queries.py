"""Warehouse queries: each builds its own warehouse from the feed and reads it back.

The warehouse of each query lives in a new folder under the session's
checkpoint root (``spark.checkpoint.dir``), which on a cluster must be
shared storage. The functions show the load jobs' effects: what a day's load
stores in each layer, what a backfill publishes, and that the layers agree.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.calendar import business_day
from tillroll.operators import normalized as N
from tillroll.operators.checks import check_foreign_key, check_primary_key
from tillroll.operators.reports import avg_ticket
from tillroll.operators.variants import store_survivors
from tillroll.plans.loads import DaySet, Loader, star_from_warehouse, stage_day
from tillroll.plans.sales import ADMITTED_SALES_SQL
from tillroll.session import work_folder
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse

# The business day of the single-day load examples.
EXAMPLE_DAY = dt.date(2019, 1, 5)
# The range of the backfill example.
BACKFILL_FIRST_DAY = dt.date(2018, 12, 17)
BACKFILL_LAST_DAY = dt.date(2019, 12, 31)
# The rerun example: ten days loaded one by one, then one of them again.
RELOAD_FIRST_DAY = dt.date(2019, 3, 1)
RELOAD_LAST_DAY = dt.date(2019, 3, 10)
RELOAD_DAY = dt.date(2019, 3, 8)
# The day read back from the stage after a backfill.
SCAN_DAY = dt.date(2019, 7, 6)

REPORT_COLUMNS = [
    "invoice_id", "date", "branch_name", "city", "customer_type", "gender",
    "payment_method", "product_line", "total", "cogs", "gross_income",
]


def new_loader(spark: SparkSession, folder: str, name: str) -> Loader:
    wh = Warehouse(spark, work_folder(spark, name))
    wh.create()
    return Loader(spark, Feed(spark, folder), wh)


def backfilled(spark: SparkSession, folder: str, name: str) -> Loader:
    loader = new_loader(spark, folder, name)
    loader.load_all()
    return loader


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create the stage, normalized and star layers with their 17 empty tables."""
    wh = Warehouse(spark, root)
    wh.create()
    return wh


def load_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The stage rows one day's load lands (example day)."""
    loader = new_loader(spark, folder, "load_stage")
    loader.load_stage(DaySet.single(EXAMPLE_DAY))
    return stage_day(loader.warehouse, EXAMPLE_DAY).select(*S.STAGE_COLUMNS)


def nds_day(wh: Warehouse, days: DaySet) -> DataFrame:
    """Each stored invoice of the days with the ids and values of its members."""
    invoices = wh.read("nds.invoices").where(days.predicate()).select("invoice_id", "date", "gross_margin_perc_id")
    out = invoices
    for entity in N.ENTITIES:
        link = wh.read(entity.link_table).where(days.predicate())
        out = out.join(link, ["invoice_id", "date"], "left")
        out = out.join(wh.read(entity.table).select(entity.id_col, *entity.entity_cols), entity.id_col, "left")
    d = wh.read("nds.dict_gross_margin_perc")
    return out.join(d, "gross_margin_perc_id", "left").select(
        "invoice_id", "date", "branch_id", "branch_name", "city", "customer_id", "customer_type", "gender",
        "payment_id", "payment_method", "product_id", "product_line", "gross_margin_perc_id", "gross_margin_perc",
    )


def load_nds(spark: SparkSession, folder: str) -> DataFrame:
    """What one day's normalization stores: members and their ids per sale."""
    loader = new_loader(spark, folder, "load_nds")
    day = DaySet.single(EXAMPLE_DAY)
    loader.load_stage(day)
    loader.load_nds(day)
    return nds_day(loader.warehouse, day)


def load_dds(spark: SparkSession, folder: str) -> DataFrame:
    """The facts one day's publication stores, with the members they resolve to."""
    loader = new_loader(spark, folder, "load_dds")
    day = DaySet.single(EXAMPLE_DAY)
    loader.load(day)
    wh = loader.warehouse
    facts = wh.read("dds.fact_sales").where(F.col("calendar_id") == int(EXAMPLE_DAY.strftime("%Y%m%d")))
    out = facts.join(wh.read("dds.dim_calendar"), "calendar_id", "left")
    for entity in N.ENTITIES:
        out = out.join(wh.read(entity.dim_table), entity.id_col, "left")
    return out.select(
        "invoice_id", "branch_id", "customer_id", "payment_id", "product_id", "calendar_id", "date",
        "branch_name", "city", "customer_type", "gender", "payment_method", "product_line", "unit_price",
        "quantity", "tax", "total", "time", "cogs", "gross_margin_perc", "gross_income", "rating", "is_holiday",
    )


def load_day(spark: SparkSession, folder: str) -> DataFrame:
    """One business day from the raw feed to the star in a single job."""
    loader = new_loader(spark, folder, "load_day")
    loader.load_day(EXAMPLE_DAY)
    return star_from_warehouse(loader.warehouse, DaySet.single(EXAMPLE_DAY))


def load_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a year of business days in one pass and read the star back."""
    loader = new_loader(spark, folder, "load_range")
    loader.load_range(BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)
    return star_from_warehouse(loader.warehouse)


def reload_day(spark: SparkSession, folder: str) -> DataFrame:
    """Load ten days one by one, rerun one of them, and read the ten days back.

    The feed stays the same meanwhile, so the first load reads it into the invoice ledger and
    the others take their day from there.
    """
    loader = new_loader(spark, folder, "reload_day")
    loader.ledger = True
    day = RELOAD_FIRST_DAY
    while day <= RELOAD_LAST_DAY:
        loader.load_day(day)
        day += dt.timedelta(days=1)
    loader.load_day(RELOAD_DAY)
    star = star_from_warehouse(loader.warehouse, DaySet.between(RELOAD_FIRST_DAY, RELOAD_LAST_DAY))
    return star.select(*REPORT_COLUMNS)


def scan_stage_day(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, read one day's stage rows; only that partition is scanned."""
    loader = backfilled(spark, folder, "scan_stage_day")
    return stage_day(loader.warehouse, SCAN_DAY).select(
        "invoice_id", "branch", "city", "gender", "product_line", "total", "date", "payment", "gross_income"
    )


def denormalize_nds(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, rebuild the stage rows from the normalized store."""
    loader = new_loader(spark, folder, "denormalize_nds")
    return N.wide_to_stage(loader.wide_rows(loader.load_all()))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale date, rows and sums in stage, normalized invoices and facts."""
    wh = backfilled(spark, folder, "reconcile_layers").warehouse
    stage = wh.read("stage.sales").groupBy("date").agg(
        F.count(F.lit(1)).alias("stage_rows"),
        F.sum("total").alias("stage_revenue"),
        F.sum("gross_income").alias("stage_profit"),
    )
    invoices = wh.read("nds.invoices").groupBy("date").agg(F.count(F.lit(1)).alias("invoice_rows"))
    facts = wh.read("dds.fact_sales").groupBy("calendar_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total").alias("fact_revenue"),
        F.sum("gross_income").alias("fact_profit"),
    ).select(F.to_date(F.col("calendar_id").cast("string"), "yyyyMMdd").alias("date"), "fact_rows", "fact_revenue", "fact_profit")
    joined = stage.join(invoices, "date", "full").join(facts, "date", "full")
    return joined.select(
        "date",
        F.coalesce("stage_rows", F.lit(0)).alias("stage_rows"),
        F.coalesce("invoice_rows", F.lit(0)).alias("invoice_rows"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        "stage_revenue", "fact_revenue", "stage_profit", "fact_profit",
    )


def apply_corrected_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill with one holiday calendar, the stored calendar once the corrected one replaced it."""
    loader = backfilled(spark, folder, "apply_corrected_holidays")
    wh = loader.warehouse
    before = wh.read("dds.dim_calendar").select("calendar_id", F.col("is_holiday").alias("was_holiday"))
    before = before.checkpoint()  # the table is about to change
    loader.apply_holidays("corrected")
    sales = wh.read("dds.fact_sales").groupBy("calendar_id").agg(F.count("*").alias("n_sales"))
    return wh.read("dds.dim_calendar").join(before, "calendar_id").join(sales, "calendar_id", "left").select(
        "date", "calendar_id", "was_holiday", "is_holiday", F.coalesce("n_sales", F.lit(0)).alias("n_sales"))


def report_from_stored_star(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segments, products by city and weekdays by month, each from the stored dimensions it names."""
    wh = backfilled(spark, folder, "report_from_stored_star").warehouse
    reports = {
        "segment": (["customer"], F.col("customer_type"), F.col("gender")),
        "city_product": (["branch", "product"], F.col("city"), F.col("product_line")),
        "month_weekday": (["calendar"], F.date_format("date", "yyyy-MM"), F.col("week_day").cast("string")),
    }
    found = [
        star_from_warehouse(wh, dims=dims).groupBy(F.lit(name).alias("report"), first.alias("member1"), second.alias("member2")).agg(
            F.count("*").alias("sales_count"), F.sum("quantity").alias("units"), F.sum("total").alias("revenue"),
            avg_ticket().alias("avg_ticket"))
        for name, (dims, first, second) in reports.items()
    ]
    return reduce(DataFrame.unionByName, found)


def merge_member_variants(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, every stored member with the spelling variant that stands for it in reports."""
    wh = backfilled(spark, folder, "merge_member_variants").warehouse
    store_survivors(wh)
    return wh.read("dds.member_survivors")


def warehouse_violations(wh: Warehouse) -> DataFrame:
    """Every key violation of the stored warehouse, one row per offending key value."""
    pk = {
        "stage.sales": ["invoice_id"],
        "nds.dict_gross_margin_perc": ["gross_margin_perc_id"],
        "nds.invoices": ["invoice_id"],
        "nds.branches": ["branch_id"],
        "nds.customers": ["customer_id"],
        "nds.payments": ["payment_id"],
        "nds.products": ["product_id"],
        "dds.dim_branches": ["branch_id"],
        "dds.dim_customers": ["customer_id"],
        "dds.dim_payments": ["payment_id"],
        "dds.dim_products": ["product_id"],
        "dds.dim_calendar": ["calendar_id"],
        "dds.fact_sales": ["invoice_id"],
    }
    out = None
    for table, keys in pk.items():
        v = check_primary_key(wh.read(table), keys, table)
        out = v if out is None else out.unionByName(v)
    for entity in N.ENTITIES:
        link = wh.read(entity.link_table)
        out = out.unionByName(check_primary_key(link, ["invoice_id", entity.id_col], entity.link_table))
        # An invoice linked twice would multiply its facts.
        out = out.unionByName(check_primary_key(link, ["invoice_id"], entity.link_table))
        out = out.unionByName(check_foreign_key(link, wh.read("nds.invoices"), ["invoice_id"], entity.link_table))
        out = out.unionByName(check_foreign_key(link, wh.read(entity.table), [entity.id_col], entity.link_table))
        out = out.unionByName(check_foreign_key(wh.read("dds.fact_sales"), wh.read(entity.dim_table), [entity.id_col], "dds.fact_sales"))
    out = out.unionByName(
        check_foreign_key(wh.read("nds.invoices"), wh.read("nds.dict_gross_margin_perc"), ["gross_margin_perc_id"], "nds.invoices")
    )
    out = out.unionByName(
        check_foreign_key(wh.read("dds.fact_sales"), wh.read("dds.dim_calendar"), ["calendar_id"], "dds.fact_sales")
    )
    return out


def audit_warehouse_keys(spark: SparkSession, folder: str) -> DataFrame:
    """After a backfill, every null or repeated key and every orphan foreign key."""
    return warehouse_violations(backfilled(spark, folder, "audit_warehouse_keys").warehouse)


def run_days(runs: DataFrame) -> DataFrame:
    """Each run's business day, resolved once, with the run's place in the chain."""
    return runs.select(
        "run_id", "scheduled_for", business_day("is_manual", "today", "scheduled_for").alias("date")
    )


def replay_scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Execute the scheduler's runs and read back the star of the days they loaded.

    Runs are ordered by start time, then id. Every run loads its business
    day; a repeated day changes nothing, so the chain equals one load of the
    distinct days in which members are numbered by the first run that loads
    them. The days (one per run) are the only values brought to the driver.
    """
    loader = new_loader(spark, folder, "replay_scheduled_runs")
    resolved = run_days(loader.feed.runs).where(F.col("date").isNotNull())
    ranks = resolved.groupBy("date").agg(F.min(F.struct("scheduled_for", "run_id")).alias("first_run"))
    # One row per distinct day: a small, bounded ranking.
    ranks = ranks.select("date", F.dense_rank().over(Window.orderBy("first_run")).alias("rank"))
    days = sorted(r[0] for r in ranks.select("date").collect())
    loader.load(DaySet(days, ranks=ranks))
    return star_from_warehouse(loader.warehouse, DaySet(days)).select(*REPORT_COLUMNS)


# Reference SQL (DuckDB) of the stored results, over the feed views. Member
# ids are open, so queries that expose them have no reference SQL.
_STAGE_SELECT = (
    "SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax, total, "
    "date, time, payment, cogs, gross_margin_perc, gross_income, rating FROM admitted"
)
_REPORT_SELECT = "SELECT " + ", ".join(REPORT_COLUMNS) + " FROM star"
LOAD_STAGE_SQL = ADMITTED_SALES_SQL + _STAGE_SELECT + " WHERE date = DATE '2019-01-05'"
LOAD_DAY_SQL = ADMITTED_SALES_SQL + "SELECT * FROM star WHERE date = DATE '2019-01-05'"
LOAD_RANGE_SQL = ADMITTED_SALES_SQL + "SELECT * FROM star WHERE date BETWEEN DATE '2018-12-17' AND DATE '2019-12-31'"
RELOAD_DAY_SQL = ADMITTED_SALES_SQL + _REPORT_SELECT + " WHERE date BETWEEN DATE '2019-03-01' AND DATE '2019-03-10'"
SCAN_STAGE_DAY_SQL = ADMITTED_SALES_SQL + (
    "SELECT invoice_id, branch, city, gender, product_line, total, date, payment, gross_income "
    "FROM admitted WHERE date = DATE '2019-07-06'"
)
DENORMALIZE_NDS_SQL = ADMITTED_SALES_SQL + _STAGE_SELECT
RECONCILE_LAYERS_SQL = ADMITTED_SALES_SQL + """SELECT date, count(*) AS stage_rows, count(*) AS invoice_rows,
  count(*) AS fact_rows, CAST(sum(total) AS DECIMAL(28,4)) AS stage_revenue,
  CAST(sum(total) AS DECIMAL(28,4)) AS fact_revenue, CAST(sum(gross_income) AS DECIMAL(28,4)) AS stage_profit,
  CAST(sum(gross_income) AS DECIMAL(28,4)) AS fact_profit
FROM admitted GROUP BY date"""
AUDIT_WAREHOUSE_KEYS_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS check_name, "
    "CAST(NULL AS VARCHAR) AS key_value, CAST(NULL AS BIGINT) AS n WHERE false"
)
REPLAY_SCHEDULED_RUNS_SQL = ADMITTED_SALES_SQL + """, run_day AS (
  SELECT CASE WHEN is_manual = 1 THEN
      CASE WHEN regexp_full_match(today, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(today, '%m/%d/%Y') AS DATE) - 1 END
    ELSE CAST(timezone('UTC', scheduled_for) + INTERVAL 3 HOUR AS DATE) - 1 END AS d
  FROM run_requests)
""" + _REPORT_SELECT + " WHERE date IN (SELECT d FROM run_day WHERE d IS NOT NULL)"


def branch_version_links(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with type-2 branch history and show each sale's branch version.

    Every stored sale with the branch version its link resolves to: the
    version's id, number, city and validity. A branch that moved shows its
    sales split between versions by date.
    """
    wh = Warehouse(spark, work_folder(spark, "branch_version_links"))
    wh.create()
    loader = Loader(spark, Feed(spark, folder), wh, branch_history=True)
    loader.load_all()
    links = wh.read("nds.invoice_branches")
    versions = wh.read("nds.branches").select("branch_id", "branch_name", "version", "city", "start_ts", "end_ts")
    return links.join(versions, "branch_id", "left").select(
        "invoice_id", "date", "branch_id", "branch_name", "version", "city", "start_ts", "end_ts"
    )

# Ids of a first load of one day follow the natural key, NULLs first.
_DAY_MEMBERS_SQL = """, day AS (SELECT * FROM admitted WHERE date = DATE '2019-01-05'),
br AS (SELECT branch, city, CAST(row_number() OVER (ORDER BY branch NULLS FIRST, city NULLS FIRST) AS INT) AS branch_id
  FROM (SELECT DISTINCT branch, city FROM day) m),
cu AS (SELECT customer_type, gender,
    CAST(row_number() OVER (ORDER BY customer_type NULLS FIRST, gender NULLS FIRST) AS INT) AS customer_id
  FROM (SELECT DISTINCT customer_type, gender FROM day) m),
pa AS (SELECT payment, CAST(row_number() OVER (ORDER BY payment NULLS FIRST) AS INT) AS payment_id
  FROM (SELECT DISTINCT payment FROM day) m),
pr AS (SELECT product_line, CAST(row_number() OVER (ORDER BY product_line NULLS FIRST) AS INT) AS product_id
  FROM (SELECT DISTINCT product_line FROM day) m),
mg AS (SELECT gross_margin_perc,
    CAST(row_number() OVER (ORDER BY gross_margin_perc NULLS FIRST) AS INT) AS gross_margin_perc_id
  FROM (SELECT DISTINCT gross_margin_perc FROM day) m),
linked AS (
  SELECT d.*, br.branch_id, cu.customer_id, pa.payment_id, pr.product_id, mg.gross_margin_perc_id FROM day d
  JOIN br ON d.branch IS NOT DISTINCT FROM br.branch AND d.city IS NOT DISTINCT FROM br.city
  JOIN cu ON d.customer_type IS NOT DISTINCT FROM cu.customer_type AND d.gender IS NOT DISTINCT FROM cu.gender
  JOIN pa ON d.payment IS NOT DISTINCT FROM pa.payment
  JOIN pr ON d.product_line IS NOT DISTINCT FROM pr.product_line
  JOIN mg ON d.gross_margin_perc IS NOT DISTINCT FROM mg.gross_margin_perc)
"""
LOAD_NDS_SQL = ADMITTED_SALES_SQL + _DAY_MEMBERS_SQL + """SELECT invoice_id, date, branch_id, branch AS branch_name,
  city, customer_id, customer_type, gender, payment_id, payment AS payment_method, product_id, product_line,
  gross_margin_perc_id, gross_margin_perc FROM linked"""
LOAD_DDS_SQL = ADMITTED_SALES_SQL + _DAY_MEMBERS_SQL + """SELECT invoice_id, branch_id, customer_id, payment_id,
  product_id, CAST(year(date) * 10000 + month(date) * 100 + dayofmonth(date) AS INT) AS calendar_id, date,
  branch AS branch_name, city, customer_type, gender, payment AS payment_method, product_line, unit_price,
  quantity, tax, total, time, cogs, gross_margin_perc, gross_income, rating,
  date IN (SELECT holiday_date FROM holidays WHERE calendar = 'base') AS is_holiday FROM linked"""

APPLY_CORRECTED_HOLIDAYS_SQL = ADMITTED_SALES_SQL + """SELECT date,
  CAST(year(date) * 10000 + month(date) * 100 + dayofmonth(date) AS INT) AS calendar_id,
  date IN (SELECT holiday_date FROM holidays WHERE calendar = 'base') AS was_holiday,
  date IN (SELECT holiday_date FROM holidays WHERE calendar = 'corrected') AS is_holiday, count(*) AS n_sales
FROM admitted GROUP BY date"""
_MEASURES_SQL = """count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(total) AS DECIMAL(28,4)) AS revenue, CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_ticket
FROM star GROUP BY ALL"""
REPORT_FROM_STORED_STAR_SQL = ADMITTED_SALES_SQL + f"""
SELECT 'segment' AS report, customer_type AS member1, gender AS member2, {_MEASURES_SQL}
UNION ALL SELECT 'city_product', city, product_line, {_MEASURES_SQL}
UNION ALL SELECT 'month_weekday', strftime(date, '%Y-%m'), CAST(week_day AS VARCHAR), {_MEASURES_SQL}"""
