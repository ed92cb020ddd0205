"""Dashboard queries over the whole feed.

Each function takes a Spark session and the folder of the feed tables and
returns the report as a DataFrame. They all start from the star of admitted
sales and apply the dashboard's saved filter state (the first quarter of
2019) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import label_values, sale_hour
from tillroll.operators import conform
from tillroll.operators import reports as R
from tillroll.operators.star import holiday_dates
from tillroll.plans.sales import ADMITTED_SALES_SQL, HEADLINE_SQL, feed_sales, feed_star
from tillroll.sources.feed import Feed

SAVED = R.SAVED_FILTERS
# The branch chosen in the dashboard's branch filter: the largest branch.
CHOSEN_BRANCH = "A"


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every admitted sale with its dimension attributes and calendar fields."""
    return feed_star(spark, folder)


def apply_saved_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Star rows that pass the saved filter state."""
    cols = [
        "invoice_id", "date", "branch_name", "city", "customer_type", "gender",
        "payment_method", "product_line", "total", "cogs", "gross_income", "rating",
        "week_day", "is_holiday",
    ]
    return R.apply_filters(feed_star(spark, folder, dates=SAVED.date_range), SAVED).select(*cols)


def conform_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every admitted sale with its members in one spelling, so reports don't split them."""
    return conform.conform_members(feed_sales(spark, folder)).select(
        "invoice_id", F.col("branch").alias("branch_name"), "city", "customer_type", "gender",
        F.col("payment").alias("payment_method"), "product_line")


def kpi_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi(feed_star(spark, folder, False, SAVED.date_range), SAVED, "sales_count")


def kpi_avg_ticket(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi(feed_star(spark, folder, False, SAVED.date_range), SAVED, "avg_ticket")


def kpi_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi(feed_star(spark, folder, False, SAVED.date_range), SAVED, "revenue")


def kpi_cogs(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi(feed_star(spark, folder, False, SAVED.date_range), SAVED, "cogs")


def kpi_profit(spark: SparkSession, folder: str) -> DataFrame:
    return R.kpi(feed_star(spark, folder, False, SAVED.date_range), SAVED, "profit")


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_trend(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_overview(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def revenue_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_gender(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def revenue_by_product_gender(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_product_gender(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_product(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    return R.revenue_by_payment(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def avg_ticket_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_ticket_by_rating(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def avg_ticket_by_customer_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.avg_ticket_by(feed_star(spark, folder, False, SAVED.date_range), SAVED, "customer_type", "customer_type")


def avg_ticket_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Grouped by branch name only, so a branch that moved city stays one group."""
    return R.avg_ticket_by(feed_star(spark, folder, False, SAVED.date_range), SAVED, "branch_name", "branch_name")


def sales_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_analysis(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def filter_domains(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_domains(feed_star(spark, folder))


def kpis_by_holiday_flag(spark: SparkSession, folder: str) -> DataFrame:
    return R.headline_figures(feed_star(spark, folder, dates=SAVED.date_range), SAVED, ["is_holiday"])


def kpis_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return R.headline_figures(feed_star(spark, folder, False, SAVED.date_range), SAVED, ["week_day"])


def branch_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The five figures for the branch chosen in the branch filter."""
    chosen = R.Filters(
        date_range=SAVED.date_range,
        year_range=SAVED.year_range,
        month_range=SAVED.month_range,
        branches=(CHOSEN_BRANCH,),
    )
    return R.headline_figures(feed_star(spark, folder, False, SAVED.date_range), chosen)


def daily_trend_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return R.headline_figures(feed_star(spark, folder, False, SAVED.date_range), SAVED, ["branch_name", "date"])


def sales_by_product_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_product_per_branch(feed_star(spark, folder, False, SAVED.date_range), SAVED)


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    df = R.apply_filters(feed_star(spark, folder, False, SAVED.date_range), SAVED)
    return df.groupBy(sale_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total").alias("revenue")
    )


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.headline_figures(feed_star(spark, folder, False), R.NO_FILTERS, ["year", "month"])


def extra_measures(spark: SparkSession, folder: str) -> DataFrame:
    return R.extra_measures(feed_star(spark, folder, False, SAVED.date_range), SAVED, ["product_line"])


def single_city_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Each branch's city when all its sales agree, else a mixed marker."""
    star = feed_star(spark, folder, False)
    return R.single_value(star, ["branch_name"], "city")


# Display labels for gender on the dashboard.
GENDER_LABELS = {"Female": "Women", "Male": "Men"}
GENDER_NULL_LABEL = "Not stated"


def label_gender_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by raw gender value, labelled after grouping."""
    report = R.revenue_by(feed_star(spark, folder, False, SAVED.date_range), SAVED, ["gender"])
    return report.select(
        "gender", label_values("gender", GENDER_LABELS, GENDER_NULL_LABEL).alias("label"), "revenue"
    )


def holiday_calendar_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday and ordinary-day sales under every configured holiday calendar.

    Sales are aggregated per date once. Holiday totals per calendar come from
    an equi-join of those dates with each calendar's holidays; the grand total
    is one more group of the same aggregation, and ordinary days are the
    grand total minus the holiday part, read with a window over the few
    aggregated rows. No row is paired with every calendar and the sales are
    read once.
    """
    sales = feed_sales(spark, folder)
    parts = ["n", "s_total", "n_total", "s_cogs", "n_cogs", "s_income", "n_income"]
    per_date = sales.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total").alias("s_total"),
        F.count("total").alias("n_total"),
        F.sum("cogs").alias("s_cogs"),
        F.count("cogs").alias("n_cogs"),
        F.sum("gross_income").alias("s_income"),
        F.count("gross_income").alias("n_income"),
    )
    holidays = holiday_dates(Feed(spark, folder).holidays).withColumnRenamed("holiday_date", "date")
    on_holidays = per_date.join(holidays, "date").select("calendar", F.lit(False).alias("_all"), *parts)
    all_days = per_date.select(F.lit(None).cast("string").alias("calendar"), F.lit(True).alias("_all"), *parts)
    calendars = Feed(spark, folder).holidays.select("calendar").distinct().select(
        "calendar", F.lit(False).alias("_all"), *[F.lit(0).cast("long").alias(p) for p in parts]
    )
    totals = on_holidays.unionByName(all_days).unionByName(calendars, allowMissingColumns=False).groupBy(
        "calendar", "_all"
    ).agg(*[F.sum(p).alias(p) for p in parts])
    # One row per calendar plus the grand total: a tiny, bounded window.
    everything = Window.partitionBy()
    with_grand = totals.select(
        "*", *[F.max(F.when(F.col("_all"), F.col(p))).over(everything).alias(f"g_{p}") for p in parts]
    ).where(~F.col("_all"))

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    # Each calendar row yields its holiday row and its ordinary-day row.
    both = F.array(
        F.struct(F.lit(True).alias("is_holiday"), *[zero(p).cast("decimal(38,4)").alias(p) for p in parts]),
        F.struct(
            F.lit(False).alias("is_holiday"),
            *[(zero(f"g_{p}") - zero(p)).cast("decimal(38,4)").alias(p) for p in parts],
        ),
    )
    rows = with_grand.select("calendar", F.explode(both).alias("r")).select("calendar", "r.*")

    def measure(s: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, F.col(s)).cast("decimal(28,4)")

    return (
        rows.where(F.col("n") > 0)
        .select(
            "calendar",
            "is_holiday",
            F.col("n").cast("bigint").alias("sales_count"),
            F.try_divide(measure("s_total", "n_total").cast("double"), F.col("n_total")).alias("avg_ticket"),
            measure("s_total", "n_total").alias("revenue"),
            measure("s_cogs", "n_cogs").alias("cogs"),
            measure("s_income", "n_income").alias("profit"),
        )
    )


# How many branches the monthly ranking keeps.
TOP_BRANCHES = 5


def top_branches_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five branches with the most revenue in each calendar month of the feed.

    Ranked within each month over the aggregated (month, branch) rows; ties
    go to the smaller branch name. The cut to five is the report itself.
    """
    star = feed_star(spark, folder, False)
    per_branch = star.groupBy("year", "month", "branch_name").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("total").alias("revenue")
    )
    w = Window.partitionBy("year", "month").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("branch_name").asc_nulls_first()
    )
    return per_branch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_BRANCHES)


def payment_mix_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment method's share of a branch's revenue under the saved filters."""
    report = R.revenue_by(feed_star(spark, folder, False, SAVED.date_range), SAVED, ["branch_name", "payment_method"], with_count=True)
    branch_total = F.sum("revenue").over(Window.partitionBy("branch_name"))
    return report.withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), branch_total.cast("double"))
    )


# Reference SQL (DuckDB) of the queries above, over the feed views; tests
# compare each query with its SQL. All build on the admitted-sales prefix.
def _ranked_sql(select: str, order: str, source: str, partition: str = "") -> str:
    over = f"PARTITION BY {partition} ORDER BY {order}" if partition else f"ORDER BY {order}"
    return f"SELECT {select}, CAST(row_number() OVER ({over}) AS INT) AS position FROM ({source}) r"


STAR_VIEW_SQL = ADMITTED_SALES_SQL + "SELECT * FROM star"
APPLY_SAVED_FILTERS_SQL = ADMITTED_SALES_SQL + (
    "SELECT invoice_id, date, branch_name, city, customer_type, gender, payment_method, product_line, "
    "total, cogs, gross_income, rating, week_day, is_holiday FROM saved"
)
KPI_SALES_COUNT_SQL = ADMITTED_SALES_SQL + "SELECT count(*) AS sales_count FROM saved"
KPI_AVG_TICKET_SQL = ADMITTED_SALES_SQL + (
    "SELECT CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_ticket FROM saved"
)
KPI_REVENUE_SQL = ADMITTED_SALES_SQL + "SELECT CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved"
KPI_COGS_SQL = ADMITTED_SALES_SQL + "SELECT CAST(sum(cogs) AS DECIMAL(28,4)) AS cogs FROM saved"
KPI_PROFIT_SQL = ADMITTED_SALES_SQL + "SELECT CAST(sum(gross_income) AS DECIMAL(28,4)) AS profit FROM saved"
DAILY_TREND_SQL = ADMITTED_SALES_SQL + f"SELECT date, {HEADLINE_SQL} FROM saved GROUP BY date"
SALES_OVERVIEW_SQL = ADMITTED_SALES_SQL + (
    f"SELECT false AS is_total, date, {HEADLINE_SQL} FROM saved GROUP BY date "
    f"UNION ALL SELECT true AS is_total, CAST(NULL AS DATE) AS date, {HEADLINE_SQL} FROM saved"
)
REVENUE_BY_GENDER_SQL = ADMITTED_SALES_SQL + _ranked_sql(
    "gender, revenue",
    "revenue DESC NULLS LAST, gender ASC NULLS FIRST",
    "SELECT gender, CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved GROUP BY gender",
)
REVENUE_BY_PAYMENT_SQL = ADMITTED_SALES_SQL + _ranked_sql(
    "payment_method, revenue",
    "revenue DESC NULLS LAST, payment_method ASC NULLS FIRST",
    "SELECT payment_method, CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved GROUP BY payment_method",
)
SALES_BY_PRODUCT_SQL = ADMITTED_SALES_SQL + _ranked_sql(
    "product_line, sales_count, revenue",
    "revenue ASC NULLS LAST, product_line ASC NULLS FIRST",
    "SELECT product_line, count(*) AS sales_count, CAST(sum(total) AS DECIMAL(28,4)) AS revenue "
    "FROM saved GROUP BY product_line",
)
REVENUE_BY_PRODUCT_GENDER_SQL = ADMITTED_SALES_SQL + _ranked_sql(
    "product_line, gender, revenue",
    "cat DESC NULLS LAST, product_line ASC NULLS FIRST, gender ASC NULLS FIRST",
    "SELECT product_line, gender, revenue, sum(revenue) OVER (PARTITION BY product_line) AS cat FROM ("
    "SELECT product_line, gender, CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved "
    "GROUP BY product_line, gender) g",
)
SALES_BY_PRODUCT_PER_BRANCH_SQL = ADMITTED_SALES_SQL + _ranked_sql(
    "branch_name, product_line, sales_count, revenue",
    "revenue ASC NULLS LAST, product_line ASC NULLS FIRST",
    "SELECT branch_name, product_line, count(*) AS sales_count, CAST(sum(total) AS DECIMAL(28,4)) AS revenue "
    "FROM saved GROUP BY branch_name, product_line",
    partition="branch_name",
)
_AVG = "CAST(sum(total) AS DOUBLE) / NULLIF(count(total), 0) AS avg_ticket"
AVG_TICKET_BY_RATING_SQL = ADMITTED_SALES_SQL + (
    f"SELECT CAST(round(rating) AS INT) AS rating_bucket, {_AVG} FROM saved GROUP BY 1"
)
AVG_TICKET_BY_CUSTOMER_TYPE_SQL = ADMITTED_SALES_SQL + f"SELECT customer_type, {_AVG} FROM saved GROUP BY 1"
AVG_TICKET_BY_BRANCH_SQL = ADMITTED_SALES_SQL + f"SELECT branch_name, {_AVG} FROM saved GROUP BY 1"
_ANALYSIS_MEASURES = f"count(*) AS sales_count, CAST(sum(total) AS DECIMAL(28,4)) AS revenue, {_AVG}"
SALES_ANALYSIS_SQL = ADMITTED_SALES_SQL + " UNION ALL ".join(
    f"SELECT '{g}' AS grouping, {m1} AS member1, {m2} AS member2, {_ANALYSIS_MEASURES} FROM saved GROUP BY {by}"
    for g, m1, m2, by in [
        ("gender", "gender", "CAST(NULL AS VARCHAR)", "gender"),
        ("product_gender", "product_line", "gender", "product_line, gender"),
        ("product", "product_line", "CAST(NULL AS VARCHAR)", "product_line"),
        ("rating", "CAST(CAST(round(rating) AS INT) AS VARCHAR)", "CAST(NULL AS VARCHAR)", "CAST(round(rating) AS INT)"),
        ("customer_type", "customer_type", "CAST(NULL AS VARCHAR)", "customer_type"),
        ("branch", "branch_name", "CAST(NULL AS VARCHAR)", "branch_name"),
    ]
)
FILTER_DOMAINS_SQL = ADMITTED_SALES_SQL + """
SELECT DISTINCT 'branch_name' AS field, branch_name AS value, CAST(NULL AS VARCHAR) AS lo, CAST(NULL AS VARCHAR) AS hi FROM star
UNION ALL SELECT DISTINCT 'is_holiday', CAST(is_holiday AS VARCHAR), NULL, NULL FROM star
UNION ALL SELECT 'date', NULL, strftime(min(date), '%Y-%m-%d'), strftime(max(date), '%Y-%m-%d') FROM star
UNION ALL SELECT 'year', NULL, CAST(min(year) AS VARCHAR), CAST(max(year) AS VARCHAR) FROM star
UNION ALL SELECT 'month', NULL, CAST(min(month) AS VARCHAR), CAST(max(month) AS VARCHAR) FROM star
UNION ALL SELECT 'week_day', NULL, CAST(min(week_day) AS VARCHAR), CAST(max(week_day) AS VARCHAR) FROM star"""
KPIS_BY_HOLIDAY_FLAG_SQL = ADMITTED_SALES_SQL + f"SELECT is_holiday, {HEADLINE_SQL} FROM saved GROUP BY 1"
KPIS_BY_WEEKDAY_SQL = ADMITTED_SALES_SQL + f"SELECT week_day, {HEADLINE_SQL} FROM saved GROUP BY 1"
BRANCH_KPIS_SQL = ADMITTED_SALES_SQL + f"SELECT {HEADLINE_SQL} FROM saved WHERE branch_name = 'A'"
DAILY_TREND_BY_BRANCH_SQL = ADMITTED_SALES_SQL + f"SELECT branch_name, date, {HEADLINE_SQL} FROM saved GROUP BY 1, 2"
SALES_BY_HOUR_SQL = ADMITTED_SALES_SQL + (
    "SELECT CAST(substr(time, 1, 2) AS INT) AS hour, count(*) AS sales_count, "
    "CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved GROUP BY 1"
)
MONTHLY_KPIS_SQL = ADMITTED_SALES_SQL + f"SELECT year, month, {HEADLINE_SQL} FROM star GROUP BY 1, 2"
EXTRA_MEASURES_SQL = ADMITTED_SALES_SQL + (
    "SELECT product_line, min(total) AS min_total, var_samp(total) AS var_total, "
    "CAST(sum(tax) AS DECIMAL(28,4)) AS sum_tax, CAST(sum(rating) AS DECIMAL(14,2)) AS sum_rating "
    "FROM saved GROUP BY 1"
)
SINGLE_CITY_BY_BRANCH_SQL = ADMITTED_SALES_SQL + (
    "SELECT branch_name, CASE WHEN count(DISTINCT city) = 1 THEN min(city) END AS city, "
    "count(DISTINCT city) > 1 AS is_mixed, count(DISTINCT city) AS n_cities FROM star GROUP BY 1"
)
LABEL_GENDER_REVENUE_SQL = ADMITTED_SALES_SQL + (
    "SELECT gender, CASE WHEN gender IS NULL THEN 'Not stated' WHEN gender = 'Female' THEN 'Women' "
    "WHEN gender = 'Male' THEN 'Men' ELSE gender END AS label, "
    "CAST(sum(total) AS DECIMAL(28,4)) AS revenue FROM saved GROUP BY 1"
)
HOLIDAY_CALENDAR_COMPARISON_SQL = ADMITTED_SALES_SQL + f"""
SELECT c.calendar, a.date IN (SELECT holiday_date FROM holidays h WHERE h.calendar = c.calendar) AS is_holiday,
  {HEADLINE_SQL.replace('total', 'a.total').replace('cogs)', 'a.cogs)').replace('gross_income', 'a.gross_income')}
FROM admitted a, (SELECT DISTINCT calendar FROM holidays) c GROUP BY 1, 2"""
TOP_BRANCHES_BY_MONTH_SQL = ADMITTED_SALES_SQL + """SELECT * FROM (
  SELECT year, month, branch_name, sales_count, revenue,
    CAST(row_number() OVER (PARTITION BY year, month ORDER BY revenue DESC NULLS LAST, branch_name ASC NULLS FIRST)
      AS INT) AS rank
  FROM (SELECT year, month, branch_name, count(*) AS sales_count, CAST(sum(total) AS DECIMAL(28,4)) AS revenue
        FROM star GROUP BY 1, 2, 3) g) r
WHERE rank <= 5"""
PAYMENT_MIX_BY_BRANCH_SQL = ADMITTED_SALES_SQL + """SELECT branch_name, payment_method, sales_count, revenue,
  CAST(revenue AS DOUBLE) / NULLIF(CAST(sum(revenue) OVER (PARTITION BY branch_name) AS DOUBLE), 0) AS revenue_share
FROM (SELECT branch_name, payment_method, count(*) AS sales_count, CAST(sum(total) AS DECIMAL(28,4)) AS revenue
      FROM saved GROUP BY 1, 2) g"""


def _spelling_sql(column: str) -> str:
    listed = ", ".join(f"'{x}'" for x in conform.SPELLINGS[column])
    return f"coalesce(list_filter([{listed}], lambda x: lower(x) = lower(trim({column}, ' ')))[1], {column})"


CONFORM_MEMBERS_SQL = ADMITTED_SALES_SQL + f""", forms AS (
  SELECT lower(trim(city, ' ')) AS k, trim(city, ' ') AS form, count(*) AS n FROM admitted GROUP BY ALL),
cities AS (SELECT k, form FROM forms QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, form) = 1)
SELECT invoice_id, branch AS branch_name, form AS city, {_spelling_sql('customer_type')} AS customer_type,
  {_spelling_sql('gender')} AS gender, {_spelling_sql('payment')} AS payment_method,
  {_spelling_sql('product_line')} AS product_line
FROM admitted LEFT JOIN cities ON lower(trim(city, ' ')) = k"""
