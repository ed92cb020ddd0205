"""Daily revenue forecast per branch.

For each of the seven days after the last sale date, a branch's forecast is
its average revenue on the same weekday over the last four weeks (days
without sales count as zero), scaled by the branch's holiday uplift when the
forecast day falls on the month and day of a configured holiday. Every branch
gets all seven days. The uplift is the ratio of the branch's
mean revenue per selling day on holidays to that on ordinary days.

Everything is aggregated per branch and day first; each branch then lists its
seven forecast days, which meet the weekday averages through an equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_weekday
from tillroll.operators.star import holiday_flags
from tillroll.plans.sales import feed_star
from tillroll.session import checkpoint_root
from tillroll.sources.feed import Feed

HORIZON_DAYS = 7
HISTORY_WEEKS = 4
# The backtest forecasts the four weeks after this date.
LAST_KNOWN_DAY = dt.date(2019, 12, 3)
BACKTEST_DAYS = 28
BACKTEST_WEEKS = 12


def daily_branch_revenue(star: DataFrame) -> DataFrame:
    return star.groupBy("branch_name", "date", "week_day", "is_holiday").agg(F.sum("total").alias("revenue"))


def revenue_forecast(star: DataFrame, holidays: DataFrame, horizon: int = HORIZON_DAYS, weeks: int = HISTORY_WEEKS,
                     last: dt.date | None = None) -> DataFrame:
    """Forecasts for the ``horizon`` days after ``last``, by default the last date of ``star``."""
    daily = daily_branch_revenue(star)
    last = F.lit(last) if last else daily.agg(F.max("date").alias("d")).select("d").scalar()
    window_days = 7 * weeks
    recent = daily.where(F.col("date") > F.date_sub(last, window_days))
    by_weekday = recent.groupBy("branch_name", "week_day").agg(
        (F.coalesce(F.sum("revenue"), F.lit(0)) / F.lit(weeks)).cast("decimal(28,4)").alias("base")
    )
    uplift = daily.groupBy("branch_name").agg(
        F.avg(F.when(F.col("is_holiday"), F.col("revenue"))).alias("h"),
        F.avg(F.when(~F.col("is_holiday"), F.col("revenue"))).alias("o"),
    ).select("branch_name", F.coalesce(F.try_divide(F.col("h"), F.col("o")), F.lit(1.0)).alias("holiday_uplift"))
    days = uplift.withColumn("last", last).select(
        "branch_name", "holiday_uplift", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date"))
    yearly = holidays.select(F.date_format("date", "MM-dd").alias("_yearly"), F.lit(True).alias("is_holiday")).distinct()
    days = days.join(yearly, F.date_format("date", "MM-dd") == F.col("_yearly"), "left").select(
        "branch_name", "holiday_uplift", "date", iso_weekday("date").alias("week_day"),
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"))
    averages = by_weekday.select(F.col("branch_name").alias("_branch"), F.col("week_day").alias("_day"), "base")
    joined = days.join(
        averages, days["branch_name"].eqNullSafe(averages["_branch"]) & (days["week_day"] == averages["_day"]), "left"
    ).withColumn("base", F.coalesce("base", F.lit(0).cast("decimal(28,4)")))
    factor = F.when(F.col("is_holiday"), F.col("holiday_uplift")).otherwise(F.lit(1.0))
    return joined.select(
        "branch_name",
        F.col("date").alias("forecast_date"),
        "week_day",
        "is_holiday",
        (F.col("base").cast("double") * factor).alias("forecast_revenue"),
        F.col("base").alias("weekday_average"),
        "holiday_uplift",
    )


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per branch for the seven days after the feed's last sale date."""
    star = feed_star(spark, folder)
    return revenue_forecast(star, holiday_flags(Feed(spark, folder).holidays))


def backtest(star: DataFrame, holidays: DataFrame, last: dt.date = LAST_KNOWN_DAY, days: int = BACKTEST_DAYS) -> DataFrame:
    """Each branch's revenue on the ``days`` after ``last``, beside a forecast from the sales up to then.

    ``naive`` repeats the last known week. Branches without a sale up to ``last`` are left out.
    """
    checkpoint_root(star.sparkSession)
    daily = star.groupBy("branch_name", "date", "week_day", "is_holiday").agg(F.sum("total").alias("total")).checkpoint()
    made = revenue_forecast(daily.where(F.col("date") <= F.lit(last)), holidays, days, BACKTEST_WEEKS, last)
    weeks_ahead = F.ceil(F.datediff("forecast_date", F.lit(last)) / 7).cast("int")
    made = made.select("branch_name", "forecast_date", "forecast_revenue",
                       F.date_sub("forecast_date", 7 * weeks_ahead).alias("week_before"))
    for name, day in (("actual", "forecast_date"), ("naive", "week_before")):
        known = daily.select(F.col("branch_name").alias("_branch"), F.col("date").alias("_date"), F.col("total").alias(name))
        made = made.join(known, F.col("branch_name").eqNullSafe(F.col("_branch")) & (F.col(day) == F.col("_date")), "left").drop(
            "_branch", "_date")
    amounts = [F.coalesce(name, F.lit(0)).cast("decimal(28,4)").alias(name) for name in ("actual", "naive")]
    return made.select("branch_name", F.col("forecast_date").alias("date"), *amounts, F.col("forecast_revenue").alias("forecast"))


def backtest_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How the revenue forecast would have done in December 2019."""
    return backtest(feed_star(spark, folder), holiday_flags(Feed(spark, folder).holidays))
