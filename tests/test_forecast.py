"""The branch revenue forecast against a brute-force pandas computation."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tillroll.operators.star import holiday_flags
from tillroll.plans import forecast as FC
from tillroll.plans.sales import feed_star
from tillroll.sources.feed import Feed


def test_matches_brute_force(spark, small):
    got = FC.daily_revenue_forecast(spark, small).toPandas()
    star = feed_star(spark, small).select("branch_name", "date", "total", "is_holiday").toPandas()
    star["total"] = star["total"].astype(float)
    star["date"] = pd.to_datetime(star["date"])
    last = star["date"].max()
    daily = star.groupby(["branch_name", "date", "is_holiday"], dropna=False)["total"].sum().reset_index()
    daily["week_day"] = daily["date"].dt.weekday + 1
    recent = daily[daily["date"] > last - pd.Timedelta(days=28)]
    base = recent.groupby(["branch_name", "week_day"], dropna=False)["total"].sum() / 4
    expected = {}
    for i in range(1, 8):
        day = last + pd.Timedelta(days=i)
        wd = day.weekday() + 1
        averages = {branch: v for (branch, w), v in base.items() if w == wd}
        for branch in daily["branch_name"].unique():
            expected[(branch, day.date())] = averages.get(branch, 0.0)
    assert len(got) == len(expected)
    for row in got.itertuples():
        want = expected[(row.branch_name, row.forecast_date)]
        factor = row.holiday_uplift if row.is_holiday else 1.0
        assert abs(row.forecast_revenue - want * factor) < 1e-3
    assert set(got["forecast_date"]) == {(last + pd.Timedelta(days=i)).date() for i in range(1, 8)}
    assert all(isinstance(d, dt.date) for d in got["forecast_date"])


def test_backtest_beats_the_last_week_and_sees_no_later_sale(spark, small):
    star = feed_star(spark, small)
    holidays = holiday_flags(Feed(spark, small).holidays)
    got = FC.backtest(star, holidays).toPandas()
    known = star.where(F.col("date") <= F.lit(FC.LAST_KNOWN_DAY)).select("branch_name").distinct().count()
    assert len(got) == 28 * known and not got.forecast.isna().any()
    actual, naive = got.actual.astype(float), got.naive.astype(float)
    assert ((got.forecast - actual) ** 2).mean() <= ((naive - actual) ** 2).mean()
    late = F.col("date") > F.lit(FC.LAST_KNOWN_DAY)
    assert abs(float(star.where(late).agg(F.sum("total")).first()[0]) - actual.sum()) < 1e-3 * actual.sum() + 5000
    changed = FC.backtest(star.withColumn("total", F.when(late, F.col("total") * 3).otherwise(F.col("total"))), holidays).toPandas()
    order = ["branch_name", "date"]
    assert changed.sort_values(order).forecast.tolist() == got.sort_values(order).forecast.tolist()
