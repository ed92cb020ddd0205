"""The denormalized star: every admitted sale with its calendar fields.

Calendar parts are pure functions of the sale date, so they are computed on
each row instead of joined. Only the holiday flag needs a lookup: a left join
to the distinct holiday dates of one configured calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.functions.calendar import calendar_id, calendar_part_map, calendar_parts
from tillroll.functions.parsing import parse_sale_date

DEFAULT_CALENDAR = "base"


def holiday_dates(holiday_list: DataFrame) -> DataFrame:
    """(calendar, holiday_date): each configured entry parsed as month/day/year.

    Padding is allowed, repeats collapse, unparsable entries are dropped.
    """
    return (
        holiday_list.select("calendar", parse_sale_date("holiday").alias("holiday_date"))
        .where(F.col("holiday_date").isNotNull())
        .distinct()
    )


def holiday_flags(holiday_list: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """(date, is_holiday=true) for every holiday date of one calendar."""
    return (
        holiday_dates(holiday_list)
        .where(F.col("calendar") == calendar)
        .select(F.col("holiday_date").alias("date"), F.lit(True).alias("is_holiday"))
        .distinct()
    )


def with_holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``is_holiday`` by a left join on the date; non-holidays are false."""
    flags = holidays.withColumnRenamed("date", "_hdate")
    return (
        df.join(flags, df[date_col] == flags["_hdate"], "left")
        .drop("_hdate")
        .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(False)))
    )


def calendar_members(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """One calendar member per distinct date of ``dates`` (column ``date``)."""
    distinct_dates = dates.select("date").where(F.col("date").isNotNull()).distinct()
    cal = distinct_dates.select("date", calendar_id("date").alias("calendar_id"), *calendar_parts("date"))
    return with_holiday_flag(cal, holidays).select(
        "date", "calendar_id", "day", "week_number", "month", "year", "week_day", "is_holiday"
    )


def star_from_sales(sales: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Admitted sales (stage columns) to star rows (``STAR_COLUMNS``).

    Without a holiday list the flag is NULL and no join is planned.
    """
    source = {"branch_name": "branch", "payment_method": "payment"}
    parts = {name: c.alias(name) for name, c in calendar_part_map("date").items()}
    exprs = []
    for name in S.STAR_COLUMNS:
        if name in parts:
            exprs.append(parts[name])
        elif name == "is_holiday":
            if holidays is None:
                exprs.append(F.lit(None).cast("boolean").alias(name))
        else:
            exprs.append(F.col(source.get(name, name)).alias(name))
    projected = sales.select(*exprs)
    if holidays is None:
        return projected
    return with_holiday_flag(projected, holidays).select(*S.STAR_COLUMNS)
