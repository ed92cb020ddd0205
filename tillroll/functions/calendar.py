"""Date functions of the calendar dimension and the run schedule.

All are built-in expressions: date parts come from the sale date column
itself, and time-zone shifts are done on epoch seconds so they do not depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_sale_date

# Offset of the business time zone (UTC+3) in seconds.
BUSINESS_UTC_OFFSET_SECONDS = 3 * 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_year(d: str | Column) -> Column:
    return F.dayofyear(_col(d))


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(_col(d))


def iso_weekday(d: str | Column) -> Column:
    """Monday is 1, Sunday is 7."""
    return F.weekday(_col(d)) + 1


def calendar_id(d: str | Column) -> Column:
    """The date as a ``yyyyMMdd`` integer: stable, ordered and readable."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_part_map(d: str | Column = "date") -> dict[str, Column]:
    """day, week_number, month, year (calendar year, not ISO week-year), week_day."""
    d = _col(d)
    return {
        "day": day_of_year(d),
        "week_number": iso_week(d),
        "month": F.month(d),
        "year": F.year(d),
        "week_day": iso_weekday(d),
    }


def calendar_parts(d: str | Column = "date") -> list[Column]:
    return [c.alias(name) for name, c in calendar_part_map(d).items()]


def local_business_date(ts: str | Column, offset_seconds: int = BUSINESS_UTC_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant in a fixed-offset zone (UTC+3 by default)."""
    secs = F.unix_seconds(_col(ts)) + F.lit(offset_seconds)
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))


def business_day(is_manual: str | Column, today_text: str | Column, scheduled_for: str | Column) -> Column:
    """The business day a run loads: the day before its run date.

    A manual run's date is its ``today`` text (month/day/year); a scheduled
    run's date is the UTC+3 calendar date of its start.
    """
    run_date = F.when(
        _col(is_manual) == 1, parse_sale_date(today_text)
    ).otherwise(local_business_date(scheduled_for))
    return F.date_sub(run_date, 1)


def rating_bucket(r: str | Column) -> Column:
    """Rating rounded to a whole number, halves away from zero."""
    return F.round(_col(r), 0).cast("int")


def sale_hour(t: str | Column) -> Column:
    """Hour of an ``HH:mm:ss`` time text."""
    return F.substring(_col(t), 1, 2).cast("int")


def label_values(c: str | Column, labels: dict[str, str], null_label: str | None = None) -> Column:
    """Display labels for values; unlisted values are shown unchanged."""
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(null_label))
    for value, label in labels.items():
        expr = expr.when(c == F.lit(value), F.lit(label))
    return expr.otherwise(c)
