"""Parsing rules for the feed's text fields, as built-in Column expressions.

Each ``parse_*`` function returns the typed value, or NULL when the text is
NULL or breaks the rule; each ``*_ok`` function says whether the text is
acceptable (NULL is acceptable where the stage allows it). All of them stay
inside whole-stage code generation: regular expressions and try-casts only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schemas as S

# month/day/year with one- or two-digit month and day and a four-digit year.
SALE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# H:mm or H:mm:ss with a one- or two-digit hour, up to 23:59:59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_pattern(scale: int) -> str:
    """An optionally signed decimal with at most ``scale`` fraction digits."""
    return rf"^[+-]?[0-9]+([.][0-9]{{1,{scale}}})?\z"


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``; NULL unless it fits exactly."""
    c = _col(c)
    return F.when(
        c.rlike(decimal_pattern(scale)), c.try_cast(f"decimal({precision},{scale})")
    )


def decimal_ok(c: str | Column, precision: int, scale: int) -> Column:
    c = _col(c)
    return c.isNull() | parse_decimal(c, precision, scale).isNotNull()


def parse_smallint(c: str | Column) -> Column:
    """Text to ``smallint``: an integer within -32768..32767, no fraction part."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("smallint"))


def smallint_ok(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | parse_smallint(c).isNotNull()


def parse_sale_date(c: str | Column) -> Column:
    """month/day/year text to a date; padding allowed, the year has four digits."""
    c = _col(c)
    month, day, year = (F.substring_index(F.substring_index(c, "/", i), "/", -1) for i in (1, 2, 3))
    return F.when(c.rlike(SALE_DATE_PATTERN), F.concat_ws("-", year, month, day).try_cast("date"))


def canonical_date_text(d: str | Column) -> Column:
    """A date written month/day/year without zero padding."""
    return F.date_format(_col(d), "M/d/yyyy")


def parse_time(c: str | Column) -> Column:
    """H:mm[:ss] text within 0:00-23:59:59 to ``HH:mm:ss`` text."""
    c = _col(c)
    padded = F.when(F.substring(c, 2, 1) == ":", F.concat(F.lit("0"), c)).otherwise(c)
    return F.when(c.rlike(TIME_PATTERN), F.when(F.length(padded) == 5, F.concat(padded, F.lit(":00"))).otherwise(padded))


def time_ok(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | parse_time(c).isNotNull()


def text_ok(c: str | Column, limit: int) -> Column:
    c = _col(c)
    return c.isNull() | (F.length(c) <= limit)


def field_checks() -> list[tuple[str, Column]]:
    """(feed column, passes) for every field, in source column order.

    ``invoice_id`` must be present; ``date`` must be a real date; every other
    field may be NULL.
    """
    checks: list[tuple[str, Column]] = []
    for name in S.FEED_COLUMNS:
        c = F.col(name)
        if name == "invoice_id":
            ok = c.isNotNull() & (F.length(c) <= S.TEXT_LIMITS[name])
        elif name in S.TEXT_LIMITS:
            ok = text_ok(c, S.TEXT_LIMITS[name])
        elif name in S.DECIMAL_FIELDS:
            p, s = S.DECIMAL_FIELDS[name]
            ok = decimal_ok(c, p, s)
        elif name == "quantity":
            ok = smallint_ok(c)
        elif name == "date":
            ok = parse_sale_date(c).isNotNull()
        elif name == "time":
            ok = time_ok(c)
        else:
            raise ValueError(name)
        checks.append((name, F.coalesce(ok, F.lit(False))))
    return checks


def parsed_fields() -> list[Column]:
    """The 17 feed fields typed by the stage rules, named as stage columns.

    Text that breaks its rule becomes NULL; text fields are kept exactly.
    """
    out = []
    for name in S.FEED_COLUMNS:
        c = F.col(name)
        if name in S.DECIMAL_FIELDS:
            p, s = S.DECIMAL_FIELDS[name]
            v = parse_decimal(c, p, s)
        elif name == "quantity":
            v = parse_smallint(c)
        elif name == "date":
            v = parse_sale_date(c)
        elif name == "time":
            v = parse_time(c)
        elif name in S.TEXT_LIMITS:
            v = F.when(text_ok(c, S.TEXT_LIMITS[name]), c)
        else:
            raise ValueError(name)
        out.append(v.alias("tax" if name == "tax_5perc" else name))
    return out


def field_verdicts(parsed_prefix: str = "p_") -> list[tuple[str, Column]]:
    """(feed column, passes) computed from the raw text and its parsed value.

    Meant for a projection over already parsed columns (named
    ``parsed_prefix + stage name``), so no rule is evaluated twice.
    """
    out: list[tuple[str, Column]] = []
    for name in S.FEED_COLUMNS:
        raw = F.col(name)
        parsed = F.col(parsed_prefix + ("tax" if name == "tax_5perc" else name))
        if name == "invoice_id":
            ok = parsed.isNotNull()
        elif name == "date":
            ok = parsed.isNotNull()
        else:
            ok = raw.isNull() | parsed.isNotNull()
        out.append((name, ok))
    return out
