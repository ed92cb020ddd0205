"""Field parsing rules against a brute-force Python implementation on generated text."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.functions import parsing as P

digits = st.text(alphabet="0123456789", min_size=0, max_size=7)
noise = st.sampled_from(["", " ", "+", "-", ".", "e", "x", "/", ":", "0"])


@st.composite
def number_text(draw):
    return draw(noise) + draw(digits) + draw(st.sampled_from(["", ".", ",", ":"])) + draw(digits) + draw(noise)


@st.composite
def date_text(draw):
    n = st.integers(0, 40).map(str)
    pad = draw(st.sampled_from(["", "0"]))
    year = draw(st.sampled_from(["2019", "19", "2020", "0999", "20190", "1999"]))
    sep = draw(st.sampled_from(["/", "/", "/", "-"]))
    return pad + draw(n) + sep + draw(n) + sep + year + draw(st.sampled_from(["", "", " "]))


@st.composite
def time_text(draw):
    h = draw(st.integers(0, 30))
    m = draw(st.integers(0, 70))
    sec = draw(st.sampled_from(["", ":00", ":59", ":60", ":7"]))
    return draw(st.sampled_from(["", "0"])) + f"{h}:{m:02d}" + sec + draw(st.sampled_from(["", "", " ", "x"]))


def ref_decimal(v, p, s):
    if not re.fullmatch(rf"[+-]?[0-9]+(\.[0-9]{{1,{s}}})?", v):
        return None
    d = Decimal(v)
    return d if abs(d) < Decimal(10) ** (p - s) else None


def ref_smallint(v):
    return int(v) if re.fullmatch(r"[+-]?[0-9]+", v) and -32768 <= int(v) <= 32767 else None


def ref_date(v):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def ref_time(v):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?", v)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(4) or 0)
    return f"{h:02d}:{mi:02d}:{s:02d}" if h <= 23 and mi <= 59 and s <= 59 else None


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


@settings(max_examples=8, deadline=None)
@given(st.lists(number_text(), min_size=50, max_size=150))
def test_numbers(spark, values):
    for (p, s) in [(18, 4), (12, 9), (4, 2)]:
        got = evaluate(spark, values, P.parse_decimal("v", p, s))
        assert got == [ref_decimal(v, p, s) for v in values]
    assert evaluate(spark, values, P.parse_smallint("v")) == [ref_smallint(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(date_text(), min_size=50, max_size=150))
def test_dates(spark, values):
    assert evaluate(spark, values, P.parse_sale_date("v")) == [ref_date(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(time_text(), min_size=50, max_size=150))
def test_times(spark, values):
    assert evaluate(spark, values, P.parse_time("v")) == [ref_time(v) for v in values]
