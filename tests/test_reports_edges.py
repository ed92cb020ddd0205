"""Report operators on small hand-built star rows, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schemas as S
from tillroll.functions.calendar import rating_bucket
from tillroll.operators import reports as R
from tillroll.operators.star import star_from_sales

D = dt.date


def sales_frame(spark, rows):
    """Stage-shaped sales from (invoice, date, branch, gender, product, payment, total, rating) tuples."""
    full = []
    for inv, day, branch, gender, product, payment, total, rating in rows:
        t = None if total is None else Decimal(total)
        full.append((
            inv, branch, "City", "Member", gender, product, Decimal("1"), 1, t, t, day, "10:00:00", payment,
            t, Decimal("4.761904762"), t, None if rating is None else Decimal(rating),
        ))
    return spark.createDataFrame(full, S.STAGE_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        ("i1", D(2018, 12, 31), "A", "Female", "Food", "Cash", "10", "4.4"),
        ("i2", D(2019, 1, 1), "A", "Female", "Food", "Cash", "20", "4.5"),
        ("i3", D(2019, 1, 1), "B", "female ", "Toys", "cash", None, "5.5"),
        ("i4", D(2019, 3, 30), None, None, "Toys", None, "30", "10.0"),
        ("i5", D(2019, 3, 31), "B", "Male", "Toys", "Cash", "40", None),
        ("i6", D(2019, 2, 2), "B", "Male", "Food", "Cash", "5", "7.2"),
        ("i7", D(2019, 2, 3), "B", "Male", "Toys", "Cash", "1", "7.2"),
    ]
    holidays = spark.createDataFrame([(D(2019, 1, 1), True)], "date date, is_holiday boolean")
    return star_from_sales(sales_frame(spark, rows), holidays)


def test_saved_filters_keep_edges_and_nulls(star):
    ids = sorted(r.invoice_id for r in R.apply_filters(star, R.SAVED_FILTERS).collect())
    assert ids == ["i2", "i3", "i4", "i6", "i7"]


def test_each_filter(star):
    def ids(f):
        return sorted(r.invoice_id for r in R.apply_filters(star, f).collect())

    assert ids(R.Filters(holiday=True)) == ["i2", "i3"]
    assert ids(R.Filters(branches=("B",))) == ["i3", "i5", "i6", "i7"]
    assert ids(R.Filters(weekday_range=(6, 7))) == ["i4", "i5", "i6", "i7"]
    assert ids(R.Filters(year_range=(2018, 2018))) == ["i1"]
    assert ids(R.Filters(month_range=(2, 2))) == ["i6", "i7"]


def test_null_total_counts_but_does_not_average(star):
    row = R.headline_figures(star, R.Filters(holiday=True)).first()
    assert row.sales_count == 2 and row.revenue == Decimal("20.0000") and row.avg_ticket == 20.0


def test_empty_selection(star):
    none = R.Filters(branches=("nowhere",))
    row = R.headline_figures(star, none).first()
    assert (row.sales_count, row.avg_ticket, row.revenue, row.cogs, row.profit) == (0, None, None, None, None)
    assert R.daily_trend(star, none).count() == 0
    overview = R.sales_overview(star, none).collect()
    assert [(r.is_total, r.sales_count, r.revenue) for r in overview] == [(True, 0, None)]


def test_rating_halves_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["4.4", "4.5", "5.5", "10.0"]], "r decimal(4,2)")
    assert [r[0] for r in df.select(rating_bucket("r")).collect()] == [4, 5, 6, 10]


def test_group_sort_uses_category_total(spark):
    rows = [
        ("a", D(2019, 1, 2), "A", "Female", "Small", "Cash", "100", "5"),
        ("b", D(2019, 1, 2), "A", "Female", "Big", "Cash", "60", "5"),
        ("c", D(2019, 1, 2), "A", "Male", "Big", "Cash", "60", "5"),
    ]
    star = star_from_sales(sales_frame(spark, rows), None)
    got = [(r.product_line, r.gender, r.position) for r in R.revenue_by_product_gender(star, R.NO_FILTERS).collect()]
    assert sorted(got, key=lambda x: x[2]) == [("Big", "Female", 1), ("Big", "Male", 2), ("Small", "Female", 3)]


def test_sort_by_measure_puts_null_revenue_last(star):
    got = {r.product_line: r.position for r in R.sales_by_product(star, R.Filters(holiday=True)).collect()}
    assert got == {"Food": 1, "Toys": 2}


def test_analysis_equals_separate_reports(star):
    analysis = R.sales_analysis(star, R.SAVED_FILTERS)
    gender = {r.member1: r.revenue for r in analysis.where("grouping = 'gender'").collect()}
    separate = {r.gender: r.revenue for r in R.revenue_by_gender(star, R.SAVED_FILTERS).collect()}
    assert gender == separate
    branch = {r.member1: r.avg_ticket for r in analysis.where("grouping = 'branch'").collect()}
    separate = {r.branch_name: r.avg_ticket for r in R.avg_ticket_by(star, R.SAVED_FILTERS, "branch_name", "branch_name").collect()}
    assert branch == separate
    # (Food, Female), (Food, Male), (Toys, female ), (Toys, Male), (Toys, NULL)
    assert analysis.where("grouping = 'product_gender'").count() == 5


def test_single_value_flags_mixed_groups(spark):
    df = spark.createDataFrame([("A", "X"), ("A", "Y"), ("B", "Z"), ("B", None), ("C", None)], "b string, city string")
    got = {r.b: (r.city, r.is_mixed, r.n_cities) for r in R.single_value(df, ["b"], "city").collect()}
    assert got == {"A": (None, True, 2), "B": ("Z", False, 1), "C": (None, False, 0)}
