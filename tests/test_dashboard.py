"""Dashboard queries against their DuckDB reference SQL, on clean and odd data."""

import pytest

from tests.compare import assert_same, duck
from tillroll.plans import dashboard as D

QUERIES = [
    "star_view",
    "apply_saved_filters",
    "kpi_sales_count",
    "kpi_avg_ticket",
    "kpi_revenue",
    "kpi_cogs",
    "kpi_profit",
    "daily_trend",
    "sales_overview",
    "revenue_by_gender",
    "revenue_by_payment",
    "sales_by_product",
    "revenue_by_product_gender",
    "sales_by_product_per_branch",
    "avg_ticket_by_rating",
    "avg_ticket_by_customer_type",
    "avg_ticket_by_branch",
    "sales_analysis",
    "filter_domains",
    "kpis_by_holiday_flag",
    "kpis_by_weekday",
    "branch_kpis",
    "daily_trend_by_branch",
    "sales_by_hour",
    "monthly_kpis",
    "extra_measures",
    "single_city_by_branch",
    "label_gender_revenue",
    "holiday_calendar_comparison",
    "top_branches_by_month",
    "payment_mix_by_branch",
    "conform_members",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    df = getattr(D, name)(spark, folder)
    assert_same(df, duck(folder), getattr(D, f"{name.upper()}_SQL"))
