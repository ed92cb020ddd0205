"""Scores and changes of deliveries, their withdrawal, and the effect of prices, against reference SQL."""

import datetime as dt

import pytest

from tests.compare import assert_same, duck
from tillroll.operators.price_effect import price_and_location_effect
from tillroll.plans import price_effect as P
from tillroll.plans.dashboard import STAR_VIEW_SQL


@pytest.mark.parametrize("module,name", [ (P, "price_and_location_effect")])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_reference_sql(spark, request, scale, module, name):
    folder = request.getfixturevalue(scale)
    assert_same(getattr(module, name)(spark, folder), duck(folder), getattr(module, f"{name.upper()}_SQL"))


def test_units_that_follow_the_price_within_branches_only(spark):
    # Made-up sales: two units fewer per unit of price, while the dear branch sells more.
    sales = [("Toys", b, float(p), base - 2 * p) for b, low, base in (("A", 1, 10), ("B", 11, 60)) for p in range(low, low + 4)]
    sales += [("Tea", "A", 1.0, 3), ("Tea", "A", 1.0, 3), ("Tea", None, 2.0, 3), ("Once", "A", 1.0, 1), ("Once", "B", 2.0, 5),
              ("None", "A", None, 1)]
    df = spark.createDataFrame(sales, "product_line string, branch string, unit_price double, quantity int")
    got = {r["product_line"]: r for r in price_and_location_effect(df).collect()}
    assert set(got) == {"Toys", "Tea", "Once"}
    assert got["Toys"]["price_effect"] == -2 and got["Toys"]["location_share"] > 0.9
    assert (got["Tea"]["n_branches"], got["Tea"]["price_effect"], got["Tea"]["location_share"]) == (2, None, None)
    assert (got["Once"]["price_effect"], got["Once"]["location_share"]) == (None, None)


@pytest.fixture
def ten_days(small, tmp_path):
    """A feed of the files that arrived around the withdrawn delivery, with their sales of March."""
    con = duck(small)
    near = "file_name BETWEEN 'incoming/2019-03-03' AND 'incoming/2019-03-13'"
    con.execute(f"COPY (FROM feed_files WHERE {near}) TO '{tmp_path}/feed_files.parquet'")
    con.execute(f"""COPY (FROM invoice_feed WHERE (date LIKE '3/%' OR date IS NULL) AND file_id IN (
      SELECT file_id FROM feed_files WHERE {near})) TO '{tmp_path}/invoice_feed.parquet'""")
    for name in ("holiday_list", "run_requests"):
        con.execute(f"COPY (FROM {name}) TO '{tmp_path}/{name}.parquet'")
    return str(tmp_path)
