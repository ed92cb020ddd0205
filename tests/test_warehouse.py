"""Warehouse loads: backfill, single days, reruns and integrity, against reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillroll import schemas as S
from tillroll.operators import normalized as N
from tillroll.operators.conform import conform_members
from tillroll.operators.variants import store_survivors
from tillroll.plans import warehouse_queries as W
from tillroll.plans.loads import DaySet, Loader, star_from_warehouse, stage_day
from tillroll.plans.sales import feed_sales
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def backfill(spark, small, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("backfill")))
    loader = Loader(spark, Feed(spark, small), wh)
    loader.load_range(W.BACKFILL_FIRST_DAY, W.BACKFILL_LAST_DAY)
    return loader


def snapshot(wh):
    """Every table's rows, sorted, for before/after comparisons."""
    out = {}
    for table in S.WAREHOUSE_TABLES:
        out[table] = sorted(map(repr, wh.read(table).collect()))
    return out


def test_backfill_star_equals_reference(backfill, small):
    assert_same(star_from_warehouse(backfill.warehouse), duck(small), W.LOAD_RANGE_SQL)


def test_backfill_round_trips_through_normalized_store(backfill, small):
    days = DaySet.between(W.BACKFILL_FIRST_DAY, W.BACKFILL_LAST_DAY)
    assert_same(N.wide_to_stage(backfill.wide_rows(days)), duck(small), W.DENORMALIZE_NDS_SQL)


def test_backfill_has_no_key_violations(backfill):
    assert W.warehouse_violations(backfill.warehouse).count() == 0


def test_stage_day_reads_one_partition(backfill, small):
    df = stage_day(backfill.warehouse, W.SCAN_DAY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2019-07-06" in plan
    cols = ["invoice_id", "branch", "city", "gender", "product_line", "total", "date", "payment", "gross_income"]
    assert_same(df.select(*cols), duck(small), W.SCAN_STAGE_DAY_SQL)


def test_ids_follow_first_seen_order(backfill):
    wh = backfill.warehouse
    for entity in N.ENTITIES:
        rows = wh.read(entity.table).orderBy(entity.id_col).collect()
        ids = [r[entity.id_col] for r in rows]
        assert ids == list(range(1, len(ids) + 1))
        starts = [r["start_ts"] for r in rows]
        assert starts == sorted(starts)


def test_survivors_give_one_member_per_meaning(backfill, spark, small):
    wh = backfill.warehouse
    store_survivors(wh)
    rows = wh.read("dds.member_survivors").collect()
    ids = {(r.entity, r.survivor_id) for r in rows}
    assert ids == {(r.entity, r.member_id) for r in rows if r.member_id == r.survivor_id} and len(ids) < len(rows)
    assert sum(r.n_sales for r in rows) == 4 * wh.read("dds.fact_sales").count()
    conformed = conform_members(feed_sales(spark, small))
    star = star_from_warehouse(wh, survivors=True)
    for stored, keys in ((["branch_name", "city"], ["branch", "city"]), (["customer_type", "gender"],) * 2,
                         (["payment_method"], ["payment"]), (["product_line"],) * 2):
        # A survivor keeps its stored spelling, so the groups' sizes are compared.
        sizes = [sorted(r["count"] for r in df.groupBy(*by).count().collect()) for df, by in ((star, stored), (conformed, keys))]
        assert sizes[0] == sizes[1], stored


def test_rerun_of_range_changes_nothing(backfill):
    before = snapshot(backfill.warehouse)
    backfill.load_range(W.BACKFILL_FIRST_DAY, W.BACKFILL_LAST_DAY)
    assert snapshot(backfill.warehouse) == before


def test_day_by_day_equals_range(spark, small, tmp_path):
    lo, hi = dt.date(2019, 1, 4), dt.date(2019, 1, 7)
    one = Loader(spark, Feed(spark, small), Warehouse(spark, str(tmp_path / "one")))
    one.load_range(lo, hi)
    many = Loader(spark, Feed(spark, small), Warehouse(spark, str(tmp_path / "many")))
    for i in range(4):
        many.load_day(lo + dt.timedelta(days=i))
    assert snapshot(one.warehouse) == snapshot(many.warehouse)


def test_stored_days_are_replaced_without_keeping_the_rows(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "w"))
    days = [dt.date(2019, 1, 1), dt.date(2019, 1, 2), dt.date(2019, 1, 3), None]

    def links(branch_id, *dates):
        return spark.createDataFrame([("1", branch_id, d) for d in dates], "invoice_id string, branch_id int, date date")

    wh.append("nds.invoice_branches", links(1, *days))
    fresh = links(2, days[0])
    monkeypatch.setattr(type(fresh), "persist", lambda *_: pytest.fail("rows are kept"))
    wh.replace_days("nds.invoice_branches", fresh, [days[0], days[1], None])
    assert {(r["date"], r["branch_id"]) for r in wh.read("nds.invoice_branches").collect()} == {(days[0], 2), (days[2], 1)}


def test_single_day_on_odd_data_matches_reference(spark, odd, tmp_path):
    loader = Loader(spark, Feed(spark, odd), Warehouse(spark, str(tmp_path / "odd")))
    loader.load_day(W.EXAMPLE_DAY)
    assert_same(star_from_warehouse(loader.warehouse, DaySet.single(W.EXAMPLE_DAY)), duck(odd), W.LOAD_DAY_SQL)
    stage = stage_day(loader.warehouse, W.EXAMPLE_DAY).select(*S.STAGE_COLUMNS)
    assert_same(stage, duck(odd), W.LOAD_STAGE_SQL)
    before = snapshot(loader.warehouse)
    loader.load_day(W.EXAMPLE_DAY)
    assert snapshot(loader.warehouse) == before


def test_day_emptied_when_its_lines_are_withdrawn(spark, small, tmp_path):
    feed = Feed(spark, small)
    wh = Warehouse(spark, str(tmp_path / "w"))
    Loader(spark, feed, wh).load_day(W.EXAMPLE_DAY)
    assert stage_day(wh, W.EXAMPLE_DAY).count() > 0

    class Withdrawn(Feed):
        @property
        def lines(self):
            from tillroll.functions.parsing import parse_sale_date

            return super().lines.where(
                parse_sale_date("date").isNull() | (parse_sale_date("date") != F.lit(W.EXAMPLE_DAY))
            )

    dims_before = wh.read("dds.dim_branches").count()
    Loader(spark, Withdrawn(spark, small), wh).load_day(W.EXAMPLE_DAY)
    for table in ["stage.sales", "nds.invoices", *[e.link_table for e in N.ENTITIES]]:
        assert wh.read(table).where(F.col("date") == F.lit(W.EXAMPLE_DAY)).count() == 0, table
    assert wh.read("dds.fact_sales").count() == 0
    assert wh.read("dds.dim_branches").count() == dims_before


@pytest.mark.parametrize("name", ["load_nds", "load_dds"])
def test_first_day_load_ids_match_reference(spark, odd, name):
    assert_same(getattr(W, name)(spark, odd), duck(odd), getattr(W, f"{name.upper()}_SQL"))


def test_reloaded_days_come_from_the_ledger(spark, small, monkeypatch):
    loads = []
    monkeypatch.setattr(Loader, "load_day", lambda loader, day: loads.append((day, loader.ledger)))
    W.reload_day(spark, small)
    assert len(loads) == 11 and loads[-1] == (W.RELOAD_DAY, True) and all(ledger for _, ledger in loads)
