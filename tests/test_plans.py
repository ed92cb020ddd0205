"""Physical plans: no Python evaluation, pruned scans, pruned partitions, broadcast lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_sale_date, parse_time
from tillroll.operators.admit import lines_to_load, repeated_ids, sold_once
from tillroll.operators.normalized import ENTITIES, with_links
from tillroll.operators.validate import annotate_lines
from tillroll.plans import dashboard as D
from tillroll.plans.loads import DaySet, Loader, star_from_warehouse
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [D.kpi_revenue, D.daily_trend, D.sales_analysis, D.holiday_calendar_comparison, D.sales_overview,
     ],
)
def test_no_python_in_query_plans(spark, small, query):
    plan = executed(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_star_read_for_a_day_prunes_and_broadcasts(spark, small, tmp_path):
    day = dt.date(2019, 1, 5)
    wh = Warehouse(spark, str(tmp_path / "w"))
    Loader(spark, Feed(spark, small), wh).load_day(day)
    plan = executed(star_from_warehouse(wh, DaySet.single(day)))
    assert "PartitionFilters: [isnotnull(calendar_id" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_a_filter_on_calendar_attributes_prunes_fact_partitions(spark, small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    Loader(spark, Feed(spark, small), wh).load_range(dt.date(2019, 1, 30), dt.date(2019, 2, 3))
    star = star_from_warehouse(wh)
    chosen = star.where("month = 2 AND week_day = 6")
    plan = executed(chosen)
    assert "dynamicpruning" in plan
    assert {r["date"] for r in chosen.collect()} == {dt.date(2019, 2, 2)}
    assert chosen.count() == star.where("date = DATE '2019-02-02'").count()


def test_invoices_meet_their_links_without_sorting(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.create()
    day = dt.date(2019, 1, 5)
    wh.append("nds.invoices", spark.createDataFrame([("1", day), ("2", day)], "invoice_id string, date date").select(
        *[F.col(c) if c in ("invoice_id", "date") else F.lit(None).alias(c) for c in wh.schema("nds.invoices").fieldNames()]))
    for i, entity in enumerate(ENTITIES):
        wh.append(entity.link_table, spark.createDataFrame([("1", i, day)], f"invoice_id string, {entity.id_col} int, date date"))
    linked = with_links(wh.read("nds.invoices"), {e.name: wh.read(e.link_table) for e in ENTITIES})
    plan = executed(linked)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert {tuple(r) for r in linked.select("invoice_id", *[e.id_col for e in ENTITIES]).collect()} == {
        ("1", 0, 1, 2, 3), ("2", None, None, None, None)}


def test_sales_on_one_line_are_admitted_without_a_shuffle_of_their_values(spark, small):
    feed = Feed(spark, small)
    repeated = spark.createDataFrame(repeated_ids(feed.lines).collect(), "id_hash long")
    lines = lines_to_load(annotate_lines(feed.lines, feed.files), F.broadcast(repeated), F.lit(True))
    plan = executed(sold_once(lines))
    assert "Aggregate" not in plan and "hashpartitioning" not in plan
    assert 0 < sold_once(lines).count() < feed.lines.count()


def test_dates_and_times_are_parsed_without_formatters(spark):
    texts = spark.range(1).select(F.col("id").cast("string").alias("text"))
    plan = executed(texts.select(parse_sale_date("text").alias("date"), parse_time("text").alias("time"))).lower()
    assert "timestamp" not in plan and "date_format" not in plan
