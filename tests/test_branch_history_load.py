"""Loads with type-2 branch history: versions merged, links valid on the sale date."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tillroll.operators.history import HISTORY_COLUMNS, cityless_branches, daily_city, scd2_merge
from tillroll.plans.branch_evidence import BRANCH_VERSION_EVIDENCE_SQL, branch_version_evidence
from tillroll.plans.loads import Loader
from tillroll.plans.sales import feed_sales
from tillroll import schemas as S
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse


def test_history_load_links_each_sale_to_its_version(spark, small, tmp_path):
    lo, hi = dt.date(2019, 1, 1), dt.date(2019, 1, 20)
    wh = Warehouse(spark, str(tmp_path / "w"))
    loader = Loader(spark, Feed(spark, small), wh, branch_history=True)
    # Two loads in date order: the second merges into the stored history.
    loader.load_range(lo, dt.date(2019, 1, 10))
    loader.load_range(dt.date(2019, 1, 11), hi)

    history = wh.read("nds.branches")
    sales = feed_sales(spark, small).where(F.col("date").between(lo, hi))
    empty = spark.createDataFrame([], S.WAREHOUSE_TABLES["nds.branches"][0]).select(*HISTORY_COLUMNS)
    direct = scd2_merge(empty, daily_city(sales).unionByName(cityless_branches(sales)))
    cols = ["branch_name", "version", "city", "start_ts", "end_ts", "is_current"]
    assert sorted(map(tuple, history.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))
    assert history.groupBy("branch_name").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c != 1").count() == 0

    links = wh.read("nds.invoice_branches").join(history, "branch_id", "left")
    assert links.where(F.col("start_ts").isNull()).count() == links.where(F.col("branch_id").isNull()).count()
    outside = links.where(F.col("start_ts").isNotNull() & ~((F.col("date") >= F.col("start_ts")) & (F.col("date") < F.col("end_ts"))))
    assert outside.count() == 0
    assert wh.read("dds.fact_sales").count() == sales.count()


def test_evidence_matches_reference_sql(spark, odd):
    assert_same(branch_version_evidence(spark, odd), duck(odd), BRANCH_VERSION_EVIDENCE_SQL)
