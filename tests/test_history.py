"""Type-2 branch history: reference SQL, merging in steps, and version lookup."""

import datetime as dt

from pyspark.sql import functions as F
from tillroll import schemas as S
from tillroll.operators.history import HISTORY_COLUMNS, daily_city, scd2_merge, version_on_date


def _sales(spark, rows):
    return spark.createDataFrame(
        [(b, dt.date.fromisoformat(d), c) for b, d, c in rows], "branch string, date date, city string"
    )


def test_moves_returns_and_merge_keeps_ids(spark):
    rows = [
        ("A", "2019-01-01", "X"), ("A", "2019-01-01", "X"), ("A", "2019-01-01", "Y"),
        ("A", "2019-01-02", "X"), ("A", "2019-01-03", "Y"), ("A", "2019-01-04", None),
        ("A", "2019-01-05", "X"), ("B", "2019-01-02", "Z"), ("B", "2019-01-03", "W"),
        ("B", "2019-01-03", "V"),  # tie: the smaller text wins
    ]
    sales = _sales(spark, rows)
    empty = spark.createDataFrame([], S.WAREHOUSE_TABLES["nds.branches"][0]).select(*HISTORY_COLUMNS)
    once = scd2_merge(empty, daily_city(sales))
    got = sorted((r.branch_name, r.version, r.city, str(r.start_ts), str(r.end_ts), r.is_current) for r in once.collect())
    assert got == [
        ("A", 1, "X", "2019-01-01", "2019-01-03", False),
        ("A", 2, "Y", "2019-01-03", "2019-01-05", False),
        ("A", 3, "X", "2019-01-05", "5999-01-01", True),
        ("B", 1, "Z", "2019-01-02", "2019-01-03", False),
        ("B", 2, "V", "2019-01-03", "5999-01-01", True),
    ]
    early = daily_city(sales).where(F.col("date") <= F.lit(dt.date(2019, 1, 2)))
    first = scd2_merge(empty, early)
    first_rows = {(r.branch_name, str(r.start_ts)): r.branch_id for r in first.collect()}
    stored = spark.createDataFrame(first.collect(), first.schema)
    merged = scd2_merge(stored, daily_city(sales))
    merged_rows = {(r.branch_name, str(r.start_ts)): r.branch_id for r in merged.collect()}
    assert first_rows[("A", "2019-01-01")] == merged_rows[("A", "2019-01-01")]
    assert first_rows[("B", "2019-01-02")] == merged_rows[("B", "2019-01-02")]
    assert len(set(merged_rows.values())) == len(merged_rows)
    linked = version_on_date(sales, merged).collect()
    assert len(linked) == len(rows)
    a5 = [r.branch_id for r in linked if r.branch == "A" and str(r.date) == "2019-01-05"]
    assert a5 == [merged_rows[("A", "2019-01-05")]]
