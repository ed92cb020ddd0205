"""Type-2 history of a branch's city.

A branch's city on a date is the most frequent non-null city among that
date's sales of the branch (ties go to the smaller text). Consecutive dates
with the same city form one version with a half-open validity
``[start_ts, end_ts)``; the last version is open-ended and current. A branch
returning to an earlier city opens a new version.

The sales per branch, date and city are kept as counts, so a late sale changes one
count and never needs the other sales of its branch. Their table has a row per branch,
date and city, however many sales there are, and is written as a whole.

Merging rebuilds the versions of the branches it is given from all their daily
cities. A version that has a city in common with a stored one, at an overlapping
time, keeps its id. All windows are per branch over one row per date, so their size
is bounded by the number of days, never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.operators.keys import max_id, number_rows

HISTORY_COLUMNS = ["branch_id", "branch_name", "city", "start_ts", "end_ts", "is_current", "version"]


def city_counts(sales: DataFrame, key: str = "branch", attr: str = "city") -> DataFrame:
    """(branch_name, city, date, n): the sales of each branch and date per city, NULL cities too."""
    return sales.groupBy(F.col(key).alias("branch_name"), F.col(attr).alias("city"), "date").agg(F.count(F.lit(1)).alias("n"))


def prevailing_cities(counts: DataFrame) -> DataFrame:
    """(branch_name, date, city): the most frequent city of each branch and date in ``city_counts``."""
    best = counts.where("city IS NOT NULL").groupBy("branch_name", "date").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "city")).alias("b"))
    return best.select("branch_name", "date", F.col("b.city").alias("city"))


def daily_city(sales: DataFrame, key: str = "branch", attr: str = "city") -> DataFrame:
    """(branch_name, date, city): the prevailing city of each branch and sale date."""
    return prevailing_cities(city_counts(sales, key, attr))


def scd2_merge(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Rebuild the versions of the branches in ``observations``; other branches' versions stay as stored.

    ``observations`` (branch_name, date, city) must hold every known daily city of its branches.
    """
    names = observations.select(F.col("branch_name").alias("_b")).distinct()
    w = Window.partitionBy("branch_name").orderBy("date")
    changes = observations.withColumn("_prev", F.lag("city").over(w)).withColumn("_i", F.row_number().over(w)).where(
        (F.col("_i") == 1) | ~F.col("city").eqNullSafe(F.col("_prev"))
    )
    versions = changes.select(
        "branch_name",
        "city",
        F.col("date").alias("start_ts"),
        F.coalesce(F.lead("date").over(w), F.lit(S.OPEN_END).cast("date")).alias("end_ts"),
        F.row_number().over(w).cast("smallint").alias("version"),
    ).withColumn("is_current", F.col("end_ts") == F.lit(S.OPEN_END).cast("date"))
    old = history.select("branch_id", F.col("branch_name").alias("_b"), F.col("start_ts").alias("_s"),
                         F.col("end_ts").alias("_e"), F.col("city").alias("_c"))
    same = (
        versions["branch_name"].eqNullSafe(old["_b"]) & versions["city"].eqNullSafe(old["_c"])
        & (versions["start_ts"] < old["_e"]) & (old["_s"] < versions["end_ts"])
    )
    # A version may meet several stored ones and they several versions: the earliest of each pair up.
    matched = versions.join(old, same, "left").groupBy(*versions.columns).agg(F.min(F.struct("_s", "branch_id")).alias("_old"))
    claim = Window.partitionBy("branch_name", "_old.branch_id").orderBy("start_ts")
    kept = matched.withColumn("_claim", F.row_number().over(claim)).select(
        *versions.columns, F.when(F.col("_claim") == 1, F.col("_old.branch_id")).alias("branch_id"))
    fresh = number_rows(
        kept.where(F.col("branch_id").isNull()).drop("branch_id"),
        [F.col("start_ts"), F.col("branch_name").asc_nulls_first()],
        "branch_id",
        max_id(history, "branch_id"),
    )
    others = history.join(names, history["branch_name"].eqNullSafe(names["_b"]), "left_anti")
    return kept.where(F.col("branch_id").isNotNull()).select(*HISTORY_COLUMNS).unionByName(
        fresh.select(*HISTORY_COLUMNS)).unionByName(others.select(*HISTORY_COLUMNS))


def version_on_date(sales: DataFrame, history: DataFrame, key: str = "branch") -> DataFrame:
    """Each sale with the id of the branch version valid on its date.

    An equi-join on the branch with the validity range as a join condition;
    a branch has few versions, and a hot branch's sales are split by
    adaptive skew handling.
    """
    h = history.select("branch_id", F.col("branch_name").alias("_b"), "start_ts", "end_ts", F.col("version").alias("_v"))
    # A sale before the branch's first version belongs to that first version.
    valid = ((sales["date"] >= h["start_ts"]) | (h["_v"] == 1)) & (sales["date"] < h["end_ts"])
    cond = sales[key].eqNullSafe(h["_b"]) & valid
    return sales.join(h, cond, "left").drop("_b", "start_ts", "end_ts", "_v")


def cityless_branches(sales: DataFrame, key: str = "branch") -> DataFrame:
    """(branch_name, date, NULL city) for branches without a city in any of ``sales``, which may be their counts.

    Such a branch gets one version with an unknown city, so its sales still link.
    """
    seen = sales.groupBy(F.col(key).alias("branch_name")).agg(F.min("date").alias("date"), F.count("city").alias("_n"))
    return seen.where("_n = 0").select("branch_name", "date", F.lit(None).cast("string").alias("city"))
