"""Dashboard reports over the star.

Every report is a function ``(star, filters) -> DataFrame``: the shared
filter state is one ``where`` before the aggregation, and each aggregation is
a partial (map-side) aggregate followed by one shuffle on its grouping keys.
Sorted reports return a ``position`` column computed with a window over the
(small) aggregated result rather than relying on row order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import rating_bucket


@dataclass(frozen=True)
class Filters:
    """The dashboard's shared filter state. ``None`` leaves a field unrestricted.

    Ranges are inclusive. An unrestricted field adds no predicate, so rows
    with a NULL in that field stay.
    """

    date_range: tuple[dt.date, dt.date] | None = None
    year_range: tuple[int, int] | None = None
    month_range: tuple[int, int] | None = None
    weekday_range: tuple[int, int] | None = None
    holiday: bool | None = None
    branches: tuple[str, ...] | None = None
    extra: tuple[Column, ...] = field(default_factory=tuple)

    def predicate(self) -> Column | None:
        preds: list[Column] = []
        if self.date_range:
            preds.append(F.col("date").between(F.lit(self.date_range[0]), F.lit(self.date_range[1])))
        if self.year_range:
            preds.append(F.col("year").between(*self.year_range))
        if self.month_range:
            preds.append(F.col("month").between(*self.month_range))
        if self.weekday_range:
            preds.append(F.col("week_day").between(*self.weekday_range))
        if self.holiday is not None:
            preds.append(F.col("is_holiday") == F.lit(self.holiday))
        if self.branches is not None:
            preds.append(F.col("branch_name").isin(list(self.branches)))
        preds.extend(self.extra)
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out


# The dashboard's saved filter state: first quarter of 2019.
SAVED_FILTERS = Filters(
    date_range=(dt.date(2019, 1, 1), dt.date(2019, 3, 30)),
    year_range=(2019, 2019),
    month_range=(1, 3),
)

# The saved date range alone, as the separate report sheets apply it.
SAVED_DATE_RANGE = Filters(date_range=(dt.date(2019, 1, 1), dt.date(2019, 3, 30)))

NO_FILTERS = Filters()


def apply_filters(star: DataFrame, filters: Filters) -> DataFrame:
    p = filters.predicate()
    return star if p is None else star.where(p)


def avg_ticket(total: str = "total") -> Column:
    """Sum of non-null totals divided by their number, as double."""
    return F.try_divide(F.sum(total).cast("double"), F.count(total))


def headline_measures() -> list[Column]:
    """The five dashboard figures, in dashboard order."""
    return [
        F.count(F.lit(1)).alias("sales_count"),
        avg_ticket().alias("avg_ticket"),
        F.sum("total").alias("revenue"),
        F.sum("cogs").alias("cogs"),
        F.sum("gross_income").alias("profit"),
    ]


def headline_figures(star: DataFrame, filters: Filters, by: list[str | Column] | None = None) -> DataFrame:
    """The five figures, for all filtered sales or per group."""
    df = apply_filters(star, filters)
    if by:
        return df.groupBy(*by).agg(*headline_measures())
    return df.agg(*headline_measures())


def kpi(star: DataFrame, filters: Filters, name: str) -> DataFrame:
    """One headline figure as a one-row result."""
    return headline_figures(star, filters).select(name)


def daily_trend(star: DataFrame, filters: Filters) -> DataFrame:
    return headline_figures(star, filters, ["date"]).orderBy("date")


def ranked(df: DataFrame, order: list[Column], partition_by: list[str] | None = None) -> DataFrame:
    """Add a 1-based ``position`` in the given order.

    Used only on aggregated results, whose size is the number of groups.
    """
    w = Window.orderBy(*order) if not partition_by else Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).orderBy(*(partition_by or []), "position")


def revenue_by(star: DataFrame, filters: Filters, dims: list[str], with_count: bool = False) -> DataFrame:
    measures = [F.sum("total").alias("revenue")]
    if with_count:
        measures.insert(0, F.count(F.lit(1)).alias("sales_count"))
    return apply_filters(star, filters).groupBy(*dims).agg(*measures)


def sort_by_measure(report: DataFrame, dim: str, measure: str, descending: bool) -> DataFrame:
    """Order members by a measure (NULL measures last), ties by member (NULL first)."""
    m = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_last()
    return ranked(report, [m, F.col(dim).asc_nulls_first()])


def revenue_by_gender(star: DataFrame, filters: Filters) -> DataFrame:
    return sort_by_measure(revenue_by(star, filters, ["gender"]), "gender", "revenue", True)


def revenue_by_payment(star: DataFrame, filters: Filters) -> DataFrame:
    return sort_by_measure(
        revenue_by(star, filters, ["payment_method"]), "payment_method", "revenue", True
    )


def sales_by_product(star: DataFrame, filters: Filters) -> DataFrame:
    report = revenue_by(star, filters, ["product_line"], with_count=True)
    return sort_by_measure(report, "product_line", "revenue", False)


def revenue_by_product_gender(star: DataFrame, filters: Filters) -> DataFrame:
    """Revenue per category and gender, categories ordered by their total."""
    report = revenue_by(star, filters, ["product_line", "gender"])
    with_total = report.withColumn(
        "_category_revenue", F.sum("revenue").over(Window.partitionBy("product_line"))
    )
    order = [
        F.col("_category_revenue").desc_nulls_last(),
        F.col("product_line").asc_nulls_first(),
        F.col("gender").asc_nulls_first(),
    ]
    return ranked(with_total, order).drop("_category_revenue")


def sales_by_product_per_branch(star: DataFrame, filters: Filters) -> DataFrame:
    report = revenue_by(star, filters, ["branch_name", "product_line"], with_count=True)
    order = [F.col("revenue").asc_nulls_last(), F.col("product_line").asc_nulls_first()]
    return ranked(report, order, partition_by=["branch_name"])


def avg_ticket_by(star: DataFrame, filters: Filters, dim: str | Column, name: str) -> DataFrame:
    key = F.col(dim) if isinstance(dim, str) else dim
    return apply_filters(star, filters).groupBy(key.alias(name)).agg(avg_ticket().alias("avg_ticket"))


def avg_ticket_by_rating(star: DataFrame, filters: Filters) -> DataFrame:
    return avg_ticket_by(star, filters, rating_bucket("rating"), "rating_bucket")


def extra_measures(star: DataFrame, filters: Filters, by: list[str]) -> DataFrame:
    """Minimum and sample variance of total, sums of tax and rating."""
    return (
        apply_filters(star, filters)
        .groupBy(*by)
        .agg(
            F.min("total").alias("min_total"),
            F.var_samp("total").alias("var_total"),
            F.sum("tax").alias("sum_tax"),
            F.sum("rating").alias("sum_rating"),
        )
    )


def single_value(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """The value of ``col`` when a whole group agrees on one non-null value.

    ``is_mixed`` flags groups with more than one distinct non-null value and
    ``n_<col>s`` counts them.
    """
    n = F.count_distinct(col)
    return (
        df.groupBy(*by)
        .agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"), n.alias("_n"))
        .select(
            *by,
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias(col),
            (F.col("_n") > 1).alias("is_mixed"),
            F.col("_n").alias(f"n_{col}s" if not col.endswith("y") else f"n_{col[:-1]}ies"),
        )
    )


def sales_overview(star: DataFrame, filters: Filters, measures: list[Column] | None = None) -> DataFrame:
    """The five figures per date plus one total row, from a single scan.

    ``measures`` states the figures for rows that aren't single sales.

    ``rollup("date")`` yields the per-date rows and the grand total in one
    aggregation; ``grouping_id`` tells them apart. A rollup over no rows
    gives no total row, so the result is fully outer-joined with a one-row
    frame holding the total row's key: the total row always exists, with
    count 0 when nothing passes.
    """
    df = apply_filters(star, filters)
    rolled = df.rollup("date").agg(*(measures or headline_measures()), F.grouping_id().alias("_g")).select(
        (F.col("_g") == 1).alias("is_total"), "date", "sales_count", "avg_ticket", "revenue", "cogs", "profit"
    )
    total_key = star.sparkSession.range(1).select(
        F.lit(True).alias("_k_total"), F.lit(None).cast("date").alias("_k_date")
    )
    joined = rolled.join(
        total_key,
        (rolled["is_total"] == total_key["_k_total"]) & rolled["date"].eqNullSafe(total_key["_k_date"]),
        "full",
    )
    return joined.select(
        F.coalesce("is_total", "_k_total").alias("is_total"),
        "date",
        F.coalesce(F.col("sales_count"), F.lit(0)).cast("bigint").alias("sales_count"),
        "avg_ticket",
        "revenue",
        "cogs",
        "profit",
    )


def sales_analysis(star: DataFrame, filters: Filters) -> DataFrame:
    """Six breakdowns of the filtered sales in one aggregation.

    Grouping sets share one scan and one shuffle; ``grouping_id`` names each
    row's breakdown so that a NULL member is kept apart from a rolled-up
    column.
    """
    df = apply_filters(star, filters).select(
        "gender",
        "product_line",
        rating_bucket("rating").cast("string").alias("rating_bucket"),
        "customer_type",
        "branch_name",
        "total",
    )
    dims = ["gender", "product_line", "rating_bucket", "customer_type", "branch_name"]
    sets = [
        [F.col("gender")],
        [F.col("product_line"), F.col("gender")],
        [F.col("product_line")],
        [F.col("rating_bucket")],
        [F.col("customer_type")],
        [F.col("branch_name")],
    ]
    agg = df.groupingSets(sets, *dims).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total").alias("revenue"),
        avg_ticket().alias("avg_ticket"),
        F.grouping_id(*dims).alias("_g"),
    )

    # grouping_id bit i (from the left, highest first) is 1 when dims[i] is rolled up.
    def gid(*present: str) -> int:
        bits = 0
        for i, d in enumerate(dims):
            if d not in present:
                bits |= 1 << (len(dims) - 1 - i)
        return bits

    spec = [
        ("gender", gid("gender"), F.col("gender"), None),
        ("product_gender", gid("product_line", "gender"), F.col("product_line"), F.col("gender")),
        ("product", gid("product_line"), F.col("product_line"), None),
        ("rating", gid("rating_bucket"), F.col("rating_bucket"), None),
        ("customer_type", gid("customer_type"), F.col("customer_type"), None),
        ("branch", gid("branch_name"), F.col("branch_name"), None),
    ]
    grouping = F.lit(None).cast("string")
    member1 = F.lit(None).cast("string")
    member2 = F.lit(None).cast("string")
    for name, g, m1, m2 in reversed(spec):
        hit = F.col("_g") == g
        grouping = F.when(hit, F.lit(name)).otherwise(grouping)
        member1 = F.when(hit, m1).otherwise(member1)
        member2 = F.when(hit, m2 if m2 is not None else F.lit(None).cast("string")).otherwise(member2)
    return agg.select(
        grouping.alias("grouping"),
        member1.alias("member1"),
        member2.alias("member2"),
        "sales_count",
        "revenue",
        "avg_ticket",
    )


def filter_domains(star: DataFrame) -> DataFrame:
    """Choices behind the filter controls, as text rows (field, value, lo, hi)."""
    members = star.groupingSets(
        [[F.col("branch_name")], [F.col("is_holiday")]], "branch_name", "is_holiday"
    ).agg(
        F.grouping_id("branch_name", "is_holiday").alias("_g"),
        F.min("date").alias("date_lo"),
        F.max("date").alias("date_hi"),
        F.min("year").alias("year_lo"),
        F.max("year").alias("year_hi"),
        F.min("month").alias("month_lo"),
        F.max("month").alias("month_hi"),
        F.min("week_day").alias("week_day_lo"),
        F.max("week_day").alias("week_day_hi"),
    )
    null = F.lit(None).cast("string")
    branch_rows = members.where("_g = 1").select(
        F.lit("branch_name").alias("field"), F.col("branch_name").alias("value"), null.alias("lo"), null.alias("hi")
    )
    holiday_rows = members.where("_g = 2").select(
        F.lit("is_holiday").alias("field"),
        F.col("is_holiday").cast("string").alias("value"),
        null.alias("lo"),
        null.alias("hi"),
    )
    # Bounds over all sales: the min of the per-branch minimums, and so on.
    bounds = members.where("_g = 1").agg(
        F.min("date_lo").alias("date_lo"),
        F.max("date_hi").alias("date_hi"),
        F.min("year_lo").alias("year_lo"),
        F.max("year_hi").alias("year_hi"),
        F.min("month_lo").alias("month_lo"),
        F.max("month_hi").alias("month_hi"),
        F.min("week_day_lo").alias("week_day_lo"),
        F.max("week_day_hi").alias("week_day_hi"),
    )
    range_rows = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("date").alias("field"), F.date_format("date_lo", "yyyy-MM-dd").alias("lo"), F.date_format("date_hi", "yyyy-MM-dd").alias("hi")),
                *[
                    F.struct(F.lit(f).alias("field"), F.col(f"{f}_lo").cast("string").alias("lo"), F.col(f"{f}_hi").cast("string").alias("hi"))
                    for f in ("year", "month", "week_day")
                ],
            )
        ).alias("r")
    ).select("r.field", null.alias("value"), "r.lo", "r.hi").where(F.col("lo").isNotNull())
    return branch_rows.unionByName(holiday_rows).unionByName(range_rows)
