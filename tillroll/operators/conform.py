"""One spelling for values that were typed in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The chain's own spellings, by stage column.
SPELLINGS = {
    "customer_type": ("Member", "Normal"),
    "gender": ("Female", "Male"),
    "payment": ("Cash", "Credit card", "Ewallet"),
    "product_line": (
        "Electronic accessories", "Fashion accessories", "Food and beverages", "Health and beauty",
        "Home and lifestyle", "Sports and travel",
    ),
}


def folded(text: str | Column) -> Column:
    """What variants of a spelling share: the text without outer spaces and case."""
    return F.lower(F.trim(text))


def listed_spelling(column: str, value: Column) -> Column:
    """The spelling that :data:`SPELLINGS` lists for a value of a stage column; other text as it is."""
    known = F.create_map(*[F.lit(x) for s in SPELLINGS[column] for x in (s.lower(), s)])
    return F.coalesce(F.element_at(known, folded(value)), value)


def conform_members(sales: DataFrame) -> DataFrame:
    """Sales (stage columns) whose spelling variants take one form.

    Values in :data:`SPELLINGS` take the listed spelling; other text stays. Cities have no
    list: variants of one city take the form, without outer spaces, that most sales have
    (ties: the smaller text). Conforming twice changes nothing.
    """
    for column in SPELLINGS:
        sales = sales.withColumn(column, listed_spelling(column, F.col(column)))
    forms = sales.where("city IS NOT NULL").groupBy(folded("city").alias("_key"), F.trim("city").alias("form")).agg(
        F.count("*").alias("n"))
    chosen = forms.groupBy("_key").agg(F.min(F.struct(-F.col("n"), "form"))["form"].alias("_city"))
    return sales.join(chosen, folded("city") == F.col("_key"), "left").withColumn("city", F.col("_city")).drop("_key", "_city")
