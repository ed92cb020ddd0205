"""How unit price and location influence the units bought per sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.operators.conform import listed_spelling


def price_and_location_effect(sales: DataFrame) -> DataFrame:
    """Per product category, the units gained per unit of price and the share of units that location explains.

    ``price_effect`` is the slope within branches: prices and quantities are compared with their
    branch's means, so that a dear branch with small sales doesn't pass for an effect of price. It is
    NULL if no branch has two prices. ``location_share`` is one minus the ratio of the quantity's variance within
    branches to its variance overall; NULL if each branch has one sale, or quantities don't vary.

    Sales without a price or quantity are left out. One aggregation per category and branch gives all
    sums; those of quantities are exact, so that "does not vary" is decided without rounding errors.
    """
    quantity = F.col("quantity").cast("decimal(10,0)")
    # n * sum of squares - squared sum: n times the squared distances from the mean.
    spread = F.col("n").cast("decimal(18,0)") * F.col("squares") - F.col("units") * F.col("units")
    places = sales.where("unit_price IS NOT NULL AND quantity IS NOT NULL").select(
        listed_spelling("product_line", F.col("product_line")).alias("product_line"), "branch",
        F.col("unit_price").cast("double").alias("price"), quantity.alias("quantity"),
    ).groupBy("product_line", "branch").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("quantity")).alias("squares"),
        (F.min("price") != F.max("price")).alias("varies"),
        F.covar_pop("price", F.col("quantity").cast("double")).alias("together"), F.var_pop("price").alias("alone"),
    ).withColumn("within", spread.cast("double") / F.col("n"))
    moments = {c: F.sum(F.when(F.col("varies"), F.col(c) * F.col("n"))).alias(c) for c in ("together", "alone")}
    lines = places.groupBy("product_line").agg(
        F.sum("n").alias("n"), F.count("*").alias("n_branches"), F.sum("within").alias("within"), *moments.values(),
        F.sum("units").cast("decimal(19,0)").alias("units"), F.sum("squares").cast("decimal(20,0)").alias("squares"))
    n = F.col("n").cast("double")
    unexplained = F.col("within") / F.nullif(F.col("n") - F.col("n_branches"), F.lit(0))
    overall = F.nullif(spread.cast("double"), F.lit(0.0)) / (n * F.nullif(n - 1, F.lit(0.0)))
    return lines.select(
        "product_line", F.col("n").alias("n_sales"), "n_branches", F.round(F.col("together") / F.col("alone"), 9).alias("price_effect"),
        F.round(1 - unexplained / overall, 9).alias("location_share"))
