"""What each delivery brought: the quality of every file, and the sales that came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillroll import schemas as S
from tillroll.functions.calendar import local_business_date
from tillroll.operators.admit import version_hashes
from tillroll.session import checkpoint_root

# Stands for the day of files that the manifest doesn't list: after all others.
UNLISTED = "9999-12-31"


def delivery_scorecard(annotated: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's lines, counted as new sales, repeats, conflicts or invalid, with the field that failed most.

    A sale is new in the first file that holds it, by arrival, then id; files without a manifest row
    come last. Files of the manifest that brought no line have counts of 0.
    """
    checkpoint_root(annotated.sparkSession)
    arrival = files.select("file_id", "arrived_at")
    lines = annotated.select("invoice_id", "file_id", "is_valid", "bad_fields", *version_hashes()).join(
        arrival, "file_id", "left").checkpoint()
    valid = lines.where("is_valid")
    place = F.struct(F.col("arrived_at").isNull().alias("unlisted"), "arrived_at", "file_id")
    invoices = valid.groupBy("invoice_id").agg(
        F.min(place).alias("first"), ((F.min("v1") != F.max("v1")) | (F.min("v2") != F.max("v2"))).alias("conflict"))
    new = invoices.where("NOT conflict").groupBy("first.file_id").agg(F.count("*").alias("n_new"))
    conflicts = valid.join(invoices.where("conflict"), "invoice_id", "left_semi").groupBy("file_id").agg(
        F.count("*").alias("n_conflict"))

    fields = [*S.FEED_COLUMNS, "header"]
    failures = [F.struct(F.count_if(F.array_contains("bad_fields", f)).alias("n"), F.lit(-i).alias("place"), F.lit(f).alias("field"))
                for i, f in enumerate(fields)]
    counts = lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("is_valid")).alias("n_invalid"), F.array_max(F.array(*failures)).alias("worst"))
    numbers = ["n_lines", "n_new", "n_conflict", "n_invalid"]
    scored = arrival.join(counts, "file_id", "full").join(new, "file_id", "left").join(conflicts, "file_id", "left").fillna(0, numbers)
    return scored.select(
        "file_id", "arrived_at", "n_lines", "n_new",
        (F.col("n_lines") - F.col("n_new") - F.col("n_conflict") - F.col("n_invalid")).alias("n_repeat"),
        "n_conflict", "n_invalid", F.when(F.col("worst.n") > 0, F.col("worst.field")).alias("worst_field"))


def star_changes(annotated: DataFrame, files: DataFrame) -> DataFrame:
    """The sales that each day's delivery added to the star, and those it removed as conflicts.

    All files that arrived on one UTC date are a delivery; files without a manifest row are the last
    one, with a missing date. A sale is added by the delivery that first has its invoice, and removed
    by the first later one with other values. If these are the same delivery it never was in the star.
    """
    arrival = files.select("file_id", local_business_date("arrived_at", 0).alias("day"))
    delivered = F.coalesce("day", F.lit(UNLISTED).cast("date"))
    versions = annotated.where("is_valid").join(arrival, "file_id", "left").groupBy("invoice_id", "parsed").agg(
        F.min(delivered).alias("delivered"))
    # Two versions tell all there is to know of an invoice, so Spark drops the others before the shuffle.
    ranked = versions.withColumn("place", F.row_number().over(Window.partitionBy("invoice_id").orderBy("delivered", "parsed")))
    invoices = ranked.where("place <= 2").groupBy("invoice_id").agg(
        F.min(F.struct("place", "delivered", "parsed")).alias("first"), F.max(F.when(F.col("place") == 2, F.col("delivered"))).alias("until"))
    events = F.array(
        F.struct(F.lit("added").alias("change"), F.col("first.delivered").alias("delivered")),
        F.struct(F.lit("removed").alias("change"), F.col("until").alias("delivered")))
    changes = invoices.where("until IS NULL OR until != first.delivered").select(
        F.explode(events).alias("event"), "first.parsed").where("event.delivered IS NOT NULL")
    names = {"branch_name": "branch", "payment_method": "payment"}
    day = F.col("event.delivered")
    return changes.select(
        F.when(day != F.lit(UNLISTED).cast("date"), day).alias("delivered"), "event.change",
        *[F.col(f"parsed.{names.get(c, c)}").alias(c) for c in S.STAR_CHANGES_SCHEMA.fieldNames()[1:-1]])
