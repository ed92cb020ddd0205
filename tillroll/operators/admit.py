"""Admission of sales: one row per invoice, conflicting invoices rejected.

An invoice is admitted when all its valid lines carry the same parsed
values; exact repeats collapse to one sale. When its valid lines differ in
any parsed value, the invoice is a conflict and all of its lines are set
aside.

The decision is one aggregation by ``invoice_id`` that keeps the smallest and
the largest parsed tuple: equal means a single version. Both are partial
aggregates, so a hot invoice id is collapsed on the map side before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas as S

_VALUE_COLUMNS = [c for c in S.STAGE_COLUMNS if c != "invoice_id"]

# Rows that a join may send to every executor, some 200 MB there: of one number each, and of one invoice id each.
BROADCAST_ROWS = 4_000_000
BROADCAST_IDS = 1_500_000


def broadcast_if_few(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, which should be stored, marked for a broadcast join if there are few enough."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def admitted_sales(annotated: DataFrame, within: Column | None = None) -> DataFrame:
    """The admitted sales in stage columns, one row per invoice.

    ``within``, a predicate on ``parsed.date``, admits the sales of some dates only. Lines
    of other dates then pass the shuffle without their values: that they exist is enough
    to tell a conflict, as the dates differ.
    """
    here = F.lit(True) if within is None else within
    version = F.when(here, F.struct(*[F.col(f"parsed.{c}") for c in _VALUE_COLUMNS]))
    invoices = annotated.where("is_valid").select("invoice_id", version.alias("v"), (~here).alias("elsewhere")).groupBy(
        "invoice_id").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.bool_or("elsewhere").alias("elsewhere"))
    return invoices.where(F.col("lo").isNotNull() & ~F.col("elsewhere") & F.col("lo").eqNullSafe(F.col("hi"))).select(
        "invoice_id", *[F.col(f"lo.{c}").alias(c) for c in _VALUE_COLUMNS]
    )


def repeated_ids(lines: DataFrame) -> DataFrame:
    """``id_hash`` of every invoice id that is on several lines, valid or not.

    Two ids may share a hash. Their lines are then compared like those of repeated ids, id by id.
    """
    return lines.where("invoice_id IS NOT NULL").groupBy(F.xxhash64("invoice_id").alias("id_hash")).agg(
        F.count("*").alias("n")).where("n > 1").select("id_hash")


def lines_to_load(annotated: DataFrame, repeated: DataFrame, within: Column) -> DataFrame:
    """What a load needs of the annotated lines, narrow enough to be kept while it runs.

    Most sales are on one valid line and are admitted as they stand (:func:`sold_once`): only their
    parsed values are kept, if their date passes ``within``. The other lines (:func:`unsettled`) are
    kept whole, whatever their date, since they may be repeats, conflicts or refused.
    """
    once = F.col("is_valid") & F.col("id_hash").isNull()
    marked = annotated.join(repeated, F.xxhash64("invoice_id") == F.col("id_hash"), "left").where(~once | within)
    whole = F.struct(*S.FEED_COLUMNS, "file_id", "bad_fields", "is_valid")
    return marked.select(*[F.col(f"parsed.{c}").alias(c) for c in S.STAGE_COLUMNS], F.when(~once, whole).alias("line"))


def sold_once(lines: DataFrame) -> DataFrame:
    """The sales in :func:`lines_to_load` whose invoice is on one line only, in stage columns."""
    return lines.where("line IS NULL").select(*S.STAGE_COLUMNS)


def unsettled(lines: DataFrame) -> DataFrame:
    """The other lines in :func:`lines_to_load`, annotated as before."""
    return lines.where("line IS NOT NULL").select("line.*", F.struct(*S.STAGE_COLUMNS).alias("parsed"))


def version_hashes() -> list[Column]:
    """``v1`` and ``v2``: 128 bits that tell the parsed values of one line from another's.

    Fixed-width values keep aggregations hashed and their shuffle narrow. The hash skips
    NULLs, so where they stand is hashed too.
    """
    values = [F.col(f"parsed.{c}") for c in _VALUE_COLUMNS]
    values += [v.isNull() for v in values]
    return [F.xxhash64(*values).alias("v1"), F.xxhash64(F.lit("second"), *values).alias("v2")]


def conflicting_invoices(annotated: DataFrame) -> DataFrame:
    """invoice_id of every invoice whose valid lines differ."""
    bounds = [f(c).alias(f"{name}_{c}") for c in ("v1", "v2") for name, f in (("least", F.min), ("most", F.max))]
    return (
        annotated.where("is_valid").select("invoice_id", *version_hashes()).groupBy("invoice_id").agg(*bounds)
        .where("least_v1 != most_v1 OR least_v2 != most_v2").select("invoice_id", F.lit(True).alias("_conflict"))
    )


def quarantine(annotated: DataFrame) -> DataFrame:
    """Every line that is not admitted, with its reason.

    ``reason`` is ``invalid`` for a line that breaks a rule (``bad_fields``
    names the failures) and ``conflict`` for a valid line of a conflicting
    invoice (``bad_fields`` empty). Raw text and file_id are carried.
    """
    conflicts = conflicting_invoices(annotated)
    valid = annotated.where("is_valid").join(conflicts, "invoice_id", "inner")
    invalid = annotated.where(~F.col("is_valid"))
    cols = [*S.FEED_COLUMNS, "file_id"]
    return invalid.select(*cols, F.lit("invalid").alias("reason"), "bad_fields").unionByName(
        valid.select(*cols, F.lit("conflict").alias("reason"), "bad_fields")
    )


def primary_key_repeats(annotated: DataFrame) -> DataFrame:
    """Invoice ids on two or more valid lines, telling repeats from conflicts.

    Lines are first counted per invoice, version and file; the distinct counts then run
    only over invoices with several lines.
    """
    keys = ["invoice_id", "v1", "v2", "date", "file_id"]
    counted = annotated.where("is_valid").select(
        "invoice_id", *version_hashes(), F.col("parsed.date").alias("date"), "file_id"
    ).groupBy(*keys).agg(F.count("*").alias("n"))
    several = counted.groupBy("invoice_id").agg(F.sum("n").alias("n")).where("n >= 2").select("invoice_id")
    return (
        counted.join(several, "invoice_id", "left_semi").groupBy("invoice_id")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count_distinct("v1", "v2").alias("n_versions"),
            F.count_distinct("date").alias("n_dates"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .select(
            "invoice_id",
            F.col("n_lines").cast("bigint"),
            "n_versions",
            "n_dates",
            "n_files",
        )
    )
