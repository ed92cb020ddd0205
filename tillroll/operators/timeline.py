"""What the feed held at a point in time: when invoices appeared, and when they turned into conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.admit import version_hashes
from tillroll.session import checkpoint_root

# Stands for the arrival of files that the manifest doesn't list: after everything else.
NEVER = "9999-12-31 00:00:00"


def arrived_lines(annotated: DataFrame, files: DataFrame) -> DataFrame:
    """The lines' invoice, file, verdict, version, date and total with their file's arrival, stored for several readers."""
    checkpoint_root(annotated.sparkSession)
    lines = annotated.select("invoice_id", "file_id", "is_valid", *version_hashes(), "parsed.date", "parsed.total")
    return lines.join(files.select("file_id", "arrived_at"), "file_id", "left").withColumn(
        "arrived_at", F.coalesce("arrived_at", F.lit(NEVER).cast("timestamp"))).checkpoint()


def invoice_timeline(lines: DataFrame) -> DataFrame:
    """Per invoice with a valid line: date and total of its first version, and when it counts as a sale.

    It does from ``since`` until ``until``, when a line that differs arrives (NULL: none does).
    ``lines`` come from :func:`arrived_lines`.
    """
    version = ["v1", "v2", "date", "total"]
    versions = lines.where("is_valid").groupBy("invoice_id", *version).agg(F.min("arrived_at").alias("since"))
    first = versions.groupBy("invoice_id").agg(F.min(F.struct("since", *version)).alias("first"), F.count("*").alias("n"))
    other = (F.col("v1") != F.col("first.v1")) | (F.col("v2") != F.col("first.v2"))
    until = versions.join(first.where("n > 1"), "invoice_id").where(other).groupBy("invoice_id").agg(F.min("since").alias("until"))
    return first.join(until, "invoice_id", "left").select("invoice_id", "first.date", "first.total", "first.since", "until")


def seen_at(time: str) -> F.Column:
    """Whether an invoice of the timeline was a sale at ``time``."""
    return (F.col("since") <= F.col(time)) & (F.col("until").isNull() | (F.col(time) < F.col("until")))


def load_journal(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run (run_id, scheduled_for, date) stored and refused, from the lines that had arrived by then.

    A run without a date is ``skipped``, one that finds no sale is ``empty``. Both event tables
    are aggregated to one row per date and time before they meet the few runs of their date.
    """
    timeline = invoice_timeline(lines)
    dated = runs.where("date IS NOT NULL").select("run_id", "scheduled_for", "date")
    sales = timeline.groupBy("date", "since", "until").agg(F.count("*").alias("n"), F.sum("total").alias("total"))
    stored = sales.join(dated, "date").where(seen_at("scheduled_for")).groupBy("run_id").agg(
        F.sum("n").alias("n_sales"), F.sum("total").alias("revenue"))
    conflicts = lines.where("is_valid").select("invoice_id", "date", "arrived_at").join(
        timeline.where("until IS NOT NULL").select("invoice_id", "until"), "invoice_id"
    ).select("date", F.greatest("arrived_at", "until").alias("refused_at"))
    invalid = lines.where("NOT is_valid AND date IS NOT NULL").select("date", F.col("arrived_at").alias("refused_at"))
    refused = conflicts.unionByName(invalid).groupBy("date", "refused_at").agg(F.count("*").alias("n")).join(
        dated, "date").where("refused_at <= scheduled_for").groupBy("run_id").agg(F.sum("n").alias("n_refused"))
    order = Window.partitionBy("date").orderBy("scheduled_for", "run_id")
    n_sales = F.coalesce("n_sales", F.lit(0))
    return runs.withColumn("attempt", F.when(F.col("date").isNotNull(), F.row_number().over(order))).join(
        stored, "run_id", "left").join(refused, "run_id", "left").select(
        "run_id", F.col("date").alias("business_day"), "attempt",
        F.when(F.col("date").isNull(), "skipped").when(n_sales == 0, "empty").otherwise("loaded").alias("status"),
        n_sales.alias("n_sales"), F.col("revenue").cast("decimal(28,4)").alias("revenue"),
        F.coalesce("n_refused", F.lit(0)).alias("n_refused"))


def days_to_reload(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """The dates whose last run (scheduled_for, date) stored other invoices than the whole feed gives.

    Returns date, last_run, n_missing and missing_revenue (sales not stored), and n_revoked (stored
    sales that have turned into conflicts).
    """
    last = runs.where("date IS NOT NULL").groupBy("date").agg(F.max("scheduled_for").alias("last_run"))
    stored = F.coalesce(seen_at("last_run"), F.lit(False))
    current = F.col("until").isNull()
    return (
        invoice_timeline(lines).join(last, "date", "left")
        .select("date", "last_run", "total", (current & ~stored).alias("missing"), (stored & ~current).alias("revoked"))
        .where("missing OR revoked").groupBy("date", "last_run").agg(
            F.count_if("missing").alias("n_missing"),
            F.sum(F.when(F.col("missing"), F.col("total"))).cast("decimal(28,4)").alias("missing_revenue"),
            F.count_if("revoked").alias("n_revoked"))
    )


def repeated_keys(lines: DataFrame) -> DataFrame:
    """Each file's invoice ids that an earlier file already brought: file_id, invoice_id, status and held_dates.

    ``status`` is ``repeat`` if this file's and all earlier lines agree, ``moved`` if they name several
    dates, else ``changed``; ``held_dates`` are the earlier lines' dates. Files come in order of
    arrival, then id. Lines are first aggregated per invoice and file, and only the first file
    that has a date adds it to the list, which so never outgrows the invoice's dates.
    """
    valid = lines.where("is_valid").select("invoice_id", "file_id", "arrived_at", "v1", "v2", "date")
    added = valid.groupBy("invoice_id", "date").agg(F.min(F.struct("arrived_at", "file_id")).alias("first")).select(
        "invoice_id", "first.*", F.col("date").alias("new_date"))
    per_file = valid.unionByName(added, allowMissingColumns=True).groupBy("invoice_id", "file_id", "arrived_at").agg(
        *[f(c).alias(f"{name}_{c}") for c in ("v1", "v2", "date") for name, f in (("least", F.min), ("most", F.max))],
        F.collect_set("new_date").alias("new_dates"))
    order = Window.partitionBy("invoice_id").orderBy("arrived_at", "file_id")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))

    def differs(column: str) -> F.Column:
        return F.min(f"least_{column}").over(so_far) != F.max(f"most_{column}").over(so_far)

    new_dates = F.when(F.size("new_dates") > 0, F.col("new_dates"))
    status = F.when(differs("date"), "moved").when(differs("v1") | differs("v2"), "changed").otherwise("repeat")
    return per_file.select(
        "file_id", "invoice_id", status.alias("status"),
        F.array_sort(F.flatten(F.collect_list(new_dates).over(before))).alias("held_dates"),
    ).where(F.size("held_dates") > 0)
