"""The invoice ledger: what has been delivered so far, kept so that a load reads new lines only.

Admission needs the whole history, since one conflicting line rejects an invoice for good. The
ledger keeps that history in the shape loads ask for. Each load adds one part to four tables:

- ``lines``: valid lines, raw and parsed, sorted by sale date, so a day is read alone;
- ``versions``: invoice id, sale date and hash of each distinct version, in buckets of ids;
- ``conflicts``: the invoices whose versions differ, with every date they were sold on;
- ``refused``: the quarantine's rows.

New lines meet only the buckets of their own invoices. Parts are numbered and written whole: a
load that starts again under its number replaces what it left behind, so nothing counts twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tillroll import schemas as S
from tillroll.operators.admit import BROADCAST_IDS, admitted_sales, broadcast_if_few, version_hashes
from tillroll.operators.validate import annotate_lines, with_arrival_day
from tillroll.session import checkpoint_root
from tillroll.sources.feed import Feed
from tillroll.sources.warehouse import Warehouse

BUCKETS = 32
LAST = (1 << 63) - 1
_PARTS = [T.StructField("load", T.LongType())]
TABLES = {
    "lines": T.StructType([
        *S.RAW_FEED_SCHEMA.fields, T.StructField("parsed", S.STAGE_SCHEMA), T.StructField("arrival_day", T.DateType()),
        T.StructField("sale_date", T.DateType()), *_PARTS]),
    "versions": T.StructType([
        T.StructField("invoice_id", T.StringType()), T.StructField("sale_date", T.DateType()), T.StructField("v1", T.LongType()),
        T.StructField("v2", T.LongType()), *_PARTS, T.StructField("bucket", T.IntegerType())]),
    "conflicts": T.StructType([T.StructField("invoice_id", T.StringType()), T.StructField("sale_date", T.DateType()), *_PARTS]),
    "refused": T.StructType([*S.QUARANTINE_SCHEMA.fields, *_PARTS]),
    "files": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()), *_PARTS]),
}


def values_of(df: DataFrame, column: str) -> list:
    """The distinct values of a column with few of them, such as days or buckets."""
    return [r[0] for r in df.select(column).distinct().collect()]


@dataclass(frozen=True)
class InvoiceLedger:
    """The ledger of one warehouse. Loads are numbered from 0; reads name the last load that counts."""

    warehouse: Warehouse

    def path(self, table: str) -> str:
        return f"{self.warehouse.root.rstrip('/')}/ledger/{table}"

    def read(self, table: str, last: int) -> DataFrame:
        spark = self.warehouse.spark
        if last < 0 or not self.warehouse.folder_exists(self.path(table)):
            return spark.createDataFrame([], TABLES[table])
        return spark.read.schema(TABLES[table]).parquet(self.path(table)).where(F.col("load") <= last)

    def _write(self, table: str, rows: DataFrame, load: int, *parts: str) -> None:
        columns = [f.name for f in TABLES[table].fields if f.name != "load"]
        writer = rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*parts) if parts else writer).parquet(f"{self.path(table)}/load={load}")

    def new_files(self, feed: Feed) -> tuple[int, DataFrame | None, DataFrame | None]:
        """The feed files that no finished load has read, and their lines, with the number of the load they make.

        Without new files both are None and the number is the last load's. A file that changed
        after it was read is an error: the ledger follows feeds that only grow.
        """
        spark = self.warehouse.spark
        checkpoint_root(spark)
        known = self.read("files", LAST)
        done = known.agg(F.max("load")).first()[0]
        done = -1 if done is None else done
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(feed.lines_location).select(
            "path", "modificationTime", "length").checkpoint()
        now = F.struct("modificationTime", "length")
        changed = listed.join(known.select("path", now.alias("before")), "path").where(now != F.col("before"))
        if found := changed.first():
            raise ValueError(f"a feed file changed after it was loaded: {found['path']}")
        new = listed.join(known, "path", "left_anti")
        paths = values_of(new, "path")
        if not paths:
            return done, None, None
        return done + 1, new, spark.read.schema(S.RAW_FEED_SCHEMA).parquet(*paths).select(*S.FEED_COLUMNS, "file_id")

    def finish(self, load: int, files: DataFrame) -> None:
        """Note the files that a load has read, once all that follows from them is stored."""
        self._write("files", files, load)

    def absorb(self, lines: DataFrame, files: DataFrame, load: int) -> None:
        """Add the lines of a load; ``files`` is the manifest, which must list each file by then."""
        checkpoint_root(self.warehouse.spark)
        annotated = with_arrival_day(annotate_lines(lines, files), files).withColumn("sale_date", F.col("parsed.date"))
        annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            valid = annotated.where("is_valid")
            self._write("lines", valid.repartitionByRange("sale_date").sortWithinPartitions("sale_date"), load)
            fresh = valid.select("invoice_id", "sale_date", *version_hashes()).distinct().withColumn(
                "bucket", F.pmod(F.xxhash64("invoice_id"), F.lit(BUCKETS)).cast("int")).checkpoint()
            held = self.read("versions", load - 1)
            if load:
                held = held.where(F.col("bucket").isin(values_of(fresh, "bucket"))).join(fresh, "invoice_id", "left_semi")
            both = fresh.withColumn("is_new", F.lit(True)).unionByName(
                held.select(*fresh.columns, F.lit(False).alias("is_new"))).checkpoint()
            unseen = fresh.join(both.where("NOT is_new"), ["invoice_id", "v1", "v2"], "left_anti")
            self._write("versions", unseen.repartition("bucket"), load, "bucket")

            differing = both.groupBy("invoice_id").agg(
                (F.min("v1") != F.max("v1")).alias("d1"), (F.min("v2") != F.max("v2")).alias("d2"),
                F.count_distinct(F.when(~F.col("is_new"), F.struct("v1", "v2"))).alias("n_held")).where("d1 OR d2").checkpoint()
            dates = both.join(broadcast_if_few(differing, BROADCAST_IDS), "invoice_id").select(
                "invoice_id", "sale_date", "n_held", "is_new").checkpoint()
            self._write("conflicts", dates.select("invoice_id", "sale_date").distinct(), load)

            columns = S.QUARANTINE_SCHEMA.fieldNames()
            refused = annotated.where("NOT is_valid").withColumn("reason", F.lit("invalid")).select(*columns).unionByName(
                self._as_conflicts(valid, differing))
            first_seen = dates.where("n_held = 1 AND NOT is_new")  # their earlier line was good until now
            if load and (days := values_of(first_seen, "sale_date")):
                earlier = self.read("lines", load - 1).where(F.col("sale_date").isin(days))
                refused = refused.unionByName(self._as_conflicts(earlier, first_seen))
            self._write("refused", refused, load)
        finally:
            annotated.unpersist()

    @staticmethod
    def _as_conflicts(lines: DataFrame, invoices: DataFrame) -> DataFrame:
        """Quarantine rows of the lines that belong to ``invoices``; few do, so the lines needn't be shuffled."""
        ids = broadcast_if_few(invoices.select("invoice_id"), BROADCAST_IDS)
        return lines.join(ids, "invoice_id", "left_semi").withColumns(
            {"reason": F.lit("conflict"), "bad_fields": F.array().cast("array<string>")}).select(*S.QUARANTINE_SCHEMA.fieldNames())

    def sales(self, within: Column, last: int) -> DataFrame:
        """The admitted sales whose ``sale_date`` passes ``within``, in stage columns."""
        lines = self.read("lines", last).where(within).select("invoice_id", "parsed", F.lit(True).alias("is_valid"))
        return admitted_sales(lines).join(self.read("conflicts", last).where(within), "invoice_id", "left_anti")

    def changed_days(self, load: int) -> list:
        """Sale dates whose sales one load may have changed: those of its lines, and of invoices it turned into conflicts."""
        own = F.col("load") == load
        days = self.read("lines", load).where(own).select("sale_date").union(self.read("conflicts", load).where(own).select("sale_date"))
        return sorted(values_of(days, "sale_date"))

    def refresh_quarantine(self, load: int) -> None:
        """Bring the quarantine's arrival days that one load added to up to date."""
        refused = self.read("refused", load)
        days = values_of(refused.where(F.col("load") == load), "arrival_day")
        here = F.col("arrival_day").isin([d for d in days if d]) | (F.col("arrival_day").isNull() & F.lit(None in days))
        self.warehouse.replace_days("stage.quarantine", refused.where(here), days)
