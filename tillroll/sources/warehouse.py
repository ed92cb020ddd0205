"""The warehouse on storage: three layers of typed Parquet tables.

Lookup tables (entities, dimensions, dictionary, calendar) only grow by
appends. Per-day tables (stage, invoices, links, facts) are partitioned by
day and a load replaces whole day partitions, so a rerun repairs a partial
load instead of duplicating it. A day that has lost all its rows is emptied
with a static overwrite of its partition, because a dynamic overwrite with
no rows for that day would leave the old rows in place.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.session import checkpoint_root

# The folder value Spark gives rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def changed_partitions(fresh: DataFrame, stored: DataFrame, part: str, cols: list[str]) -> list:
    """Partition values whose rows differ between two versions of a table.

    Each partition is fingerprinted by its row count and the sum of its rows'
    64-bit hashes (as a decimal, so the sum cannot overflow); only the
    fingerprints, one row per partition, are compared and collected.
    """
    data = [c for c in cols if c != part]

    def fingerprint(df: DataFrame, tag: str) -> DataFrame:
        # The hash skips NULLs, so where they stand is hashed too.
        h = F.xxhash64(*[F.col(c) for c in data], *[F.col(c).isNull() for c in data]).cast("decimal(20,0)")
        return df.groupBy(F.col(part).alias(f"_p{tag}")).agg(
            F.count(F.lit(1)).alias(f"_n{tag}"), F.sum(h).alias(f"_h{tag}")
        )

    a, b = fingerprint(fresh, "a"), fingerprint(stored, "b")
    joined = a.join(b, a["_pa"].eqNullSafe(b["_pb"]), "full")
    differ = ~(F.col("_na").eqNullSafe(F.col("_nb")) & F.col("_ha").eqNullSafe(F.col("_hb")))
    return [r[0] for r in joined.where(differ).select(F.coalesce("_pa", "_pb")).collect()]


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @staticmethod
    def schema(table: str):
        return (S.WAREHOUSE_TABLES.get(table) or S.SIDE_TABLES[table])[0]

    @staticmethod
    def partitions(table: str) -> list[str]:
        return (S.WAREHOUSE_TABLES.get(table) or S.SIDE_TABLES[table])[1]

    def exists(self, table: str) -> bool:
        return self.folder_exists(self.path(table))

    def folder_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def create(self, side_tables: bool = False) -> list[str]:
        """Create every missing table empty, with its schema and partitioning.

        The empty writes are independent small jobs, so they are submitted
        concurrently from a few threads.
        """
        tables = {**S.WAREHOUSE_TABLES, **(S.SIDE_TABLES if side_tables else {})}
        missing = [t for t in tables if not self.exists(t)]

        def write_empty(table: str) -> str:
            schema, parts = tables[table]
            writer = self.spark.createDataFrame([], schema).write.mode("append")
            if parts:
                writer = writer.partitionBy(*parts)
            writer.parquet(self.path(table))
            return table

        with ThreadPoolExecutor(max_workers=8) as pool:
            return list(pool.map(write_empty, missing))

    def read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def append(self, table: str, df: DataFrame) -> None:
        schema = self.schema(table)
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out.write.mode("append")
        parts = self.partitions(table)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a small table without partitions; ``df`` may be computed from the table itself."""
        schema = self.schema(table)
        checkpoint_root(self.spark)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).checkpoint()
        rows.write.mode("overwrite").parquet(self.path(table))

    def replace_days(self, table: str, df: DataFrame, days: list[dt.date | None], in_days: bool = False) -> None:
        """Make the table's rows for ``days`` exactly the rows of ``df``.

        Days present in ``df`` are rewritten by a dynamic partition overwrite;
        the rows are rebalanced by day first, so each day lands in few files
        while adaptive execution still splits an oversized day. ``in_days`` says
        that ``df`` comes day by day already and needs no rebalancing. Listed days
        that hold rows but are absent from ``df`` are emptied. Only if some of the
        days are stored is ``df`` persisted, so the list of its days and the write
        share one computation.
        """
        schema = self.schema(table)
        (part,) = self.partitions(table)
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        stored = {self._key(part, d) for d in days} & self.stored_partitions(table, part)
        before = self.read(table).inputFiles() if stored else []
        (
            (out if in_days else out.hint("rebalance", part))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part)
            .parquet(self.path(table))
        )
        if stored:
            left = {*before} & {*self.read(table).inputFiles()}
            for key in sorted(stored & {self._partition_value(part, f.split("/")[-2]) for f in left}, key=str):
                self._empty_partition(table, part, key)

    def replace_changed_days(self, table: str, df: DataFrame, days: list[dt.date | None], in_days: bool = False) -> None:
        """As :meth:`replace_days`, but days whose stored rows equal those of ``df`` aren't written."""
        (part,) = self.partitions(table)
        schema = self.schema(table)
        keys = [self._key(part, d) for d in days]
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = {*changed_partitions(rows, self.read(table).where(F.col(part).isin(keys)), part, schema.fieldNames())}
            if changed:
                self.replace_days(table, rows.where(F.col(part).isin([*changed])), [d for d, k in zip(days, keys) if k in changed], in_days)
        finally:
            rows.unpersist()

    @staticmethod
    def _key(part: str, day: dt.date | None):
        if day is None:
            return None
        return int(day.strftime("%Y%m%d")) if part == "calendar_id" else day

    def stored_partitions(self, table: str, part: str) -> set:
        """Partition values that have a folder, from one directory listing.

        Listing the table's top folder costs one call per table instead of a
        scan of every data file.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = root.getFileSystem(conf)
        if not fs.exists(root):
            return set()
        names = [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(root)]
        return {self._partition_value(part, name) for name, is_folder in names if is_folder and name.startswith(f"{part}=")}

    @staticmethod
    def _partition_value(part: str, folder: str) -> dt.date | int | None:
        """The partition value that a folder's name carries."""
        value = unquote(folder.removeprefix(f"{part}="))
        if value == NULL_PARTITION:
            return None
        return int(value) if part == "calendar_id" else dt.date.fromisoformat(value)

    def _empty_partition(self, table: str, part: str, key) -> None:
        schema = self.schema(table)
        cols = [f for f in schema.fields if f.name != part]
        empty = self.spark.createDataFrame([], S.T.StructType(cols))
        value = NULL_PARTITION if key is None else key.isoformat() if isinstance(key, dt.date) else str(key)
        empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part}={value}")

