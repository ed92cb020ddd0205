"""The delivered sales feed: its tables and their location.

A feed folder holds ``invoice_feed`` (one row per delivered CSV data line,
all fields as text), ``feed_files`` (the file manifest with each file's
header), ``holiday_list`` (configured holiday calendars) and
``run_requests`` (scheduler runs), one Parquet file or folder each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas as S

FEED_TABLES = ("invoice_feed", "feed_files", "holiday_list", "run_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


SCHEMAS = {
    "invoice_feed": S.RAW_FEED_SCHEMA,
    "feed_files": S.FEED_FILES_SCHEMA,
    "holiday_list": S.HOLIDAY_LIST_SCHEMA,
    "run_requests": S.RUN_REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a feed table with its declared schema (no inference pass)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Feed:
    """Lazy handles on the feed tables of one folder.

    ``lines_path`` points the lines at another Parquet location (such as the
    lines landed so far by a stream) while the manifest, holidays and runs
    still come from ``folder``.
    """

    spark: SparkSession
    folder: str
    lines_path: str | None = None

    @property
    def lines_location(self) -> str:
        return self.lines_path or table_path(self.folder, "invoice_feed")

    @property
    def lines(self) -> DataFrame:
        if self.lines_path:
            raw = self.spark.read.schema(S.RAW_FEED_SCHEMA).parquet(self.lines_path)
        else:
            raw = read_table(self.spark, self.folder, "invoice_feed")
        return raw.select(*S.FEED_COLUMNS, "file_id")

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_files")

    @property
    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.folder, "holiday_list")

    @property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.folder, "run_requests")


def expected_headers() -> F.Column:
    return F.array(*[F.lit(h) for h in S.CSV_HEADERS])


def header_complete(header: str | F.Column = "header") -> F.Column:
    """True when a header names all 17 fields (in any order)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.size(F.array_except(expected_headers(), h)) == 0


def file_header_status(files: DataFrame) -> DataFrame:
    """Classify each manifest header: standard order, reordered, or invalid.

    ``missing`` lists expected names absent from the header in standard
    order; ``extra`` lists header names that are not expected, in header
    order.
    """
    expected = expected_headers()
    missing = F.filter(expected, lambda n: ~F.array_contains(F.col("header"), n))
    extra = F.filter(F.col("header"), lambda n: ~F.array_contains(expected, n))
    reordered = (
        (F.size("header") == len(S.CSV_HEADERS))
        & (F.size(F.array_distinct("header")) == len(S.CSV_HEADERS))
        & (F.size(missing) == 0)
    )
    status = (
        F.when(F.col("header") == expected, "standard")
        .when(reordered, "reordered")
        .otherwise("invalid")
    )
    return files.select(
        "file_id",
        status.alias("status"),
        missing.alias("missing"),
        extra.alias("extra"),
    )
