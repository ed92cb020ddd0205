"""Copying the star to an external relational database and reading it back.

The write replaces the table's content; string columns get bounded VARCHAR
types so the database can index and compare them. The read is split into
parallel ranges of the sale date, and date filters on the result are pushed
into each range's SQL by Spark's JDBC source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Column types for the exported star, bounded by the stage lengths.
STAR_EXPORT_TYPES = (
    "invoice_id VARCHAR(15), branch_name VARCHAR(50), city VARCHAR(50), customer_type VARCHAR(25), "
    "gender VARCHAR(25), payment_method VARCHAR(25), product_line VARCHAR(100)"
)


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, column_types: str | None = STAR_EXPORT_TYPES) -> None:
    writer = df.write.mode("overwrite").option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_by_date(spark: SparkSession, url: str, table: str, lo: dt.date, hi: dt.date, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back in ``partitions`` parallel ranges of its ``date`` column."""
    return spark.read.jdbc(
        url,
        table,
        column="date",
        lowerBound=lo.isoformat(),
        upperBound=hi.isoformat(),
        numPartitions=partitions,
        properties=properties or {},
    )
