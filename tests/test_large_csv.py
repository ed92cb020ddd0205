"""One CSV file read in many blocks: the records are the same wherever the blocks end."""

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll import schemas as S
from tillroll.sources.large_csv import read_large_sales_csv

# Made-up field values for the test; not real sales.
ODD_VALUES = [
    "", "NA", "null", " both sides ", 'say "hi"', '"', '""', "a,b", "two\nlines", "\n", "\n\n\"\n", "x\r\ny", "Zürich, 東京\nHalle",
    "long " * 60 + "\n" + "tail " * 60, "\\", "#no comment", "'",
]


@pytest.fixture
def divided(spark):
    """Lets a test set how many bytes a task reads."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}

    def divide(size: int) -> None:
        for n in names:
            spark.conf.set(n, str(size))

    yield divide
    for n, v in before.items():
        spark.conf.set(n, v)


def write(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


def as_text(rows):
    return sorted(repr(tuple(r)) for r in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_rows_do_not_depend_on_where_the_file_is_divided(spark, tmp_path, divided, end):
    n = len(S.CSV_HEADERS)
    rows = [[str(i)] + [ODD_VALUES[(i * (k + 3) + k) % len(ODD_VALUES)] for k in range(n - 1)] for i in range(60)]
    write(tmp_path / "sales.csv", S.CSV_HEADERS, rows, end)
    expected = as_text([[v or None for v in r] for r in rows])
    for size in (10_000_000, 5_000, 997, 131):
        divided(size)
        assert as_text(read_large_sales_csv(spark, str(tmp_path / "sales.csv")).collect()) == expected, size


def test_records_of_one_file_stay_with_the_tasks_that_read_them(spark, tmp_path, divided):
    rows = [[str(i), "two\nlines", *["x"] * (len(S.CSV_HEADERS) - 3), "\n" * (i % 9)] for i in range(200)]
    write(tmp_path / "sales.csv", S.CSV_HEADERS, rows)
    divided(997)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {n: spark.conf.get(n) for n in settings}
    try:
        for n, v in settings.items():
            spark.conf.set(n, v)
        records = read_large_sales_csv(spark, str(tmp_path / "sales.csv")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for n, v in before.items():
            spark.conf.set(n, v)
    assert as_text(r[:-1] for r in records) == as_text([[v or None for v in r] for r in rows])
    assert max(Counter(r["task"] for r in records).values()) < len(rows) / 2


def test_fields_are_bound_by_name_and_a_missing_name_is_an_error(spark, tmp_path):
    header = ["extra", *reversed(S.CSV_HEADERS)]
    write(tmp_path / "a.csv", header, [["x", *[h.lower() for h in reversed(S.CSV_HEADERS)]]])
    assert [list(r) for r in read_large_sales_csv(spark, str(tmp_path / "a.csv")).collect()] == [[h.lower() for h in S.CSV_HEADERS]]
    write(tmp_path / "b.csv", S.CSV_HEADERS[1:], [])
    with pytest.raises(ValueError, match=S.CSV_HEADERS[0]):
        read_large_sales_csv(spark, str(tmp_path / "b.csv"))
    write(tmp_path / "c.csv", S.CSV_HEADERS, [])
    assert read_large_sales_csv(spark, str(tmp_path / "c.csv")).count() == 0
