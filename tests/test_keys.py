"""Key numbering and member discovery against brute-force results."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.keys import assign_keys, new_members, number_rows


def test_number_rows_matches_sorted_rank(spark):
    rng = random.Random(7)
    rows = [(dt.date(2019, 1, 1) + dt.timedelta(days=rng.randrange(60)), f"k{i:05d}" if i % 13 else None) for i in range(2000)]
    # NULL natural keys must stay unique for a total order: keep one per date.
    seen, unique = set(), []
    for d, k in rows:
        if (d, k) not in seen:
            seen.add((d, k))
            unique.append((d, k))
    df = spark.createDataFrame(unique, "first_date date, key string")
    got = {(r.first_date, r.key): r.id for r in number_rows(
        df, [F.col("first_date"), F.col("key").asc_nulls_first()], "id", base=100, partitions=4
    ).collect()}
    expected = sorted(unique, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert got == {row: 101 + i for i, row in enumerate(expected)}


def test_new_members_are_null_safe_and_ids_follow_stored_ones(spark):
    existing = spark.createDataFrame([(1, "Member", None), (2, "Normal", "Male")], "customer_id int, customer_type string, gender string")
    batch = spark.createDataFrame(
        [("Member", None, dt.date(2019, 1, 2)), ("Normal", "Male", dt.date(2019, 1, 1)),
         (None, "Female", dt.date(2019, 1, 3)), ("Normal", None, dt.date(2019, 1, 1))],
        "customer_type string, gender string, first_date date",
    )
    fresh = new_members(batch, existing, ["customer_type", "gender"])
    keyed = assign_keys(fresh, existing, "customer_id", ["customer_type", "gender"])
    got = sorted((r.customer_id, r.customer_type, r.gender) for r in keyed.collect())
    assert got == [(3, "Normal", None), (4, None, "Female")]


def test_ids_stay_unique_over_many_rows(spark):
    n = 1_200_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"))
    ids = number_rows(df, [F.col("key")], "number").agg(
        F.count_distinct("number"), F.min("number"), F.max("number")).first()
    assert tuple(ids) == (n, 1, n)
