"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_VIEWS = ("invoice_feed", "feed_files", "holiday_list", "run_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) if v is not None else None for v in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    names, expected = rows_of_sql(con, sql)
    if columns is None:
        columns = names
    got_df = df.select(*columns)
    got = rows_of_spark(got_df)
    idx = [names.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
