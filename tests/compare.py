"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "landing_files", "profiles_raw", "tickets_raw", "bills_raw", "transfers_raw", "loans_raw",
    "folder_status", "word_list",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(norm(x) for x in r) for r in res.fetchall()]


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql, name=""):
    names, expected = rows_of_duck(con, sql)
    assert df.columns == names, f"{name}: columns {df.columns} != {names}"
    got = rows_of_spark(df)
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        if g != e:
            close = len(g) == len(e) and all(
                a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6))
                for a, b in zip(g, e)
            )
            assert close, f"{name}: row {g} != {e}"
