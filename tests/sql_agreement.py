"""Comparison of a Spark job's rows with a DuckDB statement's rows over the same tables."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("appointment_feed", "feed_lines", "patient_master", "doctor_master")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (dt.datetime, dt.date)) else x.isoformat()) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str):
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want)
    mismatches = [(a, b) for a, b in zip(got, want) if a != b]
    assert mismatches[:5] == []
