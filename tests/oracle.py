"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table file of ``root``, UTC time zone."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent >= -2 else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key), rel.columns


def assert_same(df, con, sql, check_columns=True):
    """Spark DataFrame and SQL give the same bag of rows (and column names)."""
    expected, cols = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
