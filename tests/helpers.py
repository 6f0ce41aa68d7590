"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import glob
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    out = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, sorted((norm(tuple(r)) for r in out), key=_key)


def assert_same_as_sql(df, tables_dir: str, sql: str) -> None:
    cols, expected = sql_rows(tables_dir, sql)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
