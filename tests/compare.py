"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("fx_rates", "covid_counts", "currency_dim", "rate_docs", "case_docs")


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 10):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, tables: str, digits: int = 10):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(sql, tables)
    assert got_cols == cols, (got_cols, cols)
    g, w = normalized(got, digits), normalized(want, digits)
    if g != w:
        gs, ws = set(g), set(w)
        missing = [r for r in w if r not in gs][:5]
        extra = [r for r in g if r not in ws][:5]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; "
                             f"missing {missing}; unexpected {extra}")
