"""Row-set comparison of Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines", "amazon_returns", "ebay_returns", "listings", "stock_levels", "amazon_charges",
          "ebay_fees", "traffic_daily", "ad_entities", "ad_daily", "search_term_daily", "buyer_messages",
          "gates", "order_records", "marketing_records", "support_records"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, (int, float)) or isinstance(v, bool)
                 else (False, "num", round(float(v), 6)) for v in row)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, con, sql: str):
    """Assert that the Spark DataFrame and the SQL give the same rows and columns."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = [tuple(norm(v) for v in r) for r in res.fetchall()]
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        assert all(close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n sql   {e}"
