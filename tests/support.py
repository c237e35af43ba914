"""Helpers for comparing a Spark report with its SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from decimal import Decimal

import duckdb

from basketry.schema import RAW_SCHEMA

TABLES = ("shop_lines", "shop_line_updates", "product_list")


def data_dir(scale: str) -> str:
    """The folder of tables at `scale` (for example 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return decimal.Decimal(v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str, ordered: bool = False, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the rows of `df` and of `sql`; empty when they agree.

    Rows are compared as multisets unless `ordered`; doubles with a relative
    tolerance of 1e-9; columns named in `ignore` are left out.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    problems = []
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = [tuple(_norm(r[i]) for i in keep) for r in s_rows]
    d = [tuple(_norm(r[i]) for i in keep) for r in d_rows]
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs sql {len(d)}")
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) > 5:
                break
    return problems


LOADED = dt.datetime(2019, 12, 15, 12, 0, 0)


def line(no, date, product, name, price, qty, customer, country="United Kingdom", loaded=LOADED):
    """One raw line; dates as 'yyyy-mm-dd' text, prices as text."""
    return (
        no,
        dt.date.fromisoformat(date) if date else None,
        product,
        name,
        Decimal(price) if price is not None else None,
        qty,
        customer,
        country,
        loaded,
    )


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
