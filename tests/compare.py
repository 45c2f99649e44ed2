"""Helpers that compare a Spark result with a DuckDB statement's result.

Rows are compared as multisets.  Floats match within a relative and
absolute tolerance of 1e-9 (engines sum in different orders); NaN matches
NaN and differs from NULL; times are compared as UTC wall-clock values.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("turbine_csv_rows", "turbine_registry", "wind_farms")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for x in row:
        if x is None:
            out.append((2, ""))
        elif isinstance(x, float):
            out.append((1, "nan") if math.isnan(x) else (0, f"{x:.4e}"))
        else:
            out.append((0, str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows, dates=()) -> list[tuple]:
    out = []
    for r in rows:
        r = [_norm(v) for v in r]
        for i in dates:
            if isinstance(r[i], dt.datetime):
                r[i] = r[i].date()
        out.append(tuple(r))
    return sorted(out, key=_sort_key)


def assert_rows_equal(a: list[tuple], b: list[tuple]) -> None:
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"


def assert_same(df, root: str, sql: str) -> None:
    """The Spark frame ``df`` equals the DuckDB statement over ``root``."""
    cols, duck = duckdb_rows(root, sql)
    assert cols == df.columns, (cols, df.columns)
    dates = [i for i, (_, t) in enumerate(df.dtypes) if t == "date"]
    a = normalise([tuple(r) for r in df.collect()], dates)
    b = normalise(duck, dates)
    assert_rows_equal(a, b)
