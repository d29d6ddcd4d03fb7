"""Comparing result tables as multisets of rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of BASE_DIR as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan", 0)
    if v is None:
        return ("", 0)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", int(v))
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: [_norm(v) for v in r])
    e = sorted(expected, key=lambda r: [_norm(v) for v in r])
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_same(x, y) for x, y in zip(ra, re_)), f"\n got {ra}\nwant {re_}"
