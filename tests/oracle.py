"""Comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
from datetime import datetime


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` registered as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isinf(v):
            v = float(f"{v:.6g}")
        out.append((v is None, str(v)))
    return out


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in rec) for rec in records), key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(sdf, sql: str, con: duckdb.DuckDBPyConnection) -> None:
    """Same columns, same row count, same rows in any order."""
    got_cols = sdf.columns
    got = [tuple(r) for r in sdf.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert got_cols == want_cols, (got_cols, want_cols)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"rows: spark {len(g)} vs sql {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
