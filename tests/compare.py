"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

LANDED_TABLES = [
    "player_game_stats",
    "game_schedule",
    "stored_team_weeks",
    "stored_insights",
    "stored_volatility",
    "load_requests",
    "lineitem",
    "supplier",
    "nation",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc)  # one without a zone is in local time
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql: str) -> None:
    res = con.execute(sql)
    expected_cols = [c[0] for c in res.description]
    assert df.columns == expected_cols
    expected = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_sort_key)
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=_sort_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
