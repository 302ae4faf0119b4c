"""Comparing a Spark result with an independently computed one."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["sales_source", "inbox_files", "api_polls", "sales_log", "lineage_events", "metric_samples",
          "access_log", "queue_log", "elections", "voter_logins", "vote_attempts", "delivery_events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return None if v != v else _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def query(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Run SQL and return a pandas frame, decimals kept exact."""
    return con.sql(sql).to_arrow_table().to_pandas()


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: repr(_coarse(r)))


def diff(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
         ordered: bool = False) -> str:
    """Empty when the two frames hold the same rows (as multisets unless
    ``ordered``); otherwise a short description of the difference."""
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in got.columns]
    if missing:
        return f"missing columns {missing}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got[columns].itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected[columns].itertuples(index=False, name=None)]
    else:
        g, e = rows(got, columns), rows(expected, columns)
    if len(g) == len(e) and all(_same(a, b) for a, b in zip(g, e)):
        return ""
    gs, es = set(map(repr, g)), set(map(repr, e))
    only_g = [r for r in g if repr(r) not in es][:3]
    only_e = [r for r in e if repr(r) not in gs][:3]
    return f"{len(g)} rows vs {len(e)} expected; only in result {only_g}; only expected {only_e}"
