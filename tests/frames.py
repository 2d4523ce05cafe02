"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

EXPORT_TABLES = [
    "resident_census", "unit_inventory", "incident_reports", "care_level_changes", "lease_register",
    "payroll_shifts", "online_reviews", "crm_leads", "region_access", "community_access",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _rows(cur.fetchall())


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when both engines agree."""
    sc, sr = spark_rows(spark_df)
    dc, dr = duck_rows(con, sql)
    out = []
    if sc != dc:
        out.append(f"columns differ: spark {sc} duckdb {dc}")
    if len(sr) != len(dr):
        out.append(f"row counts differ: spark {len(sr)} duckdb {len(dr)}")
    ss, ds = set(sr), set(dr)
    only_s = [r for r in sr if r not in ds][:limit]
    only_d = [r for r in dr if r not in ss][:limit]
    if only_s:
        out.append(f"only in spark: {only_s}")
    if only_d:
        out.append(f"only in duckdb: {only_d}")
    return out
