"""Compare a Spark result with the reference SQL run by DuckDB.

Used by the tests: the input tables are registered in DuckDB as views under
their names, both results are sorted on the query's key, and values are
compared with a small tolerance for floating-point summation order.
"""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["circuits", "race_calendar", "lap_timings", "race_classification", "qualifying_results",
          "driver_roster", "pit_visits", "track_status", "sprint_classification"]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]


def differences(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, key: list[str],
                rel: float = 1e-9, abs_: float = 1e-6, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    problems = []
    s_cols, o_cols = list(spark_pdf.columns), list(oracle_pdf.columns)
    if set(s_cols) != set(o_cols):
        return [f"columns differ: spark {s_cols} vs oracle {o_cols}"]
    if len(spark_pdf) != len(oracle_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(oracle_pdf)}")
    cols = key + [c for c in s_cols if c not in key]
    srows = sorted(rows_of(spark_pdf, cols), key=lambda r: tuple(str(x) for x in r[:len(key)]))
    orows = sorted(rows_of(oracle_pdf, cols), key=lambda r: tuple(str(x) for x in r[:len(key)]))
    skeys = {r[:len(key)]: r for r in srows}
    okeys = {r[:len(key)]: r for r in orows}
    for k in list(okeys)[:]:
        if k not in skeys:
            problems.append(f"missing in spark: {k}")
        elif not all(_same(a, b, rel, abs_) for a, b in zip(skeys[k], okeys[k])):
            diff = {c: (a, b) for c, a, b in zip(cols, skeys[k], okeys[k]) if not _same(a, b, rel, abs_)}
            problems.append(f"{k}: {diff}")
        if len(problems) >= limit:
            return problems
    for k in skeys:
        if k not in okeys:
            problems.append(f"extra in spark: {k}")
            if len(problems) >= limit:
                break
    return problems
