"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["acct_transaction", "acct_alert", "acct_predict", "model_score"]


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):+.6e}"))
        else:
            key.append((1, str(v)))
    return key


def same_value(a, b, rtol=1e-7, atol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return str(a) == str(b)


def compare(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
            rtol: float = 1e-7, atol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the expected rows (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in expected.columns if c in got.columns]
    else:
        common = list(expected.columns)
    if len(got) != len(expected):
        problems.append(f"row counts differ: {len(got)} vs {len(expected)}")
        return problems
    order = key or common
    idx = [common.index(k) for k in order if k in common] + [i for i in range(len(common))
                                                             if common[i] not in order]
    g = sorted(_rows(got, common), key=lambda r: _sort_key([r[i] for i in idx]))
    e = sorted(_rows(expected, common), key=lambda r: _sort_key([r[i] for i in idx]))
    for rg, re in zip(g, e):
        for c, a, b in zip(common, rg, re):
            if not same_value(a, b, rtol, atol):
                problems.append(f"{c}: {a!r} vs {b!r} in {rg[:3]}")
                if len(problems) > 10:
                    return problems
    return problems
