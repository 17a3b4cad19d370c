"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = ("lamp_readings", "climate_readings", "motion_readings", "bookings", "daily_weather",
          "dimmer_levels", "advice_requests", "model_reports")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in list(v)]
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), str(v) if isinstance(v, list) else
                  (v if not isinstance(v, float) else round(v, 6))) for v in row)


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, tol=1e-6):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, f"columns {cols} != {list(expected.columns)}"
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        e.sort(key=_key)
    for a, b in zip(g, e):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"


def shuffles(df) -> int:
    """Number of shuffles in the plan of ``df``."""
    return len(re.findall(r"\bExchange (?!SinglePartition)", df._jdf.queryExecution().executedPlan().toString()))


def moved_by_reading(df) -> int:
    """How many shuffles of ``df`` deal out readings by their id, which no later step can use."""
    return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(reading_id")
