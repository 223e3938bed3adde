"""Helpers for tests: DuckDB over the Parquet tables and tolerant table comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "field_parcels",
    "field_features",
    "scene_observations",
    "climate_daily",
    "crop_labels",
    "crop_models",
    "model_trees",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x) and not isinstance(x, float)) else x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a = sorted(rows(actual, columns), key=_key)
    e = sorted(rows(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            elif isinstance(y, float) and isinstance(x, (int,)) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)


def spark_pandas(df) -> pd.DataFrame:
    """Collect a Spark DataFrame as pandas with Python objects (no Arrow type coercion)."""
    records = [r.asDict() for r in df.collect()]
    return pd.DataFrame.from_records(records, columns=df.columns)


def duck_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB and return Python objects (dates stay dates)."""
    cur = duck(data_dir).execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)
