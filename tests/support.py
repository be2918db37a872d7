"""Helpers for comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("reading_batches", "devices", "rate_card", "batch_lines")


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Columns and rows of a DuckDB statement over the Parquet tables of ``folder``."""
    con = _connect(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_canon(v) for v in r) for r in cur.fetchall()]


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    return _connect(folder).execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, (np.floating,)):
        return _canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return _canon(v.asDict(recursive=True))
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_canon(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return _canon(v.to_pydatetime())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                if v is None or (not isinstance(v, (list, dict, np.ndarray, str)) and pd.isna(v)):
                    row.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            row.append(_canon(v))
        out.append(tuple(row))
    return out


def _key(row):
    return json.dumps(row, sort_keys=True, default=str)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _sort_key(row):
    # Order on a rounded rendering so that float noise does not reorder rows.
    def r(v):
        if isinstance(v, float):
            return f"{v:.6g}"
        if isinstance(v, (list, dict)):
            return json.dumps(v, sort_keys=True, default=lambda x: f"{x:.6g}" if isinstance(x, float) else str(x))
        return "" if v is None else str(v)

    return tuple(("0" if v is None else "1") + r(v) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_canon(v) for v in r) for r in df.collect()]


def compare(spark_df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between a Spark result and a DuckDB statement, as readable lines."""
    cols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(sql, folder)
    problems = []
    if dcols != cols:
        problems.append(f"columns differ: spark {cols} duckdb {dcols}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    srows = [tuple(r[i] for i in keep) for r in srows]
    drows = [tuple(r[i] for i in keep) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} duckdb {len(drows)}")
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for a, b in zip(srows, drows):
        if not _close(list(a), list(b)):
            problems.append(f"spark {a}\nduckdb {b}")
            if len(problems) > 5:
                break
    return problems
