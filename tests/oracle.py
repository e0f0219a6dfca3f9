"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "vendra" / "plans" / "sql"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = Path(path).stem
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    """One comparable form per value: NULL-likes to None, dates to datetimes, whole floats to ints."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, sql: str, root: str, digits: int = 6, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the DuckDB result (empty when they agree)."""
    got = spark_df.toPandas()
    want = duckdb_frame(sql, root)
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: spark {list(got.columns)} vs sql {list(want.columns)}"]
    g, w = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    if len(g) != len(w):
        problems.append(f"row counts differ: spark {len(g)} vs sql {len(w)}")
    mism = 0
    for a, b in zip(g, w):
        if a != b:
            close = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-6 * max(1, abs(y)))
                for x, y in zip(a, b)
            )
            if not close:
                mism += 1
                if mism <= 3:
                    problems.append(f"row differs:\n  spark {a}\n  sql   {b}")
    if mism:
        problems.append(f"{mism} differing rows")
    return problems
