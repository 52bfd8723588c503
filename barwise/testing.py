"""Helpers to compare a Spark result with a DuckDB statement of the same query.

Both sides are brought to pandas, rows are matched without regard to order,
and doubles are compared with a relative tolerance: sums and means taken in
a different order differ in the last bits.
"""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd

TABLES = ("price_history", "price_updates", "company_profiles")


def duckdb_connection(data_dir: str):
    """An in-process DuckDB connection with the folder's tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    """A plain Python value: NULL-likes to None, numbers to float, dates to
    ISO text (a midnight timestamp counts as its date)."""
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and hasattr(value, "shape")
                                            and getattr(value, "shape", ()) != ()):
        seq = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_normal(v) for v in seq)
    if hasattr(value, "toArray"):
        return tuple(float(v) for v in value.toArray())
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)):
        value = float(value)
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == datetime.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return str(a) == str(b)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_normal(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def compare_frames(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, key: list[str] | None = None,
                   rel: float = 1e-9) -> list[str]:
    """Differences between two results (empty when they agree).

    With ``key``, rows are matched on those columns; otherwise both sides are
    sorted on every column.
    """
    problems = []
    if list(spark_pdf.columns) != list(oracle_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(oracle_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(oracle_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(oracle_pdf)}")
    left, right = rows_of(spark_pdf), rows_of(oracle_pdf)
    if key:
        idx = [list(spark_pdf.columns).index(k) for k in key]
        by_key = {}
        for r in right:
            by_key.setdefault(tuple(r[i] for i in idx), []).append(r)
        for r in left:
            k = tuple(r[i] for i in idx)
            cands = by_key.get(k)
            if not cands:
                problems.append(f"unexpected row {r}")
            elif not any(all(_close(a, b, rel) for a, b in zip(r, c)) for c in cands):
                problems.append(f"row {r} differs from {cands[0]}")
            if len(problems) > 10:
                break
        return problems
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {a} differs from {b}")
            if len(problems) > 10:
                break
    return problems
