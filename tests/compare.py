"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, duck_rel_or_pdf, columns=None, rel=1e-9):
    """Assert the two results hold the same multiset of rows (floats close)."""
    left = spark_df.toPandas()
    right = duck_rel_or_pdf if isinstance(duck_rel_or_pdf, pd.DataFrame) else duck_rel_or_pdf.df()
    columns = columns or list(left.columns)
    assert list(right.columns)[: len(columns)] == columns or set(columns) <= set(right.columns), (
        f"columns differ: {list(left.columns)} vs {list(right.columns)}")
    lrows = sorted(_rows(left, columns), key=_key)
    rrows = sorted(_rows(right, columns), key=_key)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs reference {len(rrows)}"
    bad = [(a, b) for a, b in zip(lrows, rrows)
           if not all(_close(x, y, rel=rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
