"""Comparison of a Spark result with a DuckDB reference result, row by row on the key."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is np.ma.masked:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, cols):
    return [tuple(_norm(r[c]) for c in cols) for _, r in df.iterrows()]


def assert_same(spark_df, duck_df: pd.DataFrame, key, rel=1e-9, abs_=1e-9):
    """Equal columns, equal row counts, and equal values per key (floats within tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    cols = list(got.columns)
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    key = list(key)
    idx = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((v is None, v if v is not None else 0) for v in (row[i] for i in idx))

    a = sorted(rows_of(got, cols), key=sort_key)
    b = sorted(rows_of(duck_df, cols), key=sort_key)
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)), (ra, rb)
