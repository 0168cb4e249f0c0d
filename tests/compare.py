"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns].astype(object)
    return [tuple(_norm(None if _missing(v) else v) for v in r)
            for r in df.itertuples(index=False)]


def _missing(v) -> bool:
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return False
    return bool(pd.isna(v))


def _key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 0.0) -> None:
    assert len(got) == len(want), (len(got), len(want))
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9 if rel else 0.0), (a, b)
            else:
                assert x == y, (a, b)
