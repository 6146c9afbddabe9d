"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (pd.Timestamp, dt.date))).any():
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(type).eq(bool).all()
                                               and s.notna().any()):
            out[c] = s.astype("boolean")
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
    return out


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalize(actual), _normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    exact = [c for c in a.columns if c not in floats]
    # Sort on exact columns, then on floats rounded so tiny differences keep ties.
    def keyed(df):
        k = df.copy()
        for c in floats:
            k[c] = pd.to_numeric(k[c], errors="coerce").astype("float64")
            k[f"__r_{c}"] = k[c].round(6)
        by = exact + [f"__r_{c}" for c in floats]
        return k.sort_values(by=by, na_position="first", kind="mergesort").reset_index(drop=True)

    a, e = keyed(a), keyed(e)
    for c in exact:
        av, ev = a[c].astype(object), e[c].astype(object)
        same = [(_missing(x) and _missing(y)) or (not _missing(x) and not _missing(y) and x == y)
                for x, y in zip(av, ev)]
        bad = [i for i, s in enumerate(same) if not s]
        assert not bad, f"column {c} differs at {len(bad)} rows, e.g. {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
    for c in floats:
        x, y = a[c].to_numpy(dtype="float64"), e[c].to_numpy(dtype="float64")
        ok = np.isclose(x, y, rtol=rel, atol=abs_tol, equal_nan=True)
        bad = np.flatnonzero(~ok)
        assert bad.size == 0, f"column {c} differs at {bad.size} rows, e.g. {a.iloc[bad[0]].to_dict()} vs {e.iloc[bad[0]].to_dict()}"
