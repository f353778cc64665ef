"""Frame comparison with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd


def _scalar(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    out = df[list(columns)].copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, columns=None, rel=1e-7):
    columns = list(columns or want.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = _normalise(got, columns).sort_values(list(keys), kind="stable").reset_index(drop=True)
    w = _normalise(want, columns).sort_values(list(keys), kind="stable").reset_index(drop=True)
    for c in columns:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(av, bv, rtol=rel, atol=1e-7, equal_nan=True) | (av == bv)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first at {bad[0]}: {av[bad[0]]} != {bv[bad[0]]}"
        else:
            am = a.where(a.notna(), None).tolist()
            bm = b.where(b.notna(), None).tolist()
            for i, (x, y) in enumerate(zip(am, bm)):
                if isinstance(x, float) and isinstance(y, (int, np.integer)):
                    x = int(x) if x == x else None
                assert x == y or (x is None and y is None) or str(x) == str(y), f"column {c} row {i}: {x!r} != {y!r}"
