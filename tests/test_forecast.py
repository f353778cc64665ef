"""Forecasts for several days against least squares over the same rows in numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barwise.models.backtest import forecast_days
from barwise.operators.features import REGRESSION_FEATURES

T0 = dt.datetime(2024, 1, 1, 9)


def made_up_rows():
    """Two rows a day; the later one counts unless a value is not finite. One symbol has two days only."""
    rng, rows = np.random.default_rng(8), []
    for symbol, days in (("A", 60), ("B", 40), ("C", 2)):
        for i in range(2 * days):
            values = [float(x) for x in rng.uniform(10, 20, 10)]
            if i % 14 == 1:
                values[3] = float("inf")
            rows.append((symbol, T0 + dt.timedelta(days=i // 2, hours=i % 2), i, *values))
    return rows


def plain_days(rows) -> dict[str, list]:
    out: dict[str, dict] = {}
    for symbol, ts, _, *values in rows:
        if np.isfinite(values).all():
            out.setdefault(symbol, {})[ts.date()] = values
    return {s: sorted(d.items()) for s, d in out.items()}


def test_forecasts_equal_numpy(spark):
    rows = made_up_rows()
    schema = "symbol string, ts timestamp, seq long, close double, " + ", ".join(f"{c} double" for c in REGRESSION_FEATURES)
    forecasts, errors = forecast_days(spark.createDataFrame(rows, schema), 3)
    got = {(r.symbol, r.horizon): r for r in forecasts.collect()}
    found = {r.horizon: r for r in errors.collect()}
    daily = plain_days(rows)
    assert len(got) == 9 and len(found) == 3

    def fit(pairs):
        x = np.array([[1.0, *values[1:]] for values, _ in pairs])
        return np.linalg.lstsq(x, np.array([label for _, label in pairs]), rcond=None)[0]

    for h in (1, 2, 3):
        every, train, test = [], [], []
        for days in daily.values():
            cut = int(len(days) * 0.8)
            for i in range(len(days) - h):
                pair = (days[i][1], days[i + h][1][0])
                every.append(pair)
                (test if i >= cut else train if i + h < cut else []).append(pair)
        weights = fit(every)
        for symbol, days in daily.items():
            row = got[symbol, h]
            assert (row.as_of, row.close, row.train_rows) == (days[-1][0], days[-1][1][0], len(every))
            assert row.forecast == pytest.approx(np.dot(weights, [1.0, *days[-1][1][1:]]), rel=1e-8)
        wrong = [np.dot(fit(train), [1.0, *values[1:]]) - label for values, label in test]
        assert (found[h].test_rows, found[h].rmse) == (len(test), pytest.approx(np.sqrt(np.mean(np.square(wrong)))))
        assert found[h].naive_rmse == pytest.approx(np.sqrt(np.mean([(values[0] - label) ** 2 for values, label in test])))


def test_few_days_give_no_forecast(spark):
    schema = "symbol string, ts timestamp, seq long, close double, " + ", ".join(f"{c} double" for c in REGRESSION_FEATURES)
    few = [r for r in made_up_rows() if r[0] == "C"]
    for r in forecast_days(spark.createDataFrame(few, schema), 3)[0].collect():
        assert r.forecast is None and r.train_rows == max(0, len(plain_days(few)["C"]) - r.horizon)
