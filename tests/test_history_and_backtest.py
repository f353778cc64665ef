"""Bar versions across loads, and daily refits against separate fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.models import backtest
from barwise.operators import history
from barwise.operators.features import REGRESSION_FEATURES, regression_features
from barwise.session import run_dir
from barwise.sources.tables import read_table

T0 = dt.datetime(2024, 1, 31, 20, 0)
NAN = float("nan")


def as_rows(table) -> list[str]:
    return sorted(str(tuple(r)) for r in table.select(*history.COLUMNS).collect())


def test_history_does_not_depend_on_how_bars_are_loaded(spark):
    closes = [1.0, 1.0, 2.0, 1.0, None, None, NAN, NAN, 3.0]
    rows = [("A", T0, 1.0, 2.0, 0.5, c, 10, i) for i, c in enumerate(closes)]
    rows += [(s, T0 + dt.timedelta(days=d), 1.0, 2.0, 0.5, float(d), None, 100 + 10 * d + k) for k, s in enumerate(["A", "B"]) for d in range(1, 5)]
    rows += [rows[0], ("B", None, 1.0, 1.0, 1.0, 1.0, 1, 900)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume long, seq long")
    folder = run_dir(spark, "history-test")
    whole = history.load_arrivals(bars, f"{folder}/whole")
    versions = [(r["version"], r["valid_from"], r["valid_to"]) for r in whole.where(F.col("symbol") == "A").where(F.col("ts") == T0).orderBy("version").collect()]
    assert versions == [(1, 0, 2), (2, 2, 3), (3, 3, 4), (4, 4, 6), (5, 6, 8), (6, 8, None)]

    expected = as_rows(whole)
    for name, parts in {"in order": ["seq < 5", "seq >= 5"], "late": ["seq % 2 = 1", "seq % 2 = 0"], "twice": ["true", "true"]}.items():
        for part in parts:
            table = history.load_arrivals(bars.where(part), f"{folder}/{name.replace(' ', '-')}")
        assert as_rows(table) == expected, name
    known = history.bars_known_at(whole, 2).collect()
    assert [(r["symbol"], r["close"], r["seq"]) for r in known] == [("A", 2.0, 2)]


def test_daily_refits_equal_separate_fits(spark, data_root):
    bars = read_table(spark, f"{data_root}/sf0.001", "bars")
    features = regression_features(bars)
    out = {r["day"]: r for r in backtest.walk_forward(features).collect()}
    rows = features.toPandas().sort_values(["symbol", "ts", "seq"])
    rows = rows[np.isfinite(rows[[*REGRESSION_FEATURES, "target"]].astype(float)).all(axis=1)]
    rows["day"] = rows["ts"].dt.date
    assert set(out) == set(rows["day"])
    for day in sorted(out)[:: max(len(out) // 12, 1)]:
        test, before = rows[rows["day"] == day], rows[rows["day"] < day]
        train = before[before.duplicated("symbol", keep="last")]
        got = out[day]
        assert (got["train_rows"], got["test_rows"]) == (len(train), len(test))
        assert got["naive_rmse"] == pytest.approx(np.sqrt(np.mean((test["target"] - test["close"]) ** 2)))
        if len(train) < 100:
            assert got["rmse"] is None and got["r2"] is None
            continue
        x, z = (np.column_stack([np.ones(len(t)), t[REGRESSION_FEATURES].to_numpy(dtype=float)]) for t in (train, test))
        scale = np.abs(x).max(axis=0)
        errors = test["target"] - z / scale @ np.linalg.lstsq(x / scale, train["target"], rcond=None)[0]
        assert got["rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)), rel=1e-5)
        assert got["mae"] == pytest.approx(np.mean(np.abs(errors)), rel=1e-5)

    middle = sorted(out)[len(out) // 2]
    earlier = backtest.walk_forward(features.where(F.to_date("ts") <= F.lit(middle))).where(F.col("day") == F.lit(middle)).first()
    assert earlier["rmse"] == pytest.approx(out[middle]["rmse"], rel=1e-9)
