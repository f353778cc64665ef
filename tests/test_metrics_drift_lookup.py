"""Evaluation metrics, drift statistics and point-in-time lookups against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import drift

T0 = dt.datetime(2024, 1, 1)


def test_mean_shift_fixture(spark):
    schema = "symbol string, ts timestamp, close double"
    cut = dt.datetime(2024, 7, 1)
    rows = [("S", cut - dt.timedelta(days=i + 1), float(v)) for i, v in enumerate([1, 2, 3])]
    rows += [("S", cut + dt.timedelta(days=i), float(v)) for i, v in enumerate([2, 3, 4])]
    rows += [("E", cut - dt.timedelta(days=1), 5.0)]
    got = {r.symbol: r for r in drift.mean_shift(spark.createDataFrame(rows, schema), F.lit(cut)).collect()}
    assert got["S"].score == pytest.approx(1 / math.sqrt(2 / 3) * (1 - 1e-9 / (math.sqrt(2 / 3) + 1e-9)), rel=1e-6)
    assert got["S"].score == pytest.approx(1.224745, abs=1e-6)
    assert got["E"].score == 0.0


def test_ks_exact_and_approx_against_brute_force(spark):
    rng = np.random.default_rng(9)
    a = np.concatenate([rng.normal(0, 1, 700), [0.0] * 50, [np.inf]])
    b = np.concatenate([rng.normal(0.3, 1, 500), [0.0] * 80])
    rows = [(float(x), True) for x in a] + [(float(x), False) for x in b]
    df = spark.createDataFrame(rows, "x double, base boolean")
    values = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), values, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), values, side="right") / len(b)
    d = float(np.max(np.abs(fa - fb)))
    exact = drift.ks_exact(df, {"x": "x"}, F.col("base")).first()
    approx = drift.ks_approx(df, {"x": "x"}, F.col("base")).first()
    assert exact.ks_statistic == pytest.approx(d, abs=1e-12)
    assert abs(approx.ks_statistic - d) <= 0.01
    assert (exact.n_baseline, exact.n_current) == (len(a), len(b))
    same = spark.createDataFrame([(1.0, True), (2.0, True), (3.0, True), (2.0, False), (3.0, False), (4.0, False)], "x double, base boolean")
    assert drift.ks_exact(same, {"x": "x"}, F.col("base")).first().ks_statistic == pytest.approx(1 / 3)


def test_ks_empty_side(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, True)], "x double, base boolean")
    r = drift.ks_exact(df, {"x": "x"}, F.col("base")).first()
    assert (r.ks_statistic, r.p_value, r.status) == (0.0, 1.0, "OK")


def test_tenth_message_checks(spark):
    rows = [(0, i, T0 + dt.timedelta(seconds=i), "S", f"t{i}", 180.0 if i == 9 else 150.0, 0.0, 0.015) for i in range(20)]
    rows[19] = (0, 19, T0 + dt.timedelta(seconds=19), "S", "t19", 180.01, 0.0, 0.015)
    feats = spark.createDataFrame(rows, "partition int, offset long, broker_ts timestamp, symbol string, timestamp string, close double, Return double, Volatility double")
    checks = drift.tenth_message_checks(feats, drift.baselines_frame(spark))
    alerts = drift.alerts_from_checks(checks).collect()
    assert [(a.offset, a.metric) for a in alerts] == [(19, "price")]
    summary = drift.drift_summary(checks).first()
    assert summary.drift_events == 1 and list(summary.last_events) == ["t19: Price drift ($180.01)"]
