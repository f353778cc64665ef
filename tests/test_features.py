"""Closed-form fixtures for the feature families, indicators and sequence machinery."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators import features as feat
from barwise.operators import indicators as ind
from barwise.operators.sequence import POS, ema, time_bucket, with_positions

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, seq long"
START = dt.datetime(2024, 1, 1)


def ramp(spark, n=130, symbol="RAMP", step=dt.timedelta(days=1), volume_scale=100):
    rows = [
        (symbol, START + i * step, float(t), float(t), float(t), float(t), volume_scale * t, t)
        for i, t in enumerate(range(1, n + 1))
    ]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_regression_ramp_values(spark):
    out = feat.regression_features(ramp(spark)).orderBy("ts").toPandas()
    assert len(out) == 80
    row = out[out.close == 50.0].iloc[0]
    assert row.ma_10 == pytest.approx(45.5)
    assert row.sma_20 == pytest.approx(40.5)
    assert row.ma_50 == pytest.approx(25.5)
    assert row.ret == pytest.approx(1 / 49)
    assert (row.lag_1, row.lag_2, row.target) == (49.0, 48.0, 51.0)
    assert row.ema_20 == pytest.approx(50 - 9.5 * (1 - (19 / 21) ** 49), abs=1e-9)
    assert row.ema_20 == pytest.approx(40.570454, abs=1e-6)


@pytest.mark.parametrize("n,expected", [(49, 0), (50, 0), (51, 1)])
def test_short_series(spark, n, expected):
    # Row 50 is the first with ma_50 and needs bar 51 as its target.
    assert feat.regression_features(ramp(spark, n)).count() == expected


def test_zero_volume_changes(spark):
    rows = [("Z", START + dt.timedelta(hours=i), 1.0, 1.0, 1.0, 1.0, v, i) for i, v in enumerate([5, 0, 0, 5])]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    out = feat.regression_features(df, include_target=False, drop_incomplete=False).orderBy("seq").toPandas()
    got = out.volume_change.tolist()
    assert math.isnan(got[0]) and got[1] == -1.0 and math.isnan(got[2]) and got[3] == math.inf


def test_direction_ramp(spark):
    out = feat.direction_features(ramp(spark)).orderBy("ts").toPandas()
    assert len(out) == 119
    assert set(out.direction) == {1}
    row = out[out.close == 60.0].iloc[0]
    assert row.sma_20d == pytest.approx(50.0)
    assert row.sma_50d == pytest.approx(35.0)


def test_flat_series_direction_is_zero(spark):
    rows = [("F", START + dt.timedelta(days=i), 5.0, 5.0, 5.0, 5.0, 10, i) for i in range(40)]
    out = feat.direction_features(spark.createDataFrame(rows, BAR_SCHEMA)).toPandas()
    assert len(out) > 0 and set(out.direction) == {0}
    assert (out.daily_return == 0).all() and (out.volatility_20 == 0).all()


def test_blocked_windows_match_plain(spark):
    """Tiny blocks force halos across many block edges; the features must not change."""
    rows = []
    rng = np.random.default_rng(7)
    for sym, n in [("A", 400), ("B", 97), ("C", 5)]:
        price = 100.0
        for i in range(n):
            price *= 1 + rng.normal(0, 0.01)
            rows.append((sym, START + dt.timedelta(minutes=15 * i), price, price + 1, price - 1, price, int(rng.integers(0, 1000)), i))
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    plain = feat.regression_features(df).toPandas().sort_values(["symbol", "seq"]).reset_index(drop=True)
    small = feat.regression_features(df, block_rows=64, bucket_seconds=3600).toPandas()
    small = small.sort_values(["symbol", "seq"]).reset_index(drop=True)
    assert len(plain) == len(small) > 0
    for c in feat.REGRESSION_FEATURES + ["target"]:
        assert np.allclose(plain[c], small[c], rtol=1e-12, atol=1e-9), c


def test_chunked_ema_matches_recursion(spark):
    rng = np.random.default_rng(3)
    xs = rng.uniform(1, 100, 3000)
    df = spark.createDataFrame([("K", int(i), float(x)) for i, x in enumerate(xs)], "k string, _pos long, x double")
    for alpha in (2 / 21, 1 / 14, 0.5):
        got = ema(df, ["k"], "x", alpha, "e").orderBy("_pos").toPandas().e.to_numpy()
        want = np.empty_like(xs)
        want[0] = xs[0]
        for i in range(1, len(xs)):
            want[i] = (1 - alpha) * want[i - 1] + alpha * xs[i]
        assert np.allclose(got, want, rtol=1e-12), alpha


def test_ema_keeps_an_infinite_close_for_good(spark):
    rows = [("K", START + dt.timedelta(hours=i), i, 10.0 if i != 100 else float("inf")) for i in range(6000)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long, close double")
    df = df.select("*", *[F.col("close").alias(c) for c in ("open", "high", "low")], F.lit(5).cast("long").alias("volume"))
    out = feat.regression_features(df, drop_incomplete=False).select("seq", "ema_20").toPandas().set_index("seq").ema_20
    assert np.allclose(out[:100], 10.0) and np.isinf(out[100:]).all() and len(out) == 6000


def test_rsi_of_a_long_flat_run_stays_where_it_was(spark):
    closes = [100.0 + (3 if i % 2 else 0) + i % 5 for i in range(60)]
    closes += [closes[-1]] * 7000
    df = spark.createDataFrame([("K", START + dt.timedelta(hours=i), i, x) for i, x in enumerate(closes)], "symbol string, ts timestamp, seq long, close double")
    got = ind.rsi(df).orderBy("ts").toPandas().rsi.to_numpy()
    moves = np.diff(closes)
    gain, loss = np.maximum(moves, 0)[:14].mean(), np.maximum(-moves, 0)[:14].mean()
    for i, move in enumerate(moves[13:]):
        if i:
            gain, loss = gain + (max(move, 0) - gain) / 14, loss + (max(-move, 0) - loss) / 14
        assert got[14 + i] == pytest.approx(100 * gain / (gain + loss), rel=1e-9)


def test_positions_are_dense_per_key(spark):
    rows = [("S", START + dt.timedelta(days=i // 3), i) for i in range(100)] + [("T", START, 0)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, seq long")
    out = with_positions(df, ["symbol"], ["ts", "seq"], time_bucket("ts", 86400 * 7)).toPandas()
    for _, g in out.groupby("symbol"):
        g = g.sort_values(["ts", "seq"])
        assert g[POS].tolist() == list(range(len(g)))


def test_rsi_bounds_and_scale(spark):
    rng = np.random.default_rng(11)
    price, rows = 50.0, []
    for i in range(200):
        price = max(1.0, price + rng.normal(0, 1))
        rows.append(("R", START + dt.timedelta(days=i), price, price, price, price, 1, i))
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    a = ind.rsi(df).orderBy("ts").toPandas()
    scaled = df.select("symbol", "ts", *[(F.col(c) * 3).alias(c) for c in ["open", "high", "low", "close"]], "volume", "seq")
    b = ind.rsi(scaled).orderBy("ts").toPandas()
    assert a.rsi.iloc[:14].isna().all() and a.rsi.iloc[14:].between(0, 100).all()
    assert np.allclose(a.rsi.iloc[14:], b.rsi.iloc[14:])


def test_macd_constant_and_shift(spark):
    flat = ind.macd(ramp(spark, 60).withColumn("close", F.lit(7.0))).toPandas()
    assert np.allclose(flat.macd, 0.0)
    base = ind.macd(ramp(spark, 60)).orderBy("ts").toPandas()
    shifted = ind.macd(ramp(spark, 60).withColumn("close", F.col("close") + 100)).orderBy("ts").toPandas()
    assert base.macd.iloc[0] == 0.0
    assert np.allclose(base.macd, shifted.macd, atol=1e-9)


def test_atr_never_negative(spark):
    rows = [("A", START + dt.timedelta(days=i), 10.0 + i % 3, 12.0 + i % 5, 9.0, 10.5 + i % 4, 1, i) for i in range(40)]
    out = ind.atr(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("ts").toPandas()
    assert out.atr.iloc[:14].isna().all() and (out.atr.iloc[14:] >= 0).all()


def test_bollinger_order(spark):
    out = ind.bollinger_bands(ramp(spark, 60)).toPandas().dropna()
    assert len(out) == 41
    assert ((out.lower <= out.middle) & (out.middle <= out.upper)).all()


def test_silver_quality_score(spark):
    rows = [
        ("Q", START, 1.0, 2.0, 0.5, 1.5, 100, 1),
        ("Q", START + dt.timedelta(hours=1), 1.0, 0.5, 2.0, 1.5, 100, 2),
        ("Q", START + dt.timedelta(hours=2), float("nan"), 2.0, 0.5, 1.5, 100, 3),
        ("Q", START + dt.timedelta(hours=2), 1.0, 2.0, 0.5, 1.6, 100, 4),
    ]
    df = spark.createDataFrame(rows, BAR_SCHEMA).withColumn("ingested_at", F.col("ts"))
    out = ind.silver_bars(df).orderBy("ts").toPandas()
    assert len(out) == 3
    assert out.quality_score.tolist() == pytest.approx([1.0, 2 / 3, 1.0])
    assert out.close.tolist()[-1] == 1.6


def test_calendar_means_brute_force_with_odd_values(spark):
    vals = [1.0, 2.0, float("inf"), 3.0, None, float("nan"), 4.0] + [5.0] * 40
    rows = [("S", START + dt.timedelta(days=3 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    got = {r.ts: r.m for r in feat.calendar_means(df, "close", [20], ["m"]).collect()}
    for _, t, _ in rows:
        window = [x for (_, u, x) in rows if t - dt.timedelta(days=20) <= u <= t and x is not None]
        want = sum(window) / len(window)
        g = got[t]
        assert (math.isnan(g) and math.isnan(want)) or g == pytest.approx(want, rel=1e-12)


def test_last_row_of_a_slice_looks_at_the_next_one(spark):
    rng = np.random.default_rng(5)
    days = np.cumsum(rng.integers(1, 12, 90))
    rows = [(s, START + dt.timedelta(days=int(d)), *[float(x)] * 4, int(x), i) for s in "AB" for i, (d, x) in enumerate(zip(days, rng.integers(5, 9, 90)))]
    df = spark.createDataFrame(rows, BAR_SCHEMA).select("*", *[F.lit(0.0).alias(c) for c in feat.DIRECTION_COLUMNS[7:]])
    got = {(r.symbol, r.ts): r.direction for r in feat.label_next_close(df, bucket_seconds=20 * 86400).collect()}
    assert got == {a[:2]: int(b[5] > a[5]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]}


def test_slices_are_shuffled_once(spark):
    """The latest arrivals and the positions of bars share one shuffle, and so do a label and its next close."""
    bars = ramp(spark).withColumn("ingested_at", F.col("ts"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plans = [d._jdf.queryExecution().executedPlan().toString() for d in (ind.silver_bars(bars), feat.direction_features(bars))]
    finally:
        spark.conf.set(limit, before)
    shuffles = [p.count("Exchange hashpartitioning") for p in plans]
    assert shuffles[0] <= 5 and shuffles[1] <= 16
