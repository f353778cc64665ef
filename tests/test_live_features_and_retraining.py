"""Live features in batch and stream, and the daily decision to retrain."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from barwise.operators.features import REGRESSION_FEATURES
from barwise.operators.signals import backtest_signals, retraining_days
from barwise.queries import monitoring as mon
from barwise.session import run_dir
from tests.compare import assert_frames_match

DAY = dt.date(2024, 5, 6)


def plain_features(closes: list[float], volumes: list[float]) -> list[float]:
    """The nine features of the last row of a buffer, one after the other."""
    ema = closes[0]
    for c in closes[1:]:
        ema = ema * 19 / 21 + c * 2 / 21
    with np.errstate(all="ignore"):
        c, v = np.array(closes), np.array(volumes)
        ret = c[1:] / c[:-1] - 1
        return [c[-10:].mean(), c[-50:].mean(), c[-20:].mean(), ema, ret[-1], v[-1] / v[-2] - 1, c[-2], c[-3], ret[-10:].std(ddof=1)]


def made_up_arrivals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Prices and volumes with zeros and an infinite price."""
    rng = np.random.default_rng(4)
    closes, volumes = rng.uniform(1, 100, n), rng.integers(0, 4, n).astype(float)
    closes[[70, 140]], closes[300] = 0.0, np.inf
    return closes, volumes


def test_days_to_retrain(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    alerts = spark.createDataFrame([(days[0],), (days[0],)], "day date")
    errors = spark.createDataFrame([(days[0], 0.0), (days[1], 0.01), (days[1], 0.02), (days[2], 0.01)], "day date, error double")
    messages = spark.createDataFrame([(days[0], False), (days[2], True), (days[3], True), (days[3], False)], "day date, valid boolean")
    rows = retraining_days(alerts, errors, messages).orderBy("day").collect()
    assert [tuple(r) for r in rows] == [
        (days[0], 2, 1, 0.0, 1, 1.0, ["drift", "schema"], True),
        (days[1], 0, 2, 0.015, 0, None, ["error"], True),
        (days[2], 0, 1, 0.01, 1, 0.0, [], False),
        (days[3], 0, 0, None, 2, 0.5, ["schema"], True),
    ]


def test_days_to_retrain_are_published(spark, sf001):
    out = run_dir(spark, "triggers")
    days = mon.retraining_triggers(spark, sf001, out=out)
    sent = [json.loads(r.payload) for r in spark.read.parquet(f"{out}/topic").collect()]
    assert {m["day"]: m["reasons"] for m in sent} == {str(r.day): r.reasons for r in days.where("retrain").collect()}
    requests = mon.tp.retrain_requests(spark.read.parquet(f"{sf001}/topic_records.parquet")).count()
    assert days.agg(F.sum("high_alerts")).first()[0] == requests


def test_trades_do_not_depend_on_blocks(spark, sf001):
    logs, bars = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("inference_log", "bars"))
    keys = ["model_name", "model_version", "day"]
    assert_frames_match(backtest_signals(logs, bars, block_rows=50).toPandas(), backtest_signals(logs, bars).toPandas(), keys)
