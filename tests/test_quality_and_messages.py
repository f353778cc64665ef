"""Planted validation faults, message decoding and contract checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from barwise.operators.bars import bars_from_ticks, event_bars
from barwise.sources import topics as tp

BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, seq long"
T0 = dt.datetime(2024, 3, 1, 14, 30)


def series(symbol, n=5, **faults):
    rows = []
    for i in range(n):
        p = 10.0 + i
        rows.append([symbol, T0 + dt.timedelta(minutes=15 * i), p, p + 1, p - 1, p + 0.5, 100 + i, i])
    for i, (col, value) in faults.items():
        idx = ["symbol", "ts", "open", "high", "low", "close", "volume", "seq"].index(col)
        rows[int(i)][idx] = value
    return [tuple(r) for r in rows]


def test_bars_from_ticks_counts_copies_once(spark):
    schema = "tick_id long, symbol string, price double, size long, ts timestamp"
    t = dt.datetime(2024, 5, 1, 15, 0, 5)
    rows = [
        (1, " abc ", 10.0, 5, t), (1, " abc ", 10.0, 5, t),  # a redelivered tick
        (2, "ABC", 12.0, None, t + dt.timedelta(minutes=1)),
        (3, "ABC", 9.0, 1, t + dt.timedelta(minutes=2)),
        (4, "ABC", -1.0, 1, t), (5, "", 11.0, 1, t), (6, None, 11.0, 1, t), (7, "ABC", 11.0, 1, None),
        (8, "ABC", 20.0, 2, t + dt.timedelta(minutes=20)),
    ]
    out = bars_from_ticks(spark.createDataFrame(rows, schema)).orderBy("ts").collect()
    assert len(out) == 2
    first = out[0]
    assert (first.symbol, first.open, first.high, first.low, first.close) == ("ABC", 10.0, 12.0, 9.0, 9.0)
    assert (first.volume, first.ticks, first.seq) == (6, 3, 3)
    assert out[1].ts == dt.datetime(2024, 5, 1, 15, 15)


def test_event_bars_merge_case(spark):
    schema = "event_id long, ts timestamp, user_id long, event_type string, value double, props string"
    t = dt.datetime(2024, 1, 2, 10, 5)
    rows = [(1, t, 1, "click", 5.0, None), (2, t, 1, "Click", 7.0, None), (3, t, 1, "click", 0.0, None)]
    out = event_bars(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1 and out[0].symbol == "CLICK" and (out[0].open, out[0].close, out[0].volume) == (5.0, 7.0, 2)


def topic_rows(spark, topic, payloads):
    rows = [(topic, 0, i, None, p, T0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, msg_key string, payload string, broker_ts timestamp")


def test_raw_contract_codes(spark):
    # Messages made up for the test: broken JSON, an empty symbol, a missing key, an extra key,
    # text for a number, a fractional volume, and one valid message with volume written as 100.0.
    good = '{"symbol": "AB", "timestamp": "2024-01-01T10:00:00Z", "open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 100.0}'
    payloads = [
        '{"symbol": "AB", "timestamp": ',
        good.replace('"AB"', '""'),
        good.replace(', "close": 1.5', ""),
        good.replace("}", ', "note": "x"}'),
        good.replace('"open": 1', '"open": "1"'),
        good.replace("100.0", "100.5"),
        good,
    ]
    out = tp.check_topic(topic_rows(spark, tp.RAW_TOPIC, payloads), tp.RAW_TOPIC, tp.raw_contract)
    got = {r.offset: list(r.violations) for r in out.collect()}
    assert got == {
        0: ["not_json"], 1: ["symbol_length"], 2: ["missing:close"], 3: ["extra:note"],
        4: ["type:open"], 5: ["volume_not_whole"], 6: [],
    }


def test_feature_contract_lenient_and_strict(spark):
    payload = ('{"symbol": "AB", "timestamp": "2024-01-01 10:00:00", "close": 1, "MA_10": 1, "MA_50": 1, '
               '"SMA_20": 1, "EMA_20": 1, "Return": 0.1, "Volume_Change": Infinity, "Lag_1": 1, "Lag_2": 1, '
               '"Volatility": -0.1}')
    rows = topic_rows(spark, tp.FEATURE_TOPIC, [payload])
    lenient = tp.check_topic(rows, tp.FEATURE_TOPIC, lambda m: tp.features_contract(m, False)).first()
    strict = tp.check_topic(rows, tp.FEATURE_TOPIC, lambda m: tp.features_contract(m, True)).first()
    assert list(lenient.violations) == ["volatility_negative"]
    assert list(strict.violations) == [
        "extra:EMA_20", "extra:SMA_20", "extra:Volume_Change", "extra:close", "volatility_negative"
    ]


def test_raw_decoding_types_and_times(spark):
    # Made-up messages: a quoted price, a fractional volume, an unreadable time, a missing symbol, a non-object.
    base = '{"symbol": "AB", "open": 1, "high": 2, "low": 0.5, "close": "1.5", "volume": 99.9, "timestamp": %s}'
    payloads = [base % '"2024-01-01T10:00:00-05:00"', base % "1704103200", base % '"n/a"', '{"open": 1}', "[1]"]
    decoded, quarantined = tp.decode_raw(topic_rows(spark, tp.RAW_TOPIC, payloads))
    rows = {r.offset: r for r in decoded.collect()}
    assert set(rows) == {0, 1, 2} and quarantined.count() == 2
    assert rows[0].ts == dt.datetime(2024, 1, 1, 15, 0) and rows[1].ts == dt.datetime(2024, 1, 1, 10, 0)
    assert rows[2].ts is None and rows[0].close is None and rows[0].volume == 99


def test_ticks_and_alerts(spark):
    # Made-up feed messages, including an unreadable price and a heartbeat without a symbol.
    ticks = [
        '{"symbol": "AB", "price": "12.5", "timestamp": "2024-01-01T10:00:00"}',
        '{"symbol": "AB", "price": "N/A"}',
        '{"event": "heartbeat"}',
        '{"symbol": "cd", "price": 3}',
    ]
    out = tp.decode_ticks(topic_rows(spark, tp.TICK_TOPIC, ticks), clock=F.lit(T0)).collect()
    assert [(r.symbol, r.close, r.volume) for r in out] == [("AB", 12.5, 0), ("cd", 3.0, 0)]
    assert out[1].ts == T0
    assert tp.decode_ticks(topic_rows(spark, tp.TICK_TOPIC, ticks), watchlist=" ab ").count() == 1
    alerts = ['{"severity": "high", "metric": "price"}', '{"severity": "LOW", "symbol": "X"}', '{"severity": "High", "symbol": ""}']
    req = tp.retrain_requests(topic_rows(spark, tp.ALERT_TOPIC, alerts)).collect()
    assert [(r.symbol, r.metric) for r in req] == [("UNKNOWN", "price"), ("UNKNOWN", None)]
