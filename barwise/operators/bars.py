"""Building and cleaning OHLCV bars.

Bars are one long DataFrame for all symbols with key (symbol, ts) and an arrival
number ``seq``. Aggregations here group by (symbol, bar start), so a heavily
traded symbol spreads over as many groups as it has bars, and Spark combines
partial aggregates on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import is_finite, normalise_symbol

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "seq"]


def bar_start(ts: Column, width_seconds: int) -> Column:
    """Start of the UTC-aligned interval of ``width_seconds`` holding ``ts``."""
    micros = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)


def bars_from_ticks(
    ticks: DataFrame,
    width_seconds: int = 900,
    start: str | None = None,
    end: str | None = None,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Aggregate trade ticks into fixed-width OHLCV bars.

    Symbols are trimmed and upper-cased. Ticks without symbol or time, or with a
    price that is not finite and positive, are left out; a redelivered tick
    (same ``tick_id``) counts once. ``symbols``, when given, is a one-column
    DataFrame of allowed symbols (a semi join). Open and close are the prices of
    the earliest and latest tick by (ts, tick_id). The result does not depend on
    row order or arrival time.
    """
    t = ticks.select(
        normalise_symbol(F.col("symbol")).alias("symbol"),
        F.col("ts"),
        F.col("price").cast("double").alias("price"),
        F.col("size"),
        F.col("tick_id"),
    ).filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull())
    t = t.filter(is_finite(F.col("price")) & (F.col("price") > 0))
    if start is not None:
        t = t.filter(F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        t = t.filter(F.col("ts") < F.to_timestamp(F.lit(end)))
    if symbols is not None:
        t = t.join(symbols.select(F.col(symbols.columns[0]).alias("symbol")), "symbol", "left_semi")
    t = t.withColumn("bar_ts", bar_start(F.col("ts"), width_seconds))
    # Copies of a tick are identical, so one row per (symbol, bar, tick_id) keeps them once;
    # this first aggregate combines copies map-side and feeds a much smaller second one.
    once = t.groupBy("symbol", "bar_ts", "tick_id").agg(
        F.first("price").alias("price"), F.first("size").alias("size"), F.first("ts").alias("ts")
    )
    order_key = F.struct(F.col("ts"), F.col("tick_id"))
    return once.groupBy("symbol", "bar_ts").agg(
        F.min_by("price", order_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order_key).alias("close"),
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("long").alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
        F.max("tick_id").alias("seq"),
    ).withColumnRenamed("bar_ts", "ts")


def event_bars(events: DataFrame) -> DataFrame:
    """Hourly bars from an event log: event type as symbol, event value as price.

    Events with a positive value and a type and time are kept; each event is a
    tick of size one. Open and close are the values of the events with the
    lowest and highest (event_id, value).
    """
    e = events.select(
        F.upper(F.col("event_type")).alias("symbol"),
        F.col("ts").cast("timestamp").alias("ts"),
        F.col("event_id"),
        F.col("value").cast("double").alias("value"),
    ).filter(
        (F.col("value") > 0) & F.col("symbol").isNotNull() & F.col("ts").isNotNull()
    )
    e = e.withColumn("bar_ts", F.date_trunc("hour", F.col("ts")))
    order_key = F.struct(F.col("event_id"), F.col("value"))
    return e.groupBy("symbol", "bar_ts").agg(
        F.min_by("value", order_key).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", order_key).alias("close"),
        F.count(F.lit(1)).alias("volume"),
        F.max("event_id").alias("seq"),
    ).select(
        "symbol",
        F.col("bar_ts").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "seq",
    )


def latest_arrival(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "ts")) -> DataFrame:
    """One row per key: the row with the largest ``seq`` (copies are identical)."""
    others = [c for c in bars.columns if c not in keys]
    return bars.groupBy(*keys).agg(
        F.max_by(F.struct(*others), "seq").alias("_r")
    ).select(*keys, "_r.*")
