"""Logged predictions replayed as trades, and the daily decision to retrain.

A trade buys at the close of the predicted bar and sells at the next bar's
close. Bars meet their successors in blocks of bounded size, logs meet bars in
one join on (symbol, ts), and everything after that works on one row per model
version and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import count_if, is_finite
from barwise.operators.bars import latest_arrival
from barwise.operators.sequence import HALO, block_window, time_bucket, with_blocks, with_positions


def next_closes(bars: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """symbol, ts, close and next_close of every bar with a usable close and a later one of its symbol.

    Bars count once per (symbol, ts), with their last arrival; a close is usable if finite and above zero.
    """
    latest = latest_arrival(bars.select("symbol", "ts", "close", "seq")).filter(is_finite(F.col("close")) & (F.col("close") > 0))
    blocked = with_blocks(with_positions(latest, ["symbol"], ["ts"], time_bucket("ts")), back=0, ahead=1, block_rows=block_rows)
    following = blocked.withColumn("next_close", F.lead("close").over(block_window(["symbol"])))
    return following.filter(~F.col(HALO) & F.col("next_close").isNotNull()).select("symbol", "ts", "close", "next_close")


def backtest_signals(logs: DataFrame, bars: DataFrame, direction_prefix: str = "stock_direction", block_rows: int = 1 << 16) -> DataFrame:
    """Daily and accumulated returns of following each model version, beside those of holding.

    Retries of a prediction count once, by the largest ``pred_id``. Price models
    say buy when they predict more than the present close, models named with
    ``direction_prefix`` when they give 0.5 or more; NaN never says buy.
    """
    keys = ["model_name", "model_version"]
    said = logs.filter(F.col("ts").isNotNull()).groupBy(*keys, "symbol", "ts").agg(F.max_by("prediction", "pred_id").alias("prediction"))
    level = F.when(F.col("model_name").startswith(direction_prefix), F.col("prediction") >= 0.5).otherwise(F.col("prediction") > F.col("close"))
    signals = said.join(next_closes(bars, block_rows), ["symbol", "ts"]).select(
        *keys, F.to_date("ts").alias("day"), (F.col("next_close") / F.col("close") - 1).alias("gain"),
        F.coalesce(level & ~F.isnan("prediction"), F.lit(False)).alias("buy"),
    )
    days = signals.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("signals"),
        count_if(F.col("buy")).alias("buys"),
        F.avg(F.when(F.col("buy"), F.col("gain")).otherwise(0.0)).alias("strategy_return"),
        F.avg("gain").alias("market_return"),
    )
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    grown = days.withColumns({
        "equity": F.product(F.col("strategy_return") + 1).over(so_far), "market_equity": F.product(F.col("market_return") + 1).over(so_far),
    })
    peak = F.greatest(F.lit(1.0), F.max("equity").over(so_far))
    return grown.withColumn("drawdown", 1 - F.col("equity") / peak)


def retraining_days(
    alerts: DataFrame, errors: DataFrame, messages: DataFrame, max_error: float = 0.01, max_invalid: float = 0.2
) -> DataFrame:
    """One row per day with alerts, measured predictions or raw messages, and the reasons to retrain after it.

    ``alerts`` holds ``day``; ``errors`` holds ``day`` and ``error``, relative to
    the realised price; ``messages`` holds ``day`` and ``valid``. Each input is
    counted per day before they meet.
    """
    none = F.lit(0).cast("long")
    counts = [
        alerts.groupBy("day").agg(F.count(F.lit(1)).alias("high_alerts")),
        errors.groupBy("day").agg(F.count(F.lit(1)).alias("predictions"), F.avg("error").alias("mean_error")),
        messages.groupBy("day").agg(
            F.count(F.lit(1)).alias("raw_messages"), F.avg(F.when(F.col("valid"), 0.0).otherwise(1.0)).alias("invalid_share")
        ),
    ]
    stacked = counts[0].unionByName(counts[1], allowMissingColumns=True).unionByName(counts[2], allowMissingColumns=True)
    names = ["high_alerts", "predictions", "mean_error", "raw_messages", "invalid_share"]
    days = stacked.groupBy("day").agg(*[F.max(c).alias(c) for c in names])
    days = days.withColumns({c: F.coalesce(c, none) for c in ("high_alerts", "predictions", "raw_messages")})
    found = F.array(
        F.when(F.col("high_alerts") > 0, "drift"), F.when(F.col("mean_error") > max_error, "error"),
        F.when(F.col("invalid_share") > max_invalid, "schema"),
    )
    return days.select("day", *names, F.array_compact(found).alias("reasons")).withColumn("retrain", F.size("reasons") > 0)
