"""Technical indicators and the silver and gold bar tables.

Definitions follow the published ones: Wilder (1978) for RSI and ATR, Appel
(2005) for MACD and Bollinger (2001) for the bands. All run per symbol over
rows ordered by ts, one row per (symbol, ts) with the largest seq.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import is_finite, is_missing, safe_div
from barwise.operators.bars import latest_arrival
from barwise.operators.sequence import (
    BLK,
    DEFAULT_BLOCK_ROWS,
    DEFAULT_BUCKET_SECONDS,
    HALO,
    POS,
    SLICE,
    Smoothing,
    block_window,
    full_mean,
    full_stddev,
    in_slices,
    last_rows,
    smooth,
    time_bucket,
    with_blocks,
    with_positions,
)

KEYS = ["symbol"]


def indicator_input(bars: DataFrame, finite: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (symbol, ts) with the largest seq, then rows with a non-finite ``finite`` column dropped."""
    cols = list(dict.fromkeys(["symbol", "ts", "seq", *finite, *extra]))
    latest = latest_arrival(bars.select(*cols))
    cond = F.lit(True)
    for c in finite:
        cond = cond & is_finite(F.col(c))
    return latest.filter(cond)


def number_by_time(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_pos`` per symbol in ts order (ts is unique per symbol here)."""
    return with_positions(df, KEYS, ["ts"], time_bucket("ts", bucket_seconds))


def wilder_inputs(blocked: DataFrame, period: int, with_range: bool) -> list[Column]:
    """In-block columns feeding Wilder smoothing: gains, losses and (optionally) true ranges with their seeds.

    ``blocked`` must carry at least ``period + 1`` halo rows. The seed on
    position ``period`` is the mean of the first ``period`` values (positions 1
    to ``period``); the frame ending there holds exactly those rows.
    """
    w = block_window(KEYS)
    prev = F.lag("close", 1).over(w)
    change = F.col("close") - prev
    gain = F.when(prev.isNotNull(), F.greatest(change, F.lit(0.0)))
    loss = F.when(prev.isNotNull(), F.greatest(-change, F.lit(0.0)))
    cols = [gain.alias("_gain"), loss.alias("_loss")]
    if with_range:
        tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))
        cols.append(F.when(prev.isNotNull(), tr).alias("_tr"))
    return cols


def wilder_seeds(names: Sequence[str], period: int) -> list[Column]:
    return [F.avg(n).over(last_rows(KEYS, period)).alias(f"{n}_seed") for n in names]


def wilder(x: str, period: int, out: str) -> Smoothing:
    """Wilder smoothing of the seeded column ``x`` (see ``with_seeds``).

    On position ``period`` the value is the seed (the mean of positions 1 to
    ``period``); after that avg = prev + (x - prev) / period. Earlier rows get null.
    """
    return Smoothing(out, x, 1.0 / period, first=period)


def with_seeds(df: DataFrame, names: Sequence[str], period: int) -> DataFrame:
    """Put the seed in place of each named column on position ``period``."""
    for n in names:
        df = df.withColumn(n, F.when(F.col(POS) == period, F.col(f"{n}_seed")).otherwise(F.col(n))).drop(f"{n}_seed")
    return df


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    total = avg_gain + avg_loss
    value = F.when(total == 0, F.lit(50.0)).otherwise(100.0 * avg_gain / total)
    return F.when(avg_gain.isNotNull(), value)


def with_indicator_inputs(
    numbered: DataFrame, period: int, with_range: bool, extra: Sequence[Column] = (), back: int = 0,
    ahead: int = 0, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """One blocked pass: Wilder inputs and seeds plus any ``extra`` window columns; halos dropped."""
    blocked = with_blocks(numbered, back=max(back, period + 1), ahead=ahead, block_rows=block_rows)
    stage1 = blocked.select("*", *wilder_inputs(blocked, period, with_range), *extra)
    names = ["_gain", "_loss"] + (["_tr"] if with_range else [])
    stage2 = stage1.select("*", *wilder_seeds(names, period))
    return with_seeds(stage2.filter(~F.col(HALO)).drop(BLK, HALO), names, period)


def rsi_averages(period: int = 14) -> list[Smoothing]:
    return [wilder("_gain", period, "_avg_gain"), wilder("_loss", period, "_avg_loss")]


def macd_averages(fast: int = 12, slow: int = 26) -> list[Smoothing]:
    return [Smoothing("_ema_fast", "close", 2.0 / (fast + 1)), Smoothing("_ema_slow", "close", 2.0 / (slow + 1))]


def rsi_column() -> Column:
    return rsi_value(F.col("_avg_gain"), F.col("_avg_loss")).alias("rsi")


def macd_column() -> Column:
    return (F.col("_ema_fast") - F.col("_ema_slow")).alias("macd")


def bands(middle: Column, spread: Column, width: float) -> tuple[Column, Column]:
    return middle + F.lit(width) * spread, middle - F.lit(width) * spread


def rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Relative strength index per symbol."""
    d = with_indicator_inputs(number_by_time(indicator_input(bars, ["close"])), period, with_range=False)
    return smooth(d, KEYS, rsi_averages(period)).select("symbol", "ts", "close", rsi_column())


def macd(bars: DataFrame, fast: int = 12, slow: int = 26) -> DataFrame:
    """MACD line per symbol, 0 on the first row."""
    d = number_by_time(indicator_input(bars, ["close"]))
    return smooth(d, KEYS, macd_averages(fast, slow)).select("symbol", "ts", "close", macd_column())


def atr(bars: DataFrame, period: int = 14) -> DataFrame:
    """Average true range per symbol."""
    d = number_by_time(indicator_input(bars, ["high", "low", "close"]))
    d = with_indicator_inputs(d, period, with_range=True)
    return smooth(d, KEYS, [wilder("_tr", period, "atr")]).select("symbol", "ts", "atr")


def bollinger_bands(
    bars: DataFrame, window: int = 20, width: float = 2.0, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Mean close of the last ``window`` rows plus and minus ``width`` population deviations."""
    d = with_blocks(number_by_time(indicator_input(bars, ["close"])), back=window, block_rows=block_rows)
    middle = full_mean("close", KEYS, window)
    spread = full_stddev("close", KEYS, window, sample=False)
    upper, lower = bands(middle, spread, width)
    return d.select(
        "symbol", "ts", middle.alias("middle"), upper.alias("upper"), lower.alias("lower"), HALO
    ).filter(~F.col(HALO)).drop(HALO)


PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = [*PRICE_COLUMNS, "volume"]


def _ge(a: str, b: str) -> Column:
    return F.col(a) >= F.col(b)


def quality_rules() -> tuple[Column, Column, Column]:
    """The three silver rules; a null or NaN input fails every rule that reads it."""
    missing = F.lit(False)
    for c in BAR_VALUES:
        missing = missing | is_missing(F.col(c))
    complete = ~missing
    numeric = F.lit(True)
    for c in PRICE_COLUMNS:
        numeric = numeric & is_finite(F.col(c)) & (F.col(c) > 0)
    numeric = numeric & F.col("volume").isNotNull() & (F.col("volume") >= 0)
    present = F.lit(True)
    for c in PRICE_COLUMNS:
        present = present & ~is_missing(F.col(c))
    consistent = present & _ge("high", "open") & _ge("high", "close") & _ge("high", "low")
    consistent = consistent & (F.col("low") <= F.col("open")) & (F.col("low") <= F.col("close"))
    return (
        F.coalesce(complete, F.lit(False)),
        F.coalesce(numeric, F.lit(False)),
        F.coalesce(consistent, F.lit(False)),
    )


def silver_bars(
    bars: DataFrame,
    processed_at: Column | None = None,
    min_score: float = 0.0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Clean bars: last arrival per (symbol, ts), quality score, return and ingestion date."""
    rows = bars.select("symbol", "ts", *BAR_VALUES, "seq", "ingested_at")
    latest = latest_arrival(in_slices(rows, KEYS, time_bucket("ts", bucket_seconds)), (*KEYS, SLICE, "ts"))
    complete, numeric, consistent = quality_rules()
    score = (
        complete.cast("double") + numeric.cast("double") + consistent.cast("double")
    ) / F.lit(3.0)
    kept = latest.withColumn("quality_score", score).filter(F.col("quality_score") >= min_score)
    numbered = with_positions(kept, KEYS, ["ts"], None)
    blocked = with_blocks(numbered, back=1, block_rows=block_rows)
    prev = F.lag("close", 1).over(block_window(KEYS))
    out = blocked.withColumn("daily_return", safe_div(F.col("close"), prev) - 1).filter(~F.col(HALO))
    return out.select(
        "symbol",
        "ts",
        *BAR_VALUES,
        "daily_return",
        F.to_date("ingested_at").alias("ingestion_date"),
        "quality_score",
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
    )


GOLD_COLUMNS = [
    "symbol",
    "ts",
    "sma_20",
    "sma_50",
    "rsi",
    "macd",
    "bollinger_upper",
    "bollinger_lower",
    "volatility",
    "atr",
    "target",
    "feature_version",
    "generated_at",
]


def gold_features(
    silver: DataFrame,
    generated_at: Column | None = None,
    feature_version: str = "v1",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Model-ready gold rows from silver rows with a perfect quality score; nothing is dropped."""
    rows = silver.filter(F.col("quality_score") == 1.0).select(
        "symbol", "ts", "high", "low", "close", "daily_return"
    )
    numbered = with_positions(rows, KEYS, ["ts"], time_bucket("ts", bucket_seconds))
    middle = full_mean("close", KEYS, 20)
    upper, lower = bands(middle, full_stddev("close", KEYS, 20, sample=False), 2.0)
    extra = [
        middle.alias("sma_20"),
        full_mean("close", KEYS, 50).alias("sma_50"),
        upper.alias("bollinger_upper"),
        lower.alias("bollinger_lower"),
        full_stddev("daily_return", KEYS, 10).alias("volatility"),
        F.lead("close", 1).over(block_window(KEYS)).alias("target"),
    ]
    d = with_indicator_inputs(numbered, 14, True, extra, back=50, ahead=1, block_rows=block_rows)
    d = smooth(d, KEYS, [*rsi_averages(), *macd_averages(), wilder("_tr", 14, "atr")])
    return d.select("*", rsi_column(), macd_column()).withColumn("feature_version", F.lit(feature_version)).withColumn(
        "generated_at", generated_at if generated_at is not None else F.current_timestamp()
    ).select(*GOLD_COLUMNS)
