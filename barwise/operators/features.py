"""Per-symbol feature tables.

Three feature families exist, with near-identical names and different maths:

* price regression (``regression_features``): row-count moving averages that
  are null until full, a recursive EMA over the whole history, close-to-close
  return, volume change, two lags, sample volatility of ten returns and the
  next close as target;
* direction (``direction_features``): calendar-day moving averages, momentum,
  rate of change, population volatility over 21 and 11 returns and an up/down
  label on the next surviving row;
* demo (``demo_features``): short partial and long full moving averages, the
  weight-normalised EMA, intrabar return and price volatility.

Every window runs inside position blocks (see ``sequence``), so the work for one
symbol is spread over many tasks when its history is long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import ieee_div, is_finite, is_missing, safe_div
from barwise.operators.sequence import (
    BLK,
    DEFAULT_BLOCK_ROWS,
    DEFAULT_BUCKET_SECONDS,
    HALO,
    INFINITE,
    POS,
    SLICE,
    Smoothing,
    block_window,
    ema,
    full_mean,
    full_stddev,
    in_slices,
    last_rows,
    smooth,
    time_bucket,
    with_blocks,
    with_positions,
)

KEYS = ("symbol",)
# Model inputs of the price-regression family, in model order.
REGRESSION_FEATURES = [
    "ma_10",
    "ma_50",
    "sma_20",
    "ema_20",
    "ret",
    "volume_change",
    "lag_1",
    "lag_2",
    "volatility",
]
BAR_OUT = ["symbol", "ts", "seq", "open", "high", "low", "close", "volume"]


def regression_features(
    bars: DataFrame,
    include_target: bool = True,
    drop_incomplete: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    ema_span: int = 20,
) -> DataFrame:
    """Price-regression features per symbol, ordered by (ts, seq).

    Rows with the same ``seq`` count once; rows whose close or volume is null or
    NaN are dropped first. With ``drop_incomplete`` every row holding a null or
    NaN in an output column is dropped at the end (infinities stay).
    """
    clean = bars.select(*BAR_OUT).filter(~is_missing(F.col("close")) & F.col("volume").isNotNull())
    clean = clean.filter(~F.isnan(F.col("volume")))
    numbered = with_positions(
        clean, KEYS, ["ts", "seq"], time_bucket("ts", bucket_seconds), dedupe=["seq"], infinite="close"
    )
    out = regression_from_positions(numbered, include_target, block_rows, ema_span)
    cols = BAR_OUT + REGRESSION_FEATURES + (["target"] if include_target else [])
    out = out.select(*cols)
    if drop_incomplete:
        out = out.dropna(how="any")
    return out


def regression_from_positions(
    numbered: DataFrame,
    include_target: bool = True,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ema_span: int = 20,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The regression features over rows that carry ``_pos`` and ``_infinite`` of close per key."""
    keys = list(keys)
    blocked = with_blocks(numbered, back=50, ahead=1 if include_target else 0, block_rows=block_rows)
    stage2 = row_window_features(blocked, keys, include_target).filter(~F.col(HALO))
    with_ema = ema(stage2, keys, "close", 2.0 / (ema_span + 1), "ema_20", infinite=INFINITE)
    return with_ema.drop(BLK, HALO, INFINITE)


def row_window_features(blocked: DataFrame, keys: Sequence[str], include_target: bool = False) -> DataFrame:
    """The regression features that look back at most 50 rows, over rows in blocks."""
    w = block_window(keys)
    prev_close = F.lag("close", 1).over(w)
    stage1 = blocked.select(
        "*",
        full_mean("close", keys, 10).alias("ma_10"),
        full_mean("close", keys, 50).alias("ma_50"),
        full_mean("close", keys, 20).alias("sma_20"),
        (ieee_div(F.col("close"), prev_close) - 1).alias("ret"),
        (ieee_div(F.col("volume"), F.lag("volume", 1).over(w)) - 1).alias("volume_change"),
        prev_close.alias("lag_1"),
        F.lag("close", 2).over(w).alias("lag_2"),
        *([F.lead("close", 1).over(w).alias("target")] if include_target else []),
    )
    return stage1.withColumn("volatility", full_stddev("ret", keys, 10))


def buffered_features(
    arrivals: DataFrame, order: Sequence[str], buffer: int = 120, first: int = 60, block_rows: int = 4096, ema_span: int = 20
) -> DataFrame:
    """The regression features as a live consumer sees them: over each symbol's last ``buffer`` arrivals.

    Rows come in ``order``, whose first column is the arrival time. Rows from the
    symbol's ``first`` on are returned if all their features are there. The
    recursive average starts at the oldest row of the buffer, so it is a weighted
    sum of the buffer. Weights are powers of the row's place in its block, which
    bounds ``block_rows``.
    """
    keys = list(KEYS)
    numbered = with_positions(arrivals, keys, order, time_bucket(order[0]))
    blocked = with_blocks(numbered, back=buffer, block_rows=block_rows)
    frame, keep = last_rows(keys, buffer), 1 - 2.0 / (ema_span + 1)
    place = (F.col(POS) - F.col(BLK) * block_rows).cast("double")
    total = F.sum(F.col("close") * F.pow(F.lit(keep), -place)).over(frame) * F.pow(F.lit(keep), place)
    oldest = F.first("close").over(frame) * F.pow(F.lit(keep), F.count(F.lit(1)).over(frame) - 1)
    feats = row_window_features(blocked, keys).withColumn("ema_20", (1 - keep) * total + keep * oldest)
    return feats.filter(~F.col(HALO) & (F.col(POS) >= first - 1)).drop(BLK, HALO, POS).dropna(subset=REGRESSION_FEATURES)


def demo_features(
    bars: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The demo feature set per symbol, ordered by (ts, seq).

    ``ema_20_adj`` is the weight-normalised EMA: sum of w^i·close(t - i) over
    sum of w^i for the whole history, w = 19/21: the ratio of two recursive EMAs
    (of close and of a constant one), each seeded with alpha times its first value.
    """
    clean = bars.select("symbol", "ts", "seq", "open", "close", "volume").filter(
        ~is_missing(F.col("close"))
    )
    numbered = with_positions(
        clean, KEYS, ["ts", "seq"], time_bucket("ts", bucket_seconds), dedupe=["seq"], infinite="close"
    )
    keys = list(KEYS)
    blocked = with_blocks(numbered, back=20, block_rows=block_rows)
    w = block_window(keys)
    prev_volume = F.lag("volume", 1).over(w)
    feats = blocked.select(
        "*",
        F.avg("close").over(last_rows(keys, 5)).alias("sma_5"),
        full_mean("close", keys, 20).alias("sma_20"),
        safe_div(F.col("close") - F.col("open"), F.col("open")).alias("intrabar_return"),
        full_stddev("close", keys, 20).alias("price_std_20"),
        (safe_div(F.col("volume"), prev_volume) - 1).alias("volume_change"),
    ).filter(~F.col(HALO))
    alpha = 2.0 / 21.0
    # Seeding both recursions with alpha times the first value makes them alpha·sum(w^i·x) and alpha·sum(w^i).
    first = F.col(POS) == 0
    feats = feats.withColumn("_x", F.when(first, alpha * F.col("close")).otherwise(F.col("close")))
    feats = feats.withColumn("_one", F.when(first, F.lit(alpha)).otherwise(F.lit(1.0)))
    feats = smooth(feats, keys, [Smoothing("_num", "_x", alpha, infinite=INFINITE), Smoothing("_den", "_one", alpha)])
    return feats.select(
        "symbol",
        "ts",
        "seq",
        "close",
        "sma_5",
        "sma_20",
        (F.col("_num") / F.col("_den")).alias("ema_20_adj"),
        "intrabar_return",
        "price_std_20",
        "volume_change",
    )


DIRECTION_COLUMNS = [
    "symbol",
    "ts",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "daily_return",
    "high_low_ratio",
    "close_open_ratio",
    "volume_change",
    "sma_20d",
    "sma_50d",
    "sma_ratio",
    "momentum_5",
    "momentum_10",
    "roc_10",
    "volatility_20",
    "volatility_10",
]
# The numeric model inputs of the direction family: bar values, return, moving averages,
# momentum and volatility (the three ratio columns are published but not model inputs).
DIRECTION_FEATURES = [
    "close",
    "open",
    "high",
    "low",
    "volume",
    "daily_return",
    "sma_20d",
    "sma_50d",
    "sma_ratio",
    "momentum_5",
    "momentum_10",
    "roc_10",
    "volatility_20",
    "volatility_10",
]


def calendar_means(
    df: DataFrame, col: str, days: Sequence[int], names: Sequence[str], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Mean of non-null ``col`` over [ts - d days, ts] for each d, per key.

    Rows are cut into time blocks longer than the longest span; each row is also
    copied into the next block when that block's frames can reach it, so every
    range frame is exact inside one block.
    """
    keys = list(keys)
    reach = max(days)
    span = 2 * reach * 86400 * 1_000_000
    micros = F.unix_micros(F.col("ts"))
    blk = F.floor(micros / F.lit(span))
    next_start = (blk + 1) * F.lit(span)
    targets = F.array(
        F.struct(blk.alias("b"), F.lit(False).alias("h"), F.lit(True).alias("k")),
        F.struct(
            (blk + 1).alias("b"),
            F.lit(True).alias("h"),
            (micros >= next_start - F.lit(reach * 86400 * 1_000_000)).alias("k"),
        ),
    )
    d = (
        df.withColumn("_t", F.explode(F.filter(targets, lambda t: t["k"])))
        .withColumn("_tblk", F.col("_t.b"))
        .withColumn("_thalo", F.col("_t.h"))
        .drop("_t")
        .withColumn("_us", micros)
    )
    # Sums over [t - d, t] as differences of running sums: both frames only grow, so Spark
    # evaluates them in one pass instead of re-aggregating each sliding frame. Only finite
    # values are summed; NaN, +inf and -inf are counted, so the mean keeps IEEE semantics.
    base = Window.partitionBy(*keys, "_tblk").orderBy("_us")
    v = F.col(col)
    inf = F.lit(float("inf"))
    d = d.withColumns({
        "_fv": F.when(is_finite(v), v),
        "_nan": F.when(F.isnan(v), 1), "_up": F.when(v == inf, 1), "_down": F.when(v == -inf, 1),
    })
    counted = {"c": v, "n": F.col("_nan"), "u": F.col("_up"), "d": F.col("_down")}
    frames = {"": base.rangeBetween(Window.unboundedPreceding, 0)}
    for d_ in days:
        frames[str(d_)] = base.rangeBetween(Window.unboundedPreceding, -d_ * 86400 * 1_000_000 - 1)
    cols = {}
    for tag, frame in frames.items():
        cols[f"_s{tag}"] = F.coalesce(F.sum("_fv").over(frame), F.lit(0.0))
        cols |= {f"_{name}{tag}": F.count(x).over(frame) for name, x in counted.items()}
    d = d.select("*", *[x.alias(name) for name, x in cols.items()])
    extra = ["_fv", "_nan", "_up", "_down", *cols]
    for d_, name in zip(days, names):
        n, nan_n, pinf_n, ninf_n = [F.col(f"_{x}") - F.col(f"_{x}{d_}") for x in counted]
        d = d.withColumn(
            name,
            F.when(n == 0, F.lit(None).cast("double"))
            .when((nan_n > 0) | ((pinf_n > 0) & (ninf_n > 0)), F.lit(float("nan")))
            .when(pinf_n > 0, inf)
            .when(ninf_n > 0, -inf)
            .otherwise((F.col("_s") - F.col(f"_s{d_}")) / n),
        )
    return d.filter(~F.col("_thalo")).drop("_tblk", "_thalo", "_us", *extra)


def direction_features(
    bars: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    feature_version: str = "v1",
) -> DataFrame:
    """Direction features and the up/down label per symbol, ordered by ts.

    One row per (symbol, ts) with the largest seq. Divisions by zero or null
    give null. After dropping rows with a null or NaN anywhere, ``direction``
    is 1 when the next surviving row's close is higher, and each symbol's last
    surviving row is dropped.
    """
    from barwise.operators.bars import latest_arrival

    keys = list(KEYS)
    rows = bars.select("symbol", "ts", "open", "high", "low", "close", "volume", "seq")
    latest = latest_arrival(in_slices(rows, keys, time_bucket("ts", bucket_seconds)), (*keys, SLICE, "ts"))
    numbered = with_positions(latest.drop("seq"), keys, ["ts"], None)
    # The means copy many rows, so they come before the other features widen them.
    averaged = calendar_means(numbered, "close", [20, 50], ["sma_20d", "sma_50d"])
    blocked = with_blocks(averaged, back=22, block_rows=block_rows)
    w = block_window(keys)
    close = F.col("close")
    lag_k = {k: F.lag("close", k).over(w) for k in (1, 5, 10)}
    s1 = blocked.select(
        "*",
        (safe_div(close, lag_k[1]) - 1).alias("daily_return"),
        safe_div(F.col("high"), F.col("low")).alias("high_low_ratio"),
        safe_div(close, F.col("open")).alias("close_open_ratio"),
        (safe_div(F.col("volume"), F.lag("volume", 1).over(w)) - 1).alias("volume_change"),
        safe_div(close - lag_k[5], lag_k[5]).alias("momentum_5"),
        safe_div(close - lag_k[10], lag_k[10]).alias("momentum_10"),
        ((safe_div(close, lag_k[10]) - 1) * 100).alias("roc_10"),
    )
    s2 = s1.select(
        "*",
        F.stddev_pop("daily_return").over(last_rows(keys, 21)).alias("volatility_20"),
        F.stddev_pop("daily_return").over(last_rows(keys, 11)).alias("volatility_10"),
    ).filter(~F.col(HALO))
    s3 = s2.withColumn("sma_ratio", safe_div(close, F.col("sma_20d")))
    survivors = s3.select(*DIRECTION_COLUMNS).dropna(how="any")
    return label_next_close(survivors, bucket_seconds).withColumn(
        "feature_version", F.lit(feature_version)
    )


def label_next_close(rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``direction`` = 1 if the next row's close is higher, else 0; drop each last row. No close may be null.

    The last row of a time slice takes the first close of its symbol's next slice.
    """
    keys = list(KEYS)
    sliced = in_slices(rows, keys, time_bucket("ts", bucket_seconds))
    inside = Window.partitionBy(*keys, SLICE).orderBy("ts")
    near = sliced.withColumn("_next", F.lead("close", 1).over(inside))
    firsts = sliced.groupBy(*keys, SLICE).agg(F.min_by("close", "ts").alias("_first"))
    slices = Window.partitionBy(*keys).orderBy(SLICE)
    later = firsts.select(*keys, SLICE, F.lead("_first", 1).over(slices).alias("_later"))
    labelled = near.join(later, [*keys, SLICE]).withColumn("_next", F.coalesce("_next", "_later")).filter("_next IS NOT NULL")
    return labelled.withColumn(
        "direction", F.when(F.col("_next") > F.col("close"), 1).otherwise(0).cast("int")
    ).select(*DIRECTION_COLUMNS, "direction")


def positions_by_time(rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each symbol's rows by (ts, seq) for callers that need row ranks."""
    return with_positions(rows, list(KEYS), ["ts", "seq"], time_bucket("ts", bucket_seconds))


__all__ = [
    "REGRESSION_FEATURES",
    "DIRECTION_FEATURES",
    "regression_features",
    "regression_from_positions",
    "demo_features",
    "direction_features",
    "label_next_close",
    "calendar_means",
    "positions_by_time",
    "POS",
]
