"""Drift statistics: mean shift, z-score alerts, rolling shifts and Kolmogorov-Smirnov tests.

Per-metric work is expressed on a long (metric, value) table built with
``stack``, so every metric shares one scan and one shuffle. Kolmogorov-Smirnov
statistics never sort a metric in one task: the exact test takes running
totals inside order-preserving value buckets plus bucket offsets; the
approximate test counts rows per cell of a fixed-size quantile grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import is_finite
from barwise.operators.lookup import running_totals, top_k_per_key
from barwise.operators.sequence import (
    BLK,
    HALO,
    POS,
    block_window,
    time_bucket,
    with_blocks,
    with_positions,
)

# Fixed drift baselines as (metric, mean, std): price, return and volatility.
DEFAULT_BASELINES = [("price", 150.0, 15.0), ("return", 0.0, 0.02), ("volatility", 0.015, 0.005)]
EPS = 1e-9


def long_metrics(df: DataFrame, metrics: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and metric: ``keep`` columns, ``metric`` and ``value``."""
    pairs = ", ".join(f"'{name}', CAST(`{col}` AS DOUBLE)" for name, col in metrics.items())
    return df.selectExpr(*[f"`{c}`" for c in keep], f"stack({len(metrics)}, {pairs}) AS (metric, value)")


def baselines_frame(spark, baselines=DEFAULT_BASELINES) -> DataFrame:
    """The baseline table (metric, mean, std); a handful of rows, safe to broadcast."""
    return spark.createDataFrame(baselines, "metric string, base_mean double, base_std double")


def mean_shift(bars: DataFrame, cutoff: Column) -> DataFrame:
    """Per symbol: |mean(current) - mean(baseline)| / (population std(baseline) + 1e-9); 0 if a side is empty."""
    close = F.col("close")
    usable = ~(close.isNull() | F.isnan(close))
    base = usable & (F.col("ts") < cutoff)
    cur = usable & (F.col("ts") >= cutoff)
    agg = bars.groupBy("symbol").agg(
        F.count(F.when(base, close)).alias("n_baseline"),
        F.count(F.when(cur, close)).alias("n_current"),
        F.avg(F.when(base, close)).alias("_mb"),
        F.avg(F.when(cur, close)).alias("_mc"),
        F.stddev_pop(F.when(base, close)).alias("_sb"),
    )
    score = F.abs(F.col("_mc") - F.col("_mb")) / (F.col("_sb") + F.lit(EPS))
    empty = (F.col("n_baseline") == 0) | (F.col("n_current") == 0)
    return agg.select(
        "symbol", "n_baseline", "n_current", F.when(empty, F.lit(0.0)).otherwise(score).alias("score")
    )


def fit_baselines(rows: DataFrame, metrics: dict[str, str], per_symbol: bool = False) -> DataFrame:
    """Mean and population std of each metric's finite values, overall or per symbol."""
    long = long_metrics(rows, metrics, ["symbol"]).filter(is_finite(F.col("value")))
    keys = ["symbol", "metric"] if per_symbol else ["metric"]
    out = long.groupBy(*keys).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    if not per_symbol:
        out = out.withColumn("symbol", F.lit(None).cast("string"))
    return out.select("symbol", "metric", "n", "mean", "std")


def rolling_shift(
    numbered: DataFrame,
    metrics: dict[str, str],
    baselines: DataFrame,
    threshold: float = 2.0,
    window: int = 100,
) -> DataFrame:
    """Rows where the rolling mean of a metric over the last ``window`` rows is far from its baseline.

    ``numbered`` carries ``_pos`` per symbol. shift = |rolling_mean - base_mean| / base_std.
    """
    long = long_metrics(numbered, metrics, ["symbol", "ts", "seq", POS])
    blocked = with_blocks(long, back=window)
    w = block_window(["symbol", "metric"]).rowsBetween(-(window - 1), 0)
    rolled = blocked.withColumn("rolling_mean", F.avg("value").over(w)).filter(~F.col(HALO))
    joined = rolled.join(F.broadcast(baselines), "metric")
    shifted = joined.withColumn(
        "shift", F.abs(F.col("rolling_mean") - F.col("base_mean")) / F.col("base_std")
    )
    return shifted.filter(F.col("shift") > threshold).select(
        "seq", "metric", "symbol", "ts", "rolling_mean", "shift"
    )


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided p-value 2·sum (-1)^(k-1) exp(-2 k² λ²), λ = D·sqrt(nm/(n+m)), clamped to [0, 1]."""
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * series))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def order_bucket(value: Column, per_binade: int = 1024) -> Column:
    """An integer that never decreases as ``value`` grows: binary exponent and top mantissa bits.

    Gives about ``per_binade`` buckets per power of two, so running totals over
    values spread across many tasks without a data-dependent grid.
    """
    a = F.abs(value)
    e = F.floor(F.log2(a))
    frac = F.floor((a / F.pow(F.lit(2.0), e) - 1.0) * per_binade)
    mag = (e + 1100) * per_binade + frac
    big = F.lit(3000 * per_binade)
    return (
        F.when(value == 0, F.lit(0))
        .when(value == F.lit(float("inf")), big)
        .when(value == F.lit(float("-inf")), -big)
        .when(value > 0, mag + 1)
        .otherwise(-(mag + 1))
        .cast("long")
    )


def _ks_rows(sizes: DataFrame, cum: DataFrame) -> DataFrame:
    gap = F.abs(
        F.try_divide(F.col("cum_b"), F.col("n_baseline")) - F.try_divide(F.col("cum_c"), F.col("n_current"))
    )
    d = cum.groupBy("metric").agg(F.max(gap).alias("_d"))
    out = sizes.join(d, "metric", "left")
    empty = (F.col("n_baseline") == 0) | (F.col("n_current") == 0)
    stat = F.when(empty, F.lit(0.0)).otherwise(F.coalesce(F.col("_d"), F.lit(0.0)))
    out = out.withColumn("ks_statistic", stat)
    p = F.when(empty, F.lit(1.0)).otherwise(
        ks_p_value(F.col("ks_statistic"), F.col("n_baseline").cast("double"), F.col("n_current").cast("double"))
    )
    return out.withColumn("p_value", p).withColumn(
        "status", F.when(F.col("p_value") < 0.05, F.lit("DRIFT_DETECTED")).otherwise(F.lit("OK"))
    ).select("metric", "ks_statistic", "p_value", "n_baseline", "n_current", "status")


def _side_sizes(long: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    spark = long.sparkSession
    names = spark.createDataFrame([(m,) for m in metric_names], "metric string")
    sizes = long.groupBy("metric").agg(
        F.count(F.when(F.col("side") == "b", 1)).alias("n_baseline"),
        F.count(F.when(F.col("side") == "c", 1)).alias("n_current"),
    )
    return names.join(sizes, "metric", "left").fillna(0, subset=["n_baseline", "n_current"])


def _long_sides(rows: DataFrame, metrics: dict[str, str], is_baseline: Column) -> DataFrame:
    long = long_metrics(rows.withColumn("_base", is_baseline), metrics, ["_base"]).select(
        "metric", "value", F.when(F.col("_base"), "b").otherwise("c").alias("side")
    )
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def ks_exact(rows: DataFrame, metrics: dict[str, str], is_baseline: Column) -> DataFrame:
    """Exact two-sample KS statistic per metric between baseline and current rows.

    Values are counted per distinct value and side; cumulative counts come from
    running totals over order-preserving value buckets.
    """
    long = _long_sides(rows, metrics, is_baseline)
    counts = long.groupBy("metric", "value").agg(
        F.count(F.when(F.col("side") == "b", 1)).alias("b"),
        F.count(F.when(F.col("side") == "c", 1)).alias("c"),
    )
    cum = running_totals(counts, ["metric"], "value", ["b", "c"], order_bucket(F.col("value")))
    sizes = _side_sizes(long, list(metrics))
    return _ks_rows(sizes, cum.join(sizes, "metric"))


def ks_approx(
    rows: DataFrame,
    metrics: dict[str, str],
    is_baseline: Column,
    grid_points: int = 200,
    accuracy: int = 10000,
) -> DataFrame:
    """KS statistic evaluated on each side's approximate quantiles; error about 1/grid_points + 2/accuracy.

    The grid (at most 2·grid_points values per metric, fixed by the parameters)
    is read on the driver and turned into ``Bucketizer`` splits; each grid value
    gets a cell of its own so ties at grid values count exactly. Rows are then
    counted per cell, a tiny table.
    """
    import numpy as np
    from pyspark.ml.feature import Bucketizer

    names = list(metrics)
    probs = [i / grid_points for i in range(1, grid_points)]
    wide = rows.select(*[F.col(c).cast("double").alias(n) for n, c in metrics.items()], is_baseline.alias("_base"))
    finite = {n: F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), F.col(n)) for n in names}
    sketch = wide.groupBy("_base").agg(
        *[F.percentile_approx(finite[n], probs, accuracy).alias(n) for n in names]
    ).collect()
    splits = []
    for n in names:
        pts = sorted({float(v) for r in sketch for v in (r[n] or []) if v is not None})
        edges = [-np.inf]
        for g in pts:
            for x in (g, float(np.nextafter(g, np.inf))):
                if x > edges[-1]:
                    edges.append(x)
        if edges[-1] < np.inf:
            edges.append(np.inf)
        if len(edges) < 3:
            edges = [-np.inf, 0.0, np.inf]
        splits.append(edges)
    cells = Bucketizer(
        splitsArray=splits, inputCols=names, outputCols=[f"_cell_{n}" for n in names], handleInvalid="keep"
    ).transform(wide.na.fill(float("nan"), subset=names))
    pairs = ", ".join(f"'{n}', `_cell_{n}`, `{n}`" for n in names)
    long = cells.selectExpr("_base", f"stack({len(names)}, {pairs}) AS (metric, _cell, value)")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value")).withColumn(
        "side", F.when(F.col("_base"), "b").otherwise("c")
    )
    per_cell = long.groupBy("metric", "_cell").agg(
        F.count(F.when(F.col("side") == "b", 1)).alias("b"),
        F.count(F.when(F.col("side") == "c", 1)).alias("c"),
    )
    # The cell table has at most 4·grid_points rows per metric.
    w = Window.partitionBy("metric").orderBy("_cell").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_cell.withColumn("cum_b", F.sum("b").over(w)).withColumn("cum_c", F.sum("c").over(w))
    sizes = _side_sizes(long, names)
    return _ks_rows(sizes, cum.join(sizes, "metric"))


def tenth_message_checks(
    features: DataFrame,
    baselines: DataFrame,
    threshold: float = 2.0,
    every: int = 10,
    detected_at: Column | None = None,
) -> DataFrame:
    """Z-score checks on every ``every``-th feature message of each symbol, in arrival order.

    ``features`` holds decoded feature messages with ``broker_ts``, ``partition``,
    ``offset``, ``symbol``, ``timestamp``, ``close``, ``Return`` and
    ``Volatility``. One row per checked message and metric with a value, with
    its z-score and whether it breaches the threshold.
    """
    numbered = with_positions(
        features, ["symbol"], ["broker_ts", "partition", "offset"], time_bucket("broker_ts")
    )
    checked = numbered.filter(((F.col(POS) + 1) % every) == 0)
    long = long_metrics(
        checked,
        {"price": "close", "return": "Return", "volatility": "Volatility"},
        ["partition", "offset", "broker_ts", "symbol", "timestamp"],
    ).filter(F.col("value").isNotNull())
    z = F.abs((F.col("value") - F.col("base_mean")) / (F.col("base_std") + F.lit(EPS)))
    scored = long.join(F.broadcast(baselines), "metric").withColumn("z_score", z)
    return scored.withColumn("threshold", F.lit(threshold)).withColumn(
        "breach", F.col("z_score") > F.col("threshold")
    ).withColumn("detected_at", detected_at if detected_at is not None else F.current_timestamp())


def alerts_from_checks(checks: DataFrame) -> DataFrame:
    """Alert records for the breaching checks."""
    return checks.filter("breach").select(
        "partition",
        "offset",
        "metric",
        "symbol",
        "value",
        "z_score",
        "threshold",
        F.lit("DRIFT_ALERT").alias("type"),
        F.lit("HIGH").alias("severity"),
        "detected_at",
    )


def _alert_text(metric: Column, value: Column) -> Column:
    return (
        F.when(metric == "price", F.format_string("Price drift ($%s)", F.format_number(F.round(value, 2), 2)))
        .when(metric == "return", F.format_string("Return drift (%s)", F.format_number(F.round(value, 4), 4)))
        .otherwise(F.format_string("Volatility drift (%s)", F.format_number(F.round(value, 4), 4)))
    )


def drift_summary(checks: DataFrame, last: int = 5) -> DataFrame:
    """Per symbol: the number of drift events and the text of the last ``last``, oldest first."""
    alerts = checks.filter("breach").withColumn(
        "_rank", F.when(F.col("metric") == "price", 0).when(F.col("metric") == "return", 1).otherwise(2)
    )
    alerts = alerts.withColumn("_text", F.regexp_replace(_alert_text(F.col("metric"), F.col("value")), ",", ""))
    # Each event has at most three alerts, so collecting them per message is bounded.
    events = alerts.groupBy("symbol", "partition", "offset", "broker_ts", "timestamp").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "_text"))).alias("_parts")
    )
    events = events.withColumn(
        "text",
        F.concat(
            F.coalesce(F.col("timestamp"), F.lit("")),
            F.lit(": "),
            F.array_join(F.transform("_parts", lambda p: p["_text"]), ", "),
        ),
    )
    counts = events.groupBy("symbol").agg(F.count(F.lit(1)).alias("drift_events"))
    order = [F.col("broker_ts").desc(), F.col("partition").desc(), F.col("offset").desc()]
    recent = top_k_per_key(events, ["symbol"], order, last, F.to_date("broker_ts"))
    texts = recent.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("_r"), "text"))).alias("_t")
    )
    texts = texts.select("symbol", F.reverse(F.transform("_t", lambda t: t["text"])).alias("last_events"))
    return counts.join(texts, "symbol").select("symbol", F.col("drift_events").cast("long"), "last_events")


def add_summaries(earlier: DataFrame, later: DataFrame, last: int = 5) -> DataFrame:
    """One drift summary from those of two successive stretches of messages."""
    both = earlier.withColumn("_part", F.lit(0)).unionByName(later.withColumn("_part", F.lit(1)))
    # At most two rows a symbol.
    texts = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("_part", "last_events"))), lambda p: p["last_events"]))
    merged = both.groupBy("symbol").agg(F.sum("drift_events").alias("drift_events"), texts.alias("_texts"))
    recent = F.slice("_texts", F.greatest(F.size("_texts") - last + 1, F.lit(1)), F.lit(last))
    return merged.select("symbol", "drift_events", recent.alias("last_events"))


def rolling_metric_stats(features: DataFrame, window: int = 100) -> DataFrame:
    """Mean and population std of each symbol's last ``window`` values per metric, on every message."""
    long = long_metrics(
        features,
        {"price": "close", "return": "Return", "volatility": "Volatility"},
        ["partition", "offset", "broker_ts", "symbol"],
    ).filter(F.col("value").isNotNull())
    numbered = with_positions(
        long, ["symbol", "metric"], ["broker_ts", "partition", "offset"], time_bucket("broker_ts")
    )
    blocked = with_blocks(numbered, back=window)
    w = block_window(["symbol", "metric"]).rowsBetween(-(window - 1), 0)
    return blocked.select(
        "partition", "offset", "symbol", "metric", "value",
        F.avg("value").over(w).alias("rolling_mean"),
        F.stddev_pop("value").over(w).alias("rolling_std"),
        HALO,
    ).filter(~F.col(HALO)).drop(HALO, BLK)
