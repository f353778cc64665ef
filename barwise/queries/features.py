"""Feature-table jobs over bars and over bars derived from the event log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as bar_ops
from barwise.operators import features as feat
from barwise.plans import batch_refresh, notebook_chain
from barwise.session import run_dir
from barwise.sources import catalog
from barwise.sources.tables import read_table


def event_bars(spark: SparkSession, base: str) -> DataFrame:
    """Hourly price bars from the shared event log."""
    return bar_ops.event_bars(read_table(spark, base, "events"))


def event_features_regression(spark: SparkSession, base: str) -> DataFrame:
    """Regression features and next-close target over the event-log bars."""
    return feat.regression_features(event_bars(spark, base))


def features_regression(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Regression features and next-close target for every symbol, written to ``out`` as files per symbol."""
    return batch_refresh.write_features(read_table(spark, base, "bars"), out or run_dir(spark, "features"))


def features_direction(spark: SparkSession, base: str, root: str | None = None, prefix: str | None = None) -> DataFrame:
    """Direction features and up/down label for every symbol, published as the table of engineered features.

    ``root`` receives the table's files and the label reports; ``prefix`` sets the
    table's namespace apart, by default for every run.
    """
    root, prefix = root or run_dir(spark, "direction"), prefix or f"bw{uuid.uuid4().hex[:8]}"
    feats = feat.direction_features(read_table(spark, base, "bars"))
    return notebook_chain.publish_features(feats, root, prefix).drop("generated_at")


def demo_features(spark: SparkSession, base: str, root: str | None = None, prefix: str | None = None) -> DataFrame:
    """The demo feature set for every symbol; it replaces what the demo feature table held."""
    root, prefix = root or run_dir(spark, "demo"), prefix or f"bw{uuid.uuid4().hex[:8]}"
    catalog.create_namespaces(spark, root, prefix)
    table = catalog.qualified(prefix, "features", "demo_features")
    return catalog.replace_table(feat.demo_features(read_table(spark, base, "bars")), table, f"{root}/demo_features")


def latest_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's last complete regression feature row."""
    rows = feat.regression_features(read_table(spark, base, "bars"))
    cols = ["ts", "seq", "close", *feat.REGRESSION_FEATURES]
    return rows.groupBy("symbol").agg(
        F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_r")
    ).select("symbol", "_r.*")


# DuckDB SQL stating the hourly event bars.
EVENT_BARS_SQL = """
SELECT upper(event_type) AS symbol,
       date_trunc('hour', ts::TIMESTAMPTZ) AS ts,
       arg_min(value, (event_id, value)) AS open,
       max(value) AS high,
       min(value) AS low,
       arg_max(value, (event_id, value)) AS close,
       count(*)::BIGINT AS volume,
       max(event_id) AS seq
FROM events
WHERE value > 0 AND event_type IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""

# DuckDB SQL stating the regression features over a table named bars.
REGRESSION_FEATURES_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT symbol, ts, seq, open, high, low, close, volume FROM bars
  WHERE close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL
),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS rn FROM b),
e AS (
  SELECT symbol, rn, close::DOUBLE AS ema FROM n WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, (1 - 2.0 / 21) * e.ema + (2.0 / 21) * n.close
  FROM e JOIN n ON n.symbol = e.symbol AND n.rn = e.rn + 1
),
f AS (
  SELECT n.*,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 9 PRECEDING) = 10
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 9 PRECEDING) END AS ma_10,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 49 PRECEDING) = 50
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 49 PRECEDING) END AS ma_50,
    CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 19 PRECEDING) = 20
         THEN avg(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 19 PRECEDING) END AS sma_20,
    close / lag(close) OVER (PARTITION BY symbol ORDER BY rn) - 1 AS ret,
    CASE WHEN lag(volume) OVER (PARTITION BY symbol ORDER BY rn) = 0 AND volume = 0 THEN NULL
         ELSE volume::DOUBLE / lag(volume) OVER (PARTITION BY symbol ORDER BY rn) - 1 END AS volume_change,
    lag(close, 1) OVER (PARTITION BY symbol ORDER BY rn) AS lag_1,
    lag(close, 2) OVER (PARTITION BY symbol ORDER BY rn) AS lag_2,
    lead(close) OVER (PARTITION BY symbol ORDER BY rn) AS target
  FROM n
),
g AS (
  SELECT f.*, e.ema AS ema_20,
    CASE WHEN count(ret) OVER (PARTITION BY f.symbol ORDER BY f.rn ROWS 9 PRECEDING) = 10
         THEN stddev_samp(ret) OVER (PARTITION BY f.symbol ORDER BY f.rn ROWS 9 PRECEDING) END AS volatility
  FROM f JOIN e ON f.symbol = e.symbol AND f.rn = e.rn
)
SELECT symbol, ts, seq, open, high, low, close, volume, ma_10, ma_50, sma_20, ema_20, ret,
       volume_change, lag_1, lag_2, volatility, target
FROM g
WHERE ma_10 IS NOT NULL AND ma_50 IS NOT NULL AND sma_20 IS NOT NULL AND ret IS NOT NULL
  AND volume_change IS NOT NULL AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL
  AND volatility IS NOT NULL AND target IS NOT NULL AND open IS NOT NULL
  AND high IS NOT NULL AND low IS NOT NULL
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(ma_10) OR isnan(ma_50)
           OR isnan(sma_20) OR isnan(ema_20) OR isnan(ret) OR isnan(volume_change)
           OR isnan(lag_1) OR isnan(lag_2) OR isnan(volatility) OR isnan(target))
"""

# The same features over the event-log bars.
EVENT_FEATURES_REGRESSION_SQL = (
    "WITH RECURSIVE bars AS (" + EVENT_BARS_SQL + ")"
    + REGRESSION_FEATURES_SQL.replace("WITH RECURSIVE b AS", ", b AS", 1)
)

# DuckDB SQL stating the direction features and labels over a table named bars.
FEATURES_DIRECTION_SQL = """
WITH l AS (
  SELECT symbol, ts, open, high, low, close, volume FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
),
a AS (
  SELECT *,
    close / nullif(lag(close) OVER w, 0) - 1 AS daily_return,
    high / nullif(low, 0) AS high_low_ratio,
    close / nullif(open, 0) AS close_open_ratio,
    volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
    avg(close) OVER (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW) AS sma_20d,
    avg(close) OVER (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 50 DAYS PRECEDING AND CURRENT ROW) AS sma_50d,
    (close - lag(close, 5) OVER w) / nullif(lag(close, 5) OVER w, 0) AS momentum_5,
    (close - lag(close, 10) OVER w) / nullif(lag(close, 10) OVER w, 0) AS momentum_10,
    (close / nullif(lag(close, 10) OVER w, 0) - 1) * 100 AS roc_10
  FROM l WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
b AS (
  SELECT *, close / nullif(sma_20d, 0) AS sma_ratio,
    stddev_pop(daily_return) OVER (PARTITION BY symbol ORDER BY ts ROWS 20 PRECEDING) AS volatility_20,
    stddev_pop(daily_return) OVER (PARTITION BY symbol ORDER BY ts ROWS 10 PRECEDING) AS volatility_10
  FROM a
),
s AS (
  SELECT * FROM b WHERE COLUMNS(* EXCLUDE (symbol, ts)) IS NOT NULL
    AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(daily_return)
      OR isnan(high_low_ratio) OR isnan(close_open_ratio) OR isnan(volume_change) OR isnan(sma_20d)
      OR isnan(sma_50d) OR isnan(sma_ratio) OR isnan(momentum_5) OR isnan(momentum_10) OR isnan(roc_10)
      OR isnan(volatility_20) OR isnan(volatility_10))
),
t AS (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close FROM s)
SELECT symbol, ts, open, high, low, close, volume, daily_return, high_low_ratio, close_open_ratio,
  volume_change, sma_20d, sma_50d, sma_ratio, momentum_5, momentum_10, roc_10, volatility_20, volatility_10,
  CASE WHEN next_close > close THEN 1 ELSE 0 END::INT AS direction, 'v1' AS feature_version
FROM t WHERE next_close IS NOT NULL
"""

# DuckDB SQL stating the demo feature set over a table named bars.
DEMO_FEATURES_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT symbol, ts, seq, open, close, volume FROM bars WHERE close IS NOT NULL AND NOT isnan(close)
),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS rn FROM b),
e AS (
  SELECT symbol, rn, close::DOUBLE AS num, 1.0::DOUBLE AS den FROM n WHERE rn = 1
  UNION ALL
  SELECT n.symbol, n.rn, n.close + (19.0 / 21) * e.num, 1 + (19.0 / 21) * e.den
  FROM e JOIN n ON n.symbol = e.symbol AND n.rn = e.rn + 1
),
f AS (
  SELECT n.*,
    avg(close) OVER (PARTITION BY symbol ORDER BY rn ROWS 4 PRECEDING) AS sma_5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    (close - open) / nullif(open, 0) AS intrabar_return,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS price_std_20,
    volume / nullif(lag(volume) OVER (PARTITION BY symbol ORDER BY rn), 0) - 1 AS volume_change
  FROM n WINDOW w20 AS (PARTITION BY symbol ORDER BY rn ROWS 19 PRECEDING)
)
SELECT f.symbol, f.ts, f.seq, f.close, sma_5, sma_20, e.num / e.den AS ema_20_adj, intrabar_return,
  price_std_20, volume_change
FROM f JOIN e USING (symbol, rn)
"""
