"""Bar, tick and indicator jobs over the market tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import bars as bar_ops
from barwise.operators import indicators as ind
from barwise.operators import quality, reports
from barwise.operators.features import direction_features
from barwise.plans import batch_refresh
from barwise.queries.features import FEATURES_DIRECTION_SQL
from barwise.session import run_dir
from barwise.sources import catalog, files
from barwise.sources.tables import materialize, read_table

# A fixed clock for stamped tables, so reruns give the same rows.
DEFAULT_CLOCK = "2025-01-01 00:00:00"


def watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Symbols on the trading watchlist."""
    return read_table(spark, base, "listings").filter(F.col("on_watchlist")).select("symbol")


def bars_from_ticks(spark: SparkSession, base: str) -> DataFrame:
    """15-minute OHLCV bars from every symbol's trade ticks."""
    return bar_ops.bars_from_ticks(read_table(spark, base, "ticks"))


def snapshot_ingest(spark: SparkSession, base: str, out: str | None = None, check_duplicate_rows: bool = True) -> DataFrame:
    """Watchlist bars from ticks, kept for every symbol and week whose bars pass.

    ``out`` receives the snapshot files, the verdicts and the rejected bars.
    """
    out = out or run_dir(spark, "snapshots")
    batch_refresh.ingest(read_table(spark, base, "ticks"), watchlist(spark, base), out, check_duplicate_rows)
    return files.read_symbol_csv(spark, f"{out}/snapshots")


def bar_validation_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whole-series verdict for every watched symbol's stored bars.

    ``out`` receives the verdicts and the bars, those of accepted symbols and those set aside in folders of their own.
    """
    out = out or run_dir(spark, "validation")
    bars, watched = read_table(spark, base, "bars"), watchlist(spark, base)
    verdict = materialize(quality.validation_report(bars, watched), f"{out}/verdicts")
    bars.join(verdict.select("symbol", "accepted"), "symbol").write.mode("overwrite").partitionBy("accepted").parquet(f"{out}/bars")
    return verdict


def silver_rows(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows: last arrival per (symbol, ts), return, ingestion date and quality score."""
    return ind.silver_bars(
        read_table(spark, base, "bars"), processed_at=F.to_timestamp(F.lit(DEFAULT_CLOCK))
    )


def _layout(spark: SparkSession, job: str) -> str:
    """Create the typed table layout in a fresh namespace prefix; returns the prefix."""
    prefix = f"bw{uuid.uuid4().hex[:8]}"
    catalog.create_layout(spark, run_dir(spark, job), prefix)
    return prefix


def silver_bars(spark: SparkSession, base: str) -> DataFrame:
    """The silver table: created typed and commented if absent, its contents overwritten, then scanned."""
    name = catalog.qualified(_layout(spark, "silver"), "raw_data", "stock_data_silver")
    catalog.overwrite_rows(silver_rows(spark, base), name)
    return spark.table(name)


def gold_features(spark: SparkSession, base: str) -> DataFrame:
    """Gold model-ready features from the silver table's rows with a perfect quality score.

    The silver rows are written first and the gold plan starts from those files.
    """
    silver = silver_bars(spark, base)
    gold = ind.gold_features(silver, generated_at=F.to_timestamp(F.lit(DEFAULT_CLOCK)))
    name = catalog.qualified(_layout(spark, "gold"), "features", "stock_features_gold")
    catalog.overwrite_rows(gold, name)
    return spark.table(name).select(*ind.GOLD_COLUMNS)


def rsi(spark: SparkSession, base: str) -> DataFrame:
    """14-bar RSI with Wilder smoothing per symbol."""
    return ind.rsi(read_table(spark, base, "bars"))


def macd(spark: SparkSession, base: str) -> DataFrame:
    """12/26-bar MACD line per symbol."""
    return ind.macd(read_table(spark, base, "bars"))


def atr(spark: SparkSession, base: str) -> DataFrame:
    """14-bar average true range per symbol."""
    return ind.atr(read_table(spark, base, "bars"))


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    """20-bar Bollinger bands per symbol."""
    return ind.bollinger_bands(read_table(spark, base, "bars"))


def label_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Label balance and statistics of the direction feature table per symbol."""
    return reports.label_quality_report(direction_features(read_table(spark, base, "bars")))


BAR_TABLE_COLUMNS = [
    "symbol", "ts", "open", "high", "low", "close", "volume", "seq", "source", "ingested_at",
]


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null count of every bars column."""
    return reports.null_profile(read_table(spark, base, "bars").select(*BAR_TABLE_COLUMNS))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample std, min and max of each numeric bars column."""
    return reports.describe_columns(
        read_table(spark, base, "bars"), ["open", "high", "low", "close", "volume"]
    )


def bar_preview(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The first n stored bars by symbol, ts and seq."""
    return reports.preview(
        read_table(spark, base, "bars").select(*BAR_TABLE_COLUMNS), ["symbol", "ts", "seq"], n
    )


def tick_feed_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol profile of the live tick feed."""
    return reports.tick_feed_profile(read_table(spark, base, "ticks"))


# DuckDB SQL stating the tick bars.
BARS_FROM_TICKS_SQL = """
WITH t AS (
  SELECT DISTINCT tick_id, upper(trim(symbol)) AS symbol, price, size, ts FROM ticks
  WHERE symbol IS NOT NULL AND trim(symbol) <> '' AND ts IS NOT NULL AND price IS NOT NULL
    AND NOT isnan(price) AND NOT isinf(price) AND price > 0
)
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS ts,
  arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, tick_id)) AS close, sum(coalesce(size, 0))::BIGINT AS volume,
  count(*)::BIGINT AS ticks, max(tick_id) AS seq
FROM t GROUP BY 1, 2
"""

# DuckDB SQL stating the watched symbols' bars in weeks without repeated bar values.
SNAPSHOT_INGEST_SQL = "WITH a AS (" + BARS_FROM_TICKS_SQL + """), w AS (
  SELECT a.*, date_trunc('week', ts AT TIME ZONE 'UTC') AS week FROM a
  WHERE symbol IN (SELECT symbol FROM listings WHERE on_watchlist)
)
SELECT symbol, ts, open, high, low, close, volume, seq FROM w
WHERE (symbol, week) NOT IN (
  SELECT (symbol, week) FROM (SELECT symbol, week FROM w GROUP BY symbol, week, open, high, low, close, volume HAVING count(*) > 1)
)
"""

# DuckDB SQL stating the tick-feed profile.
TICK_FEED_PROFILE_SQL = """
SELECT nullif(upper(trim(symbol)), '') AS symbol, count(*)::BIGINT AS ticks,
  (count(*) - count(DISTINCT tick_id))::BIGINT AS redelivered,
  count(*) FILTER (WHERE price IS NULL)::BIGINT AS null_price,
  count(*) FILTER (WHERE isnan(price) OR isinf(price) OR price <= 0)::BIGINT AS bad_price,
  count(*) FILTER (WHERE size IS NULL)::BIGINT AS null_size,
  count(*) FILTER (WHERE size = 0)::BIGINT AS zero_size,
  count(*) FILTER (WHERE ts IS NULL)::BIGINT AS null_ts,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000)::BIGINT AS late,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks GROUP BY 1
"""

# DuckDB SQL stating the bars null profile.
NULL_PROFILE_SQL = """
UNPIVOT (SELECT
  count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE ts IS NULL) AS ts,
  count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
  count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
  count(*) FILTER (WHERE volume IS NULL) AS volume, count(*) FILTER (WHERE seq IS NULL) AS seq,
  count(*) FILTER (WHERE source IS NULL) AS source,
  count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at FROM bars)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

# DuckDB SQL stating the first 100 bars.
BAR_PREVIEW_SQL = """
SELECT symbol, ts, open, high, low, close, volume, seq, source, ingested_at
FROM bars ORDER BY symbol, ts, seq LIMIT 100
"""

# DuckDB SQL stating the 20-bar Bollinger bands.
BOLLINGER_BANDS_SQL = """
WITH b AS (
  SELECT symbol, ts, arg_max(close, seq) AS close FROM bars GROUP BY symbol, ts
), c AS (SELECT * FROM b WHERE close IS NOT NULL AND NOT isnan(close) AND NOT isinf(close)),
w AS (
  SELECT symbol, ts,
    count(*) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS n,
    avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS m,
    stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING) AS s
  FROM c
)
SELECT symbol, ts, CASE WHEN n = 20 THEN m END AS middle,
  CASE WHEN n = 20 THEN m + 2 * s END AS upper, CASE WHEN n = 20 THEN m - 2 * s END AS lower
FROM w
"""

# DuckDB SQL stating the whole-series bar verdicts of watched symbols.
BAR_VALIDATION_REPORT_SQL = """
WITH w AS (SELECT symbol FROM listings WHERE on_watchlist),
o AS (
  SELECT symbol, ts < lag(ts) OVER (PARTITION BY symbol ORDER BY seq, ts) AS late FROM bars
),
base AS (
  SELECT symbol, count(*) AS rows,
    count(*) FILTER (WHERE open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL
      OR isnan(low) OR close IS NULL OR isnan(close) OR volume IS NULL) AS missing,
    count(*) FILTER (WHERE (NOT isnan(open) AND (isinf(open) OR open <= 0))
      OR (NOT isnan(high) AND (isinf(high) OR high <= 0)) OR (NOT isnan(low) AND (isinf(low) OR low <= 0))
      OR (NOT isnan(close) AND (isinf(close) OR close <= 0)) OR volume < 0) AS numeric,
    count(*) FILTER (WHERE NOT (isnan(high) OR isnan(low) OR isnan(open) OR isnan(close)) AND
      (high < low OR high < open OR high < close OR low > open OR low > close)
      OR (NOT isnan(high) AND NOT isnan(low) AND high < low)
      OR (NOT isnan(high) AND NOT isnan(open) AND high < open)
      OR (NOT isnan(high) AND NOT isnan(close) AND high < close)
      OR (NOT isnan(low) AND NOT isnan(open) AND low > open)
      OR (NOT isnan(low) AND NOT isnan(close) AND low > close)) AS ohlc,
    count(*) - count(DISTINCT ts) AS duplicate_ts
  FROM bars GROUP BY symbol
),
d AS (
  SELECT symbol, sum(n - 1) AS duplicate_rows FROM (
    SELECT symbol, count(*) AS n FROM bars GROUP BY symbol, open, high, low, close, volume
  ) GROUP BY symbol
),
t AS (SELECT symbol, count(*) FILTER (WHERE late) AS time_order FROM o GROUP BY symbol),
r AS (
  SELECT w.symbol, coalesce(rows, 0)::BIGINT AS rows, coalesce(time_order, 0)::BIGINT AS time_order,
    coalesce(duplicate_ts, 0)::BIGINT AS duplicate_ts, coalesce(duplicate_rows, 0)::BIGINT AS duplicate_rows,
    coalesce(missing, 0)::BIGINT AS missing, coalesce(numeric, 0)::BIGINT AS numeric,
    coalesce(ohlc, 0)::BIGINT AS ohlc
  FROM w LEFT JOIN base USING (symbol) LEFT JOIN d USING (symbol) LEFT JOIN t USING (symbol)
)
SELECT *, CASE WHEN rows = 0 THEN 'empty' WHEN time_order > 0 THEN 'time_order'
  WHEN duplicate_ts > 0 THEN 'duplicate_ts' WHEN duplicate_rows > 0 THEN 'duplicate_rows'
  WHEN missing > 0 THEN 'missing' WHEN numeric > 0 THEN 'numeric' WHEN ohlc > 0 THEN 'ohlc' END AS first_failure,
  first_failure IS NULL AS accepted
FROM r
"""

# Latest arrival per (symbol, ts), then rows with a non-finite close dropped, numbered per symbol.
_INDICATOR_ROWS_SQL = """
b AS (
  SELECT symbol, ts, arg_max(close, seq) AS close, arg_max(high, seq) AS high, arg_max(low, seq) AS low
  FROM bars GROUP BY symbol, ts
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS pos,
    lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev
  FROM b WHERE close IS NOT NULL AND NOT isnan(close) AND NOT isinf(close) {extra}
)"""

# DuckDB SQL stating the 14-bar RSI with Wilder smoothing.
RSI_SQL = "WITH RECURSIVE" + _INDICATOR_ROWS_SQL.format(extra="") + """,
g AS (
  SELECT *, greatest(close - prev, 0) AS gain, greatest(prev - close, 0) AS loss,
    avg(greatest(close - prev, 0)) OVER (PARTITION BY symbol ORDER BY pos ROWS 13 PRECEDING) AS sg,
    avg(greatest(prev - close, 0)) OVER (PARTITION BY symbol ORDER BY pos ROWS 13 PRECEDING) AS sl
  FROM n
),
r AS (
  SELECT symbol, pos, sg AS ag, sl AS al FROM g WHERE pos = 14
  UNION ALL
  SELECT g.symbol, g.pos, r.ag + (g.gain - r.ag) / 14, r.al + (g.loss - r.al) / 14
  FROM r JOIN g ON g.symbol = r.symbol AND g.pos = r.pos + 1
)
SELECT g.symbol, g.ts, g.close,
  CASE WHEN r.ag IS NULL THEN NULL WHEN r.ag + r.al = 0 THEN 50.0 ELSE 100 * r.ag / (r.ag + r.al) END AS rsi
FROM g LEFT JOIN r USING (symbol, pos)
"""

# DuckDB SQL stating the 12/26-bar MACD line.
MACD_SQL = "WITH RECURSIVE" + _INDICATOR_ROWS_SQL.format(extra="") + """,
e AS (
  SELECT symbol, pos, close::DOUBLE AS f, close::DOUBLE AS s FROM n WHERE pos = 0
  UNION ALL
  SELECT n.symbol, n.pos, e.f + (2.0 / 13) * (n.close - e.f), e.s + (2.0 / 27) * (n.close - e.s)
  FROM e JOIN n ON n.symbol = e.symbol AND n.pos = e.pos + 1
)
SELECT n.symbol, n.ts, n.close, e.f - e.s AS macd FROM n JOIN e USING (symbol, pos)
"""

# DuckDB SQL stating the 14-bar average true range.
ATR_SQL = "WITH RECURSIVE" + _INDICATOR_ROWS_SQL.format(
    extra="AND high IS NOT NULL AND NOT isnan(high) AND NOT isinf(high) "
    "AND low IS NOT NULL AND NOT isnan(low) AND NOT isinf(low)"
) + """,
g AS (
  SELECT *, CASE WHEN prev IS NOT NULL THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr,
    avg(CASE WHEN prev IS NOT NULL THEN greatest(high - low, abs(high - prev), abs(low - prev)) END)
      OVER (PARTITION BY symbol ORDER BY pos ROWS 13 PRECEDING) AS st
  FROM n
),
r AS (
  SELECT symbol, pos, st AS a FROM g WHERE pos = 14
  UNION ALL
  SELECT g.symbol, g.pos, r.a + (g.tr - r.a) / 14 FROM r JOIN g ON g.symbol = r.symbol AND g.pos = r.pos + 1
)
SELECT g.symbol, g.ts, r.a AS atr FROM g LEFT JOIN r USING (symbol, pos)
"""

# DuckDB SQL stating the silver rows (before they are written to the silver table).
SILVER_BARS_SQL = """
WITH l AS (
  SELECT * FROM bars QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1
),
q AS (
  SELECT *,
    (CASE WHEN coalesce(NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AND volume IS NOT NULL, false)
          THEN 1 ELSE 0 END
     + CASE WHEN coalesce(NOT isnan(open) AND NOT isinf(open) AND open > 0 AND NOT isnan(high) AND NOT isinf(high)
          AND high > 0 AND NOT isnan(low) AND NOT isinf(low) AND low > 0 AND NOT isnan(close) AND NOT isinf(close)
          AND close > 0 AND volume >= 0, false) THEN 1 ELSE 0 END
     + CASE WHEN coalesce(NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AND high >= open
          AND high >= close AND high >= low AND low <= open AND low <= close, false) THEN 1 ELSE 0 END
    ) / 3.0 AS quality_score
  FROM l
)
SELECT symbol, ts, open, high, low, close, volume,
  close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS daily_return,
  (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date, quality_score,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at
FROM q
"""

# DuckDB SQL stating the label quality report over the direction features.
LABEL_QUALITY_REPORT_SQL = "WITH d AS (" + FEATURES_DIRECTION_SQL + """)
SELECT symbol, count(*)::BIGINT AS total, count(*) FILTER (WHERE direction = 1)::BIGINT AS up,
  count(*) FILTER (WHERE direction = 0)::BIGINT AS down,
  round(100.0 * count(*) FILTER (WHERE direction = 1) / count(*), 2) AS pct_up,
  round(avg(close), 2) AS avg_close, round(stddev_pop(volatility_20), 4) AS volatility_mean,
  round(avg(volume), 0) AS avg_volume, (min(ts) AT TIME ZONE 'UTC')::DATE AS first_date,
  (max(ts) AT TIME ZONE 'UTC')::DATE AS last_date
FROM d GROUP BY symbol
"""
