"""Jobs that load, freeze and query catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.queries.market import BAR_TABLE_COLUMNS, DEFAULT_CLOCK
from barwise.queries.messages import alert_rows
from barwise.operators import history
from barwise.session import run_dir
from barwise.sources import catalog
from barwise.sources.tables import read_table

DEFAULT_RANGE = ("2024-10-01 00:00:00", "2024-12-31 23:59:59")


def busiest_symbol(bars: DataFrame) -> str:
    """The symbol with the most stored bars (first by name on ties): one scalar, used as a default."""
    return bars.groupBy("symbol").count().orderBy(F.col("count").desc(), "symbol").first()["symbol"]


def sql_parameterized(
    spark: SparkSession,
    base: str,
    table: str = "bars",
    symbol: str | None = None,
    start: str = DEFAULT_RANGE[0],
    end: str = DEFAULT_RANGE[1],
) -> DataFrame:
    """Rows of a bars table for one symbol and time range, with table name and values bound."""
    bars = read_table(spark, base, "bars").select(*BAR_TABLE_COLUMNS)
    bars.createOrReplaceTempView(table)
    chosen = symbol if symbol is not None else busiest_symbol(bars)
    return catalog.bars_in_range(spark, table, chosen, start, end)


def snapshot_table(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Freeze the raw bars with an ingestion time; a second run with a new clock leaves the copy as it was."""
    folder = run_dir(spark, "snapshot")
    table = name or f"bars_snapshot_{uuid.uuid4().hex[:8]}"
    bars = read_table(spark, base, "bars").select(*BAR_TABLE_COLUMNS)
    first = catalog.snapshot_table(spark, table, bars, F.to_timestamp(F.lit(DEFAULT_CLOCK)), f"{folder}/{table}")
    catalog.snapshot_table(spark, table, bars.limit(0), F.current_timestamp(), f"{folder}/{table}")
    return first


def bar_history(spark: SparkSession, base: str, path: str | None = None, known_at: int | None = None) -> DataFrame:
    """All versions of every bar after adding the bars table to the history at ``path``, by default a new one.

    With ``known_at``, the bars as they stood after that arrival.
    """
    table = history.load_arrivals(read_table(spark, base, "bars"), path or f"{run_dir(spark, 'history')}/bars")
    return table.select(*history.COLUMNS) if known_at is None else history.bars_known_at(table, known_at)


def alert_log_load(spark: SparkSession, base: str) -> DataFrame:
    """Decode drift alert messages and append their six fields to the alert table."""
    folder = run_dir(spark, "alert-log")
    prefix = f"bw{uuid.uuid4().hex[:8]}"
    catalog.create_layout(spark, folder, prefix)
    rows = alert_rows(spark, base)
    catalog.append_rows(rows, catalog.qualified(prefix, "predictions", "drift_alerts"))
    return rows


# DuckDB SQL stating the bound-parameter bar query with its default values.
SQL_PARAMETERIZED_SQL = """
SELECT symbol, ts, open, high, low, close, volume, seq, source, ingested_at FROM bars
WHERE symbol = (SELECT symbol FROM bars GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1)
  AND ts BETWEEN TIMESTAMPTZ '2024-10-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 23:59:59+00'
"""

# DuckDB SQL stating the versions of every bar.
BAR_HISTORY_SQL = """
WITH arrivals AS (SELECT DISTINCT ON (seq) symbol, ts, open, high, low, close, volume, seq FROM bars),
compared AS (SELECT *, row_number() OVER bar = 1
    OR open IS DISTINCT FROM lag(open) OVER bar OR high IS DISTINCT FROM lag(high) OVER bar
    OR low IS DISTINCT FROM lag(low) OVER bar OR close IS DISTINCT FROM lag(close) OVER bar
    OR volume IS DISTINCT FROM lag(volume) OVER bar AS starts
  FROM arrivals WINDOW bar AS (PARTITION BY symbol, ts ORDER BY seq))
SELECT symbol, ts, (row_number() OVER bar)::INT AS version, open, high, low, close, volume, seq AS valid_from,
  lead(seq) OVER bar AS valid_to, lead(seq) OVER bar IS NULL AS is_current
FROM compared WHERE starts WINDOW bar AS (PARTITION BY symbol, ts ORDER BY seq)
"""
