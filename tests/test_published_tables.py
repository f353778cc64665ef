"""Files, tables and reports that the jobs leave behind, read back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from barwise.operators.features import direction_features
from barwise.queries import features as fq
from barwise.queries import market as mq
from barwise.queries import monitoring as mon
from barwise.session import run_dir

MONDAY = dt.datetime(2024, 3, 4)
BARS = "symbol string, ts timestamp, open double, high double, low double, close double, volume long, seq long"


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def test_rejected_symbols_are_set_aside(spark, sf001):
    out = run_dir(spark, "validated")
    verdict = {r.symbol: r.accepted for r in mq.bar_validation_report(spark, sf001, out).collect()}
    kept = spark.read.parquet(f"{out}/bars")
    assert kept.groupBy("symbol", "accepted").count().where("count > 0").count() == kept.select("symbol").distinct().count()
    assert {r.symbol: r.accepted == "true" for r in kept.select("symbol", "accepted").distinct().collect()}.items() <= verdict.items()
    stored = spark.read.parquet(f"{sf001}/bars.parquet")
    assert kept.count() == stored.where(F.col("symbol").isin(list(verdict))).count()


def test_lookup_does_not_shuffle_the_published_table(spark, sf001):
    plan = mon.training_set_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "engineered_features" in line)
    join = max(i for i, line in enumerate(lines[:scan]) if "Join" in line)
    assert not any("Exchange" in line for line in lines[join:scan])


def test_demo_table_is_overwritten(spark, sf001):
    root = run_dir(spark, "demo")
    rows = fq.demo_features(spark, sf001, root, "demo").count()
    assert fq.demo_features(spark, sf001, root, "demo").count() == rows
    assert spark.table("demo_features.demo_features").count() == rows
