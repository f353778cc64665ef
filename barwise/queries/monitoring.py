"""Drift, prediction-log and registry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.models.registry_store import Registry, now_ms
from barwise.functions.columns import is_finite
from barwise.operators import drift, lookup, metrics, registry, signals
from barwise.operators.bars import latest_arrival
from barwise.operators.features import REGRESSION_FEATURES, positions_by_time, regression_features
from barwise.operators.indicators import gold_features
from barwise.queries.features import REGRESSION_FEATURES_SQL, features_direction
from barwise.queries.market import DEFAULT_CLOCK, silver_bars
from barwise.session import run_dir
from barwise.sources import topics as tp
from barwise.sources.tables import append_table, materialize, read_table

DEFAULT_CUTOFF = "2024-07-01 00:00:00"
DRIFT_METRICS = {"price": "close", "return": "ret", "volatility": "volatility"}
FEATURE_METRICS = {name: name for name in REGRESSION_FEATURES}


def clock():
    return F.to_timestamp(F.lit(DEFAULT_CLOCK))


def realised_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, ts): the largest seq among rows with a close."""
    return latest_arrival(bars.filter(F.col("close").isNotNull()).select("symbol", "ts", "close", "seq")).select(
        "symbol", F.col("ts").alias("bar_ts"), F.col("close").alias("realised")
    )


def with_realised(logs: DataFrame, bars: DataFrame) -> DataFrame:
    """Log rows with a bar time, each with the close of the symbol's next bar after that time."""
    timed = logs.filter(F.col("ts").isNotNull())
    return lookup.next_after(timed, realised_bars(bars), ["symbol"], "ts", "bar_ts")


def training_split(rows: DataFrame, min_rows: int = 10, fraction: float = 0.8) -> DataFrame:
    """Add ``is_train``: per symbol, the first floor(fraction·n) rows by (ts, seq).

    A symbol with fewer than ``min_rows`` rows is an error.
    """
    numbered = positions_by_time(rows)
    sizes = numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    short = sizes.filter(F.col("_n") < min_rows).limit(1).collect()
    if short:
        raise ValueError(f"symbol {short[0]['symbol']} has {short[0]['_n']} rows, fewer than {min_rows}")
    split = numbered.join(sizes, "symbol").withColumn(
        "is_train", F.col("_pos") < F.floor(F.col("_n") * F.lit(fraction))
    )
    return split.drop("_n")


def drift_mean_shift(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per symbol, the shift of the mean close after the cutoff in baseline standard deviations."""
    return drift.mean_shift(read_table(spark, base, "bars"), F.to_timestamp(F.lit(cutoff)))


def drift_baseline_fit(spark: SparkSession, base: str, per_symbol: bool = False) -> DataFrame:
    """Baselines of price, return and volatility fitted on the training split."""
    rows = training_split(feature_table(spark, base, "baseline-fit"), min_rows=0)
    return drift.fit_baselines(rows.filter("is_train"), DRIFT_METRICS, per_symbol)


def drift_rolling_shift(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    """Feature rows whose 100-row rolling metric mean is far from the baseline."""
    rows = positions_by_time(regression_features(read_table(spark, base, "bars")))
    return drift.rolling_shift(rows, DRIFT_METRICS, drift.baselines_frame(spark), threshold)


def feature_table(spark: SparkSession, base: str, job: str) -> DataFrame:
    """The regression feature rows, written once to the shared folder and read back.

    Jobs that read the features from several branches then scan files instead
    of recomputing the window pipeline per branch.
    """
    rows = regression_features(read_table(spark, base, "bars"))
    return materialize(rows, f"{run_dir(spark, job)}/features")


def _ks_input(spark: SparkSession, base: str, job: str):
    rows = feature_table(spark, base, job)
    return rows, F.col("ts") < F.to_timestamp(F.lit(DEFAULT_CUTOFF))


def ks_drift_check(spark: SparkSession, base: str) -> DataFrame:
    """Exact two-sample KS test per regression feature before and after the cutoff.

    Drifted features are appended with their detection time to a drift-test table.
    """
    rows, is_base = _ks_input(spark, base, "ks-drift-input")
    folder = run_dir(spark, "ks-drift")
    result = materialize(drift.ks_exact(rows, FEATURE_METRICS, is_base), f"{folder}/result")
    detected = result.filter(F.col("status") == "DRIFT_DETECTED").withColumn("timestamp", clock())
    append_table(detected, f"{folder}/drift_tests", ["metric", "p_value", "timestamp", "status"])
    return result


def drift_ks_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate KS test per regression feature on quantile grids, for very large histories."""
    rows, is_base = _ks_input(spark, base, "ks-approx-input")
    return drift.ks_approx(rows, FEATURE_METRICS, is_base)


def feature_checks(spark: SparkSession, base: str) -> DataFrame:
    """Every tenth feature message's z-score checks, per symbol in arrival order."""
    feats = tp.decode_features(read_table(spark, base, "topic_records"))
    return drift.tenth_message_checks(feats, drift.baselines_frame(spark), detected_at=clock())


def drift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: drift events from the feature stream's checks and the last five."""
    return drift.drift_summary(feature_checks(spark, base))


def drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Drift alert records from the tenth-message checks (the batch twin of the monitor stream)."""
    return drift.alerts_from_checks(feature_checks(spark, base))


def run_leaderboard(spark: SparkSession, base: str, pattern: str = "%stock%") -> DataFrame:
    """The ten best runs by F1 among matching experiments."""
    return registry.run_leaderboard(read_table(spark, base, "runs"), read_table(spark, base, "experiments"), pattern)


def default_experiment(runs: DataFrame) -> int:
    """The experiment with the most runs (smallest id on ties): one scalar."""
    row = runs.groupBy("experiment_id").count().orderBy(F.col("count").desc(), "experiment_id").first()
    return int(row["experiment_id"])


def recent_runs(spark: SparkSession, base: str, experiment_id: int | None = None) -> DataFrame:
    """The ten newest runs of one experiment (by default the one with the most runs)."""
    runs = read_table(spark, base, "runs")
    exp = experiment_id if experiment_id is not None else default_experiment(runs)
    return registry.recent_runs(runs, exp)


def latest_model_versions(spark: SparkSession, base: str, pattern: str = "%stock%") -> DataFrame:
    """Highest numeric version per matching registered model."""
    return registry.latest_model_versions(read_table(spark, base, "model_versions"), pattern)


def logged_regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """n, RMSE, MAE and R² of logged predictions against realised next closes per model version."""
    logs = with_realised(read_table(spark, base, "inference_log"), read_table(spark, base, "bars"))
    scored = logs.filter(F.col("realised").isNotNull())
    return metrics.regression_metrics(scored, ["model_name", "model_version"], "realised", "prediction")


def direction_outcomes(spark: SparkSession, base: str, prefix: str = "stock_direction") -> DataFrame:
    """Logged direction predictions with the realised up/down label."""
    bars = read_table(spark, base, "bars")
    logs = read_table(spark, base, "inference_log").filter(F.col("model_name").startswith(prefix))
    with_next = with_realised(logs, bars).filter(F.col("realised").isNotNull())
    now = realised_bars(bars).select(
        "symbol", F.col("bar_ts").alias("ts"), F.col("realised").alias("close_at_ts")
    )
    joined = with_next.join(now, ["symbol", "ts"])
    return joined.select(
        "model_name",
        "model_version",
        "prediction",
        F.when(F.col("realised") > F.col("close_at_ts"), 1).otherwise(0).alias("label"),
        F.when(F.col("prediction") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def logged_direction_metrics(spark: SparkSession, base: str, prefix: str = "stock_direction") -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and AUC of logged direction predictions."""
    rows = materialize(direction_outcomes(spark, base, prefix), f"{run_dir(spark, 'direction-outcomes')}/rows")
    keys = ["model_name", "model_version"]
    cls = metrics.classification_metrics(rows, keys, "label", "predicted")
    auc = metrics.roc_auc(rows, keys, "label", "prediction")
    return cls.join(auc, keys, "left")


def prediction_errors(spark: SparkSession, base: str) -> DataFrame:
    """Each log row's absolute error against the realised next close, with its UTC logging day."""
    logs = with_realised(read_table(spark, base, "inference_log"), read_table(spark, base, "bars"))
    return logs.filter(F.col("realised").isNotNull()).select(
        "pred_id",
        "model_name",
        "model_version",
        F.to_date("logged_at").alias("day"),
        F.abs(F.col("prediction") - F.col("realised")).alias("prediction_error"),
    )


def _error_window(errors: DataFrame, logs: DataFrame, as_of: str | None) -> DataFrame:
    end = F.to_date(F.lit(as_of)) if as_of else None
    if end is None:
        latest = logs.agg(F.max(F.to_date("logged_at")).alias("_end"))
        errors = errors.crossJoin(F.broadcast(latest))
        end = F.col("_end")
    return errors.filter((F.col("day") >= F.date_sub(end, 29)) & (F.col("day") <= end))


def daily_error_monitor(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Per model, version and day of the last 30 days: count, mean, max and exact 95th percentile of error.

    The per-row errors are written first so the report can be re-run from them.
    """
    errors = materialize(prediction_errors(spark, base), f"{run_dir(spark, 'prediction-errors')}/errors")
    recent = _error_window(errors, read_table(spark, base, "inference_log"), as_of)
    keys = ["model_name", "model_version", "day"]
    totals = recent.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("prediction_error").alias("mean_error"),
        F.max("prediction_error").alias("max_error"),
    )
    p95 = metrics.exact_percentile(recent, keys, "prediction_error", 0.95, "p95_error")
    matched = [totals[k].eqNullSafe(p95[k]) for k in keys]
    return totals.join(p95, matched, "left").select(
        *[totals[k] for k in keys], "n", "mean_error", "max_error", "p95_error"
    ).orderBy(F.col("day").desc(), "model_name", "model_version")


def error_report_approx(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """The daily error report for logs of any size.

    Its 95th percentile may be approximate, but the distributed exact one needs
    no more memory, so both reports share it.
    """
    return daily_error_monitor(spark, base, as_of)


def training_set_lookup(spark: SparkSession, base: str, exclude=("feature_version", "generated_at")) -> DataFrame:
    """Direction labels with gold features attached by (symbol, ts).

    The labels come from the published feature table, whose buckets the join uses as they are.
    """
    labels = features_direction(spark, base).select("symbol", "ts", "direction")
    silver = silver_bars(spark, base)
    gold = gold_features(silver, generated_at=clock())
    return labels.join(gold, ["symbol", "ts"], "left").drop(*exclude)


def training_set_asof(spark: SparkSession, base: str) -> DataFrame:
    """For each logged prediction, the latest regression features of its symbol at or before its bar time."""
    logs = read_table(spark, base, "inference_log").filter(F.col("ts").isNotNull()).select("pred_id", "symbol", "ts")
    feats = regression_features(read_table(spark, base, "bars"))
    one = latest_arrival(feats.select("symbol", "ts", "seq", *REGRESSION_FEATURES))
    right = one.select("symbol", F.col("ts").alias("feature_ts"), *REGRESSION_FEATURES)
    return lookup.asof_backward(logs, right, ["symbol"], "ts", "feature_ts")


def signal_backtest(spark: SparkSession, base: str, direction_prefix: str = "stock_direction") -> DataFrame:
    """What following each model version's logged predictions would have earned per day, against holding."""
    return signals.backtest_signals(read_table(spark, base, "inference_log"), read_table(spark, base, "bars"), direction_prefix)


def retraining_triggers(
    spark: SparkSession, base: str, model_name: str = "stock_price_model", max_error: float = 0.01, max_invalid: float = 0.2,
    out: str | None = None,
) -> DataFrame:
    """Days after which the price model needs retraining, and why: drift alerts, prediction errors or broken messages.

    Each such day is published to the topic ``retrain.trigger`` under ``out``.
    """
    out = out or run_dir(spark, "retraining-triggers")
    topics, arrived = read_table(spark, base, "topic_records"), F.to_date("broker_ts").alias("day")
    alerts = tp.retrain_requests(topics, keep=["broker_ts"]).select(arrived)
    messages = tp.check_topic(topics, tp.RAW_TOPIC, tp.raw_contract, keep=["broker_ts"]).select(arrived, "valid")
    logs = read_table(spark, base, "inference_log").filter(F.col("model_name") == model_name)
    known = with_realised(logs, read_table(spark, base, "bars")).filter(
        is_finite(F.col("prediction")) & is_finite(F.col("realised")) & (F.col("realised") > 0)
    )
    error = F.abs(F.col("prediction") - F.col("realised")) / F.col("realised")
    errors = known.select(F.to_date("logged_at").alias("day"), error.alias("error"))
    days = materialize(signals.retraining_days(alerts, errors, messages, max_error, max_invalid), f"{out}/days")
    payload = F.to_json(F.struct(F.lit(model_name).alias("model_name"), "day", "reasons"))
    days.filter("retrain").select(
        F.lit(tp.RETRAIN_TOPIC).alias("topic"), F.lit(model_name).alias("msg_key"), payload.alias("payload"),
        F.current_timestamp().alias("broker_ts"),
    ).write.mode("overwrite").parquet(f"{out}/topic")
    return days


def promotion_gate(
    spark: SparkSession, base: str, margin: float = 0.01, registry_root: str | None = None
) -> DataFrame:
    """Champion against newest version of each model on common realised next closes.

    Each decision is appended to the registry as a new version record: stage
    Production and alias champion when promoted, else the version as it was.
    """
    versions = read_table(spark, base, "model_versions")
    decisions = materialize(_promotion_decisions(spark, base, margin), f"{run_dir(spark, 'promotion')}/decisions")
    registry = Registry(spark, registry_root or run_dir(spark, "registry"))
    held = versions.groupBy(F.col("name").alias("model_name"), F.col("version").alias("candidate_version")).agg(
        F.max_by(F.struct("stage", "alias"), F.struct("last_updated_timestamp", "stage")).alias("held")
    )
    promoted = decisions.join(held, ["model_name", "candidate_version"], "left").select(
        F.col("model_name").alias("name"),
        F.col("candidate_version").alias("version"),
        F.when(F.col("promote"), F.lit("Production")).otherwise(F.coalesce("held.stage", F.lit("None"))).alias("stage"),
        F.when(F.col("promote"), F.lit("champion")).otherwise(F.col("held.alias")).alias("alias"),
        F.lit(registry.user).alias("creator_user_id"),
        F.lit(now_ms()).cast("long").alias("last_updated_timestamp"),
        F.lit(None).cast("string").alias("run_id"),
    ).filter(F.col("version").isNotNull())
    promoted.write.mode("append").parquet(registry.versions_path)
    return decisions


def _promotion_decisions(spark: SparkSession, base: str, margin: float) -> DataFrame:
    versions = registry.champion_and_candidate(read_table(spark, base, "model_versions"))
    logs = read_table(spark, base, "inference_log")
    logged = logs.select("model_name").distinct()
    models = versions.join(logged, "model_name", "left_semi")
    latest = logs.filter(F.col("ts").isNotNull()).groupBy("model_name", "model_version", "symbol", "ts").agg(
        F.max_by("prediction", "pred_id").alias("prediction")
    )
    with_next = lookup.next_after(latest, realised_bars(read_table(spark, base, "bars")), ["symbol"], "ts", "bar_ts")
    with_next = with_next.filter(F.col("realised").isNotNull())
    prod = with_next.join(
        models.select("model_name", F.col("production_version").alias("model_version")), ["model_name", "model_version"]
    ).select("model_name", "symbol", "ts", "realised", F.col("prediction").alias("p_prod"))
    cand = with_next.join(
        models.select("model_name", F.col("candidate_version").alias("model_version")), ["model_name", "model_version"]
    ).select("model_name", "symbol", "ts", F.col("prediction").alias("p_cand"))
    common = prod.join(cand, ["model_name", "symbol", "ts"])
    r2p = metrics.regression_metrics(common, ["model_name"], "realised", "p_prod").select(
        "model_name", "n", F.col("r2").alias("production_r2")
    )
    r2c = metrics.regression_metrics(common, ["model_name"], "realised", "p_cand").select(
        "model_name", F.col("r2").alias("candidate_r2")
    )
    out = models.join(r2p, "model_name", "left").join(r2c, "model_name", "left")
    same = F.coalesce(F.col("production_version") == F.col("candidate_version"), F.lit(False))
    promote = F.coalesce(F.col("candidate_r2") > F.col("production_r2") + F.lit(margin), F.lit(False)) & ~same
    return out.select(
        "model_name",
        "production_version",
        "candidate_version",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "production_r2",
        "candidate_r2",
        promote.alias("promote"),
    )


# DuckDB SQL stating the per-symbol mean shift.
DRIFT_MEAN_SHIFT_SQL = """
SELECT symbol,
  count(close) FILTER (WHERE ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT isnan(close)) AS n_baseline,
  count(close) FILTER (WHERE ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT isnan(close)) AS n_current,
  CASE WHEN n_baseline = 0 OR n_current = 0 THEN 0.0 ELSE
    abs(avg(close) FILTER (WHERE ts >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT isnan(close))
      - avg(close) FILTER (WHERE ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT isnan(close)))
    / (coalesce(stddev_pop(close) FILTER (WHERE ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' AND NOT isnan(close)), 0) + 1e-9)
  END AS score
FROM bars GROUP BY symbol
"""

# DuckDB SQL stating the run leaderboard.
RUN_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY metrics['f1_score'] DESC NULLS LAST, run_id)::INT AS position,
  run_id, experiment_id, metrics['f1_score'] AS f1_score, metrics['accuracy'] AS accuracy,
  metrics['precision'] AS precision, metrics['recall'] AS recall, metrics['roc_auc'] AS roc_auc,
  params['model_type'] AS model_type, params['n_estimators'] AS n_estimators, params['max_depth'] AS max_depth,
  (end_time - start_time) / 1000.0 AS duration_seconds
FROM runs WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE name LIKE '%stock%')
ORDER BY position LIMIT 10
"""

# DuckDB SQL stating the newest runs of the experiment with the most runs.
RECENT_RUNS_SQL = """
WITH e AS (SELECT experiment_id FROM runs GROUP BY 1 ORDER BY count(*) DESC, experiment_id LIMIT 1)
SELECT row_number() OVER (ORDER BY start_time DESC, run_id)::INT AS position, run_id, status, start_time, end_time,
  metrics
FROM runs WHERE experiment_id = (SELECT experiment_id FROM e) ORDER BY position LIMIT 10
"""

# DuckDB SQL stating the latest numeric version of each matching model.
LATEST_MODEL_VERSIONS_SQL = """
SELECT name, max(version::BIGINT)::INT AS latest_version,
  arg_max(stage, version::BIGINT) AS stage, arg_max(alias, version::BIGINT) AS alias,
  arg_max(last_updated_timestamp, version::BIGINT) AS last_updated_timestamp
FROM model_versions WHERE name LIKE '%stock%' AND regexp_full_match(version, '[0-9]+')
GROUP BY name
"""

# DuckDB SQL stating the realised next close of each log row, shared by the log reports.
REALISED_SQL = """
WITH b AS (
  SELECT symbol, ts AS bar_ts, arg_max(close, seq) AS realised FROM bars WHERE close IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT l.*, (SELECT min(b.bar_ts) FROM b WHERE b.symbol = l.symbol AND b.bar_ts > l.ts) AS next_ts
  FROM inference_log l WHERE l.ts IS NOT NULL
), r AS (SELECT l.*, b.realised FROM l JOIN b ON b.symbol = l.symbol AND b.bar_ts = l.next_ts)
"""

# DuckDB SQL stating metrics of logged price predictions.
LOGGED_REGRESSION_METRICS_SQL = REALISED_SQL + """
, s AS (SELECT model_name, model_version, avg(realised) AS ybar FROM r GROUP BY 1, 2)
SELECT r.model_name, r.model_version, count(*)::BIGINT AS n,
  sqrt(avg((realised - prediction) ^ 2)) AS rmse, avg(abs(realised - prediction)) AS mae,
  CASE WHEN min(realised) = max(realised) THEN CASE WHEN sum((realised - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((realised - prediction) ^ 2) / sum((realised - s.ybar) ^ 2) END AS r2
FROM r JOIN s USING (model_name, model_version) GROUP BY 1, 2
"""

# DuckDB SQL stating daily and accumulated returns of logged signals.
SIGNAL_BACKTEST_SQL = """
WITH b AS (
  SELECT symbol, ts, arg_max(struct_pack(c := close), seq).c AS close FROM bars GROUP BY 1, 2
), n AS (
  SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close FROM b WHERE isfinite(close) AND close > 0
), p AS (
  SELECT model_name, model_version, symbol, ts, arg_max(prediction, pred_id) AS prediction
  FROM inference_log WHERE ts IS NOT NULL GROUP BY 1, 2, 3, 4
), s AS (
  SELECT model_name, model_version, (ts AT TIME ZONE 'UTC')::DATE AS day, next_close / close - 1 AS gain,
    NOT isnan(prediction) AND CASE WHEN starts_with(model_name, 'stock_direction') THEN prediction >= 0.5 ELSE prediction > close END AS buy
  FROM p JOIN n USING (symbol, ts) WHERE next_close IS NOT NULL
), d AS (
  SELECT model_name, model_version, day, count(*)::BIGINT AS signals, count(*) FILTER (WHERE buy)::BIGINT AS buys,
    avg(CASE WHEN buy THEN gain ELSE 0 END) AS strategy_return, avg(gain) AS market_return FROM s GROUP BY 1, 2, 3
), e AS (
  SELECT *, product(1 + strategy_return) OVER w AS equity, product(1 + market_return) OVER w AS market_equity
  FROM d WINDOW w AS (PARTITION BY model_name, model_version ORDER BY day)
)
SELECT *, 1 - equity / greatest(1, max(equity) OVER (PARTITION BY model_name, model_version ORDER BY day)) AS drawdown FROM e
"""

# DuckDB SQL stating the exact daily error report.
DAILY_ERROR_MONITOR_SQL = REALISED_SQL + """
, e AS (
  SELECT model_name, model_version, (logged_at AT TIME ZONE 'UTC')::DATE AS day, abs(prediction - realised) AS err FROM r
), m AS (SELECT max((logged_at AT TIME ZONE 'UTC')::DATE) AS end_day FROM inference_log)
SELECT model_name, model_version, day, count(*)::BIGINT AS n, avg(err) AS mean_error, max(err) AS max_error,
  quantile_cont(err, 0.95) AS p95_error
FROM e, m WHERE day BETWEEN end_day - 29 AND end_day GROUP BY 1, 2, 3
"""

# DuckDB SQL stating the point-in-time feature lookup of each logged prediction.
TRAINING_SET_ASOF_SQL = (
    "WITH f AS (" + REGRESSION_FEATURES_SQL + """),
g AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY seq DESC) = 1)
SELECT l.pred_id, l.symbol, l.ts, g.ts AS feature_ts, g.ma_10, g.ma_50, g.sma_20, g.ema_20, g.ret,
  g.volume_change, g.lag_1, g.lag_2, g.volatility
FROM (SELECT * FROM inference_log WHERE ts IS NOT NULL) l
ASOF LEFT JOIN g ON l.symbol = g.symbol AND l.ts >= g.ts
""")

# DuckDB SQL stating the logged direction metrics; the AUC enumerates positive-negative pairs.
LOGGED_DIRECTION_METRICS_SQL = """
WITH b AS (
  SELECT symbol, ts AS bar_ts, arg_max(close, seq) AS c FROM bars WHERE close IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT l.*, (SELECT min(b.bar_ts) FROM b WHERE b.symbol = l.symbol AND b.bar_ts > l.ts) AS next_ts
  FROM inference_log l WHERE l.ts IS NOT NULL AND starts_with(l.model_name, 'stock_direction')
), r AS (
  SELECT l.model_name, l.model_version, l.prediction,
    CASE WHEN n.c > cur.c THEN 1 ELSE 0 END AS label, CASE WHEN l.prediction >= 0.5 THEN 1 ELSE 0 END AS predicted
  FROM l JOIN b n ON n.symbol = l.symbol AND n.bar_ts = l.next_ts
  JOIN b cur ON cur.symbol = l.symbol AND cur.bar_ts = l.ts
), m AS (
  SELECT model_name, model_version,
    count(*) FILTER (WHERE label = 1 AND predicted = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE label = 0 AND predicted = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 0 AND predicted = 0)::BIGINT AS tn,
    count(*) FILTER (WHERE label = 1 AND predicted = 0)::BIGINT AS fn
  FROM r GROUP BY 1, 2
), a AS (
  SELECT p.model_name, p.model_version,
    avg(CASE WHEN p.prediction > q.prediction THEN 1.0 WHEN p.prediction = q.prediction THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM r p JOIN r q ON p.model_name = q.model_name AND p.model_version = q.model_version
    AND p.label = 1 AND q.label = 0
  GROUP BY 1, 2
), s AS (
  SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM m
)
SELECT s.model_name, s.model_version, tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy, precision,
  recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score, a.roc_auc
FROM s LEFT JOIN a USING (model_name, model_version)
"""

# DuckDB SQL stating the fitted drift baselines over the training split of the regression features.
DRIFT_BASELINE_FIT_SQL = "WITH f AS (" + REGRESSION_FEATURES_SQL + """),
n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) - 1 AS pos,
    count(*) OVER (PARTITION BY symbol) AS rows_in_symbol
  FROM f
), t AS (SELECT * FROM n WHERE pos < floor(0.8 * rows_in_symbol))
SELECT NULL::VARCHAR AS symbol, 'price' AS metric, count(*) FILTER (WHERE isfinite(close))::BIGINT AS n,
  avg(close) FILTER (WHERE isfinite(close)) AS mean, stddev_pop(close) FILTER (WHERE isfinite(close)) AS std FROM t
UNION ALL
SELECT NULL, 'return', count(*) FILTER (WHERE isfinite(ret)), avg(ret) FILTER (WHERE isfinite(ret)),
  stddev_pop(ret) FILTER (WHERE isfinite(ret)) FROM t
UNION ALL
SELECT NULL, 'volatility', count(*) FILTER (WHERE isfinite(volatility)), avg(volatility) FILTER (WHERE isfinite(volatility)),
  stddev_pop(volatility) FILTER (WHERE isfinite(volatility)) FROM t
"""

# DuckDB SQL stating the rolling-shift flags over the regression features.
DRIFT_ROLLING_SHIFT_SQL = "WITH f AS (" + REGRESSION_FEATURES_SQL + """),
l AS (
  SELECT seq, symbol, ts, 'price' AS metric, close AS value FROM f
  UNION ALL SELECT seq, symbol, ts, 'return', ret FROM f
  UNION ALL SELECT seq, symbol, ts, 'volatility', volatility FROM f
),
r AS (
  SELECT *, avg(value) OVER (PARTITION BY symbol, metric ORDER BY ts, seq ROWS 99 PRECEDING) AS rolling_mean FROM l
),
b AS (SELECT * FROM (VALUES ('price', 150.0, 15.0), ('return', 0.0, 0.02), ('volatility', 0.015, 0.005)) t(metric, m, s))
SELECT seq, metric, symbol, ts, rolling_mean, abs(rolling_mean - m) / s AS shift
FROM r JOIN b USING (metric) WHERE abs(rolling_mean - m) / s > 2.0
"""

# DuckDB SQL stating the promotion decisions (champion against newest numeric version).
PROMOTION_GATE_SQL = """
WITH b AS (
  SELECT symbol, ts AS bar_ts, arg_max(close, seq) AS c FROM bars WHERE close IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT name AS model_name,
    arg_max(version, CASE WHEN alias = 'champion' AND regexp_full_match(version, '[0-9]+') THEN version::BIGINT END)
      AS production_version,
    arg_max(version, CASE WHEN regexp_full_match(version, '[0-9]+') THEN version::BIGINT END) AS candidate_version
  FROM model_versions GROUP BY name
), m AS (SELECT * FROM v WHERE model_name IN (SELECT model_name FROM inference_log)),
p AS (
  SELECT model_name, model_version, symbol, ts, arg_max(prediction, pred_id) AS prediction
  FROM inference_log WHERE ts IS NOT NULL GROUP BY ALL
), r AS (
  SELECT p.*, b.c AS realised FROM p
  JOIN b ON b.symbol = p.symbol
   AND b.bar_ts = (SELECT min(x.bar_ts) FROM b x WHERE x.symbol = p.symbol AND x.bar_ts > p.ts)
), c AS (
  SELECT m.model_name, pp.realised, pp.prediction AS p_prod, cc.prediction AS p_cand
  FROM m JOIN r pp ON pp.model_name = m.model_name AND pp.model_version = m.production_version
  JOIN r cc ON cc.model_name = m.model_name AND cc.model_version = m.candidate_version
   AND cc.symbol = pp.symbol AND cc.ts = pp.ts
), s AS (
  SELECT model_name, count(*) AS n, avg(realised) AS ybar, min(realised) AS lo, max(realised) AS hi,
    sum((realised - p_prod) ^ 2) AS sp, sum((realised - p_cand) ^ 2) AS sc
  FROM c GROUP BY 1
), t AS (SELECT c.model_name, sum((realised - ybar) ^ 2) AS sst FROM c JOIN s USING (model_name) GROUP BY 1),
g AS (
  SELECT s.model_name, n,
    CASE WHEN lo = hi THEN CASE WHEN sp = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sp / sst END AS production_r2,
    CASE WHEN lo = hi THEN CASE WHEN sc = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sc / sst END AS candidate_r2
  FROM s JOIN t USING (model_name)
)
SELECT m.model_name, production_version, candidate_version, coalesce(n, 0)::BIGINT AS n, production_r2, candidate_r2,
  coalesce(candidate_r2 > production_r2 + 0.01, false)
    AND NOT coalesce(production_version = candidate_version, false) AS promote
FROM m LEFT JOIN g USING (model_name)
"""
