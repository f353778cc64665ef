"""Experiment-tracking and model-registry reports over run and version tables.

Runs carry ``metrics`` (map<string,double>) and ``params`` (map<string,string>);
model versions keep their number as text, so ordering always reads it as a whole
number first ("10" after "9").
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[0-9]+$"


def numeric_version(col: str = "version"):
    """The version text read as a whole number; null for anything else."""
    return F.when(F.col(col).rlike(WHOLE_NUMBER), F.col(col).try_cast("long"))


def _entry(map_col: str, key: str):
    """A map value, null when the key is absent."""
    return F.try_element_at(F.col(map_col), F.lit(key))


def _numbered(df: DataFrame, order: Sequence, limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with ``position`` 1..limit (a top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_leaderboard(runs: DataFrame, experiments: DataFrame, pattern: str = "%stock%", limit: int = 10) -> DataFrame:
    """The best runs by F1 among experiments whose name matches ``pattern`` (case-sensitive LIKE)."""
    matching = experiments.filter(F.col("name").like(pattern)).select("experiment_id")
    cand = runs.join(matching, "experiment_id", "left_semi")
    cand = cand.select(
        "run_id",
        "experiment_id",
        *[_entry("metrics", k).alias(k) for k in ["f1_score", "accuracy", "precision", "recall", "roc_auc"]],
        *[_entry("params", k).alias(k) for k in ["model_type", "n_estimators", "max_depth"]],
        ((F.col("end_time") - F.col("start_time")) / 1000.0).alias("duration_seconds"),
    )
    ranked = _numbered(cand, [F.col("f1_score").desc_nulls_last(), F.col("run_id").asc()], limit)
    return ranked.select(
        "position", "run_id", "experiment_id", "f1_score", "accuracy", "precision", "recall", "roc_auc",
        "model_type", "n_estimators", "max_depth", "duration_seconds",
    )


def recent_runs(runs: DataFrame, experiment_id: int, limit: int = 10) -> DataFrame:
    """The newest runs of one experiment."""
    mine = runs.filter(F.col("experiment_id") == F.lit(experiment_id))
    ranked = _numbered(mine, [F.col("start_time").desc(), F.col("run_id").asc()], limit)
    return ranked.select("position", "run_id", "status", "start_time", "end_time", "metrics")


def latest_model_versions(versions: DataFrame, pattern: str = "%stock%") -> DataFrame:
    """Each matching model's highest numeric version with that version's stage and alias."""
    v = versions.filter(F.col("name").like(pattern)).withColumn("_v", numeric_version()).filter(
        F.col("_v").isNotNull()
    )
    latest = v.groupBy("name").agg(
        F.max_by(F.struct("_v", "stage", "alias", "last_updated_timestamp"), "_v").alias("_r")
    )
    return latest.select(
        "name",
        F.col("_r._v").cast("int").alias("latest_version"),
        F.col("_r.stage").alias("stage"),
        F.col("_r.alias").alias("alias"),
        F.col("_r.last_updated_timestamp").alias("last_updated_timestamp"),
    )


def champion_and_candidate(versions: DataFrame) -> DataFrame:
    """Per model: the champion version (largest if several) and the largest numeric version, as text."""
    v = versions.withColumn("_v", numeric_version())
    return v.groupBy("name").agg(
        F.max_by(F.col("version"), F.when(F.col("alias") == "champion", F.col("_v"))).alias("production_version"),
        F.max_by(F.col("version"), F.col("_v")).alias("candidate_version"),
    ).withColumnRenamed("name", "model_name")
