"""A file-backed run log and model registry.

Runs and model versions are append-only Parquet tables under a registry folder;
fitted pipelines are saved under ``models/<name>/<version>``. Version numbers
are whole numbers kept as text, and "the next version" is one more than the
largest number already registered. Each call writes one small row.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("creator_user_id", T.StringType()),
        T.StructField("last_updated_timestamp", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def now_ms() -> int:
    return int(time.time() * 1000)


class Registry:
    """Run log, version table and saved models under one folder."""

    def __init__(self, spark: SparkSession, root: str, user: str = "barwise"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.user = user

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/model_versions"

    def model_path(self, name: str, version: str) -> str:
        return f"{self.root}/models/{name}/{version}"

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at `path`, empty if nothing was written yet; any other read error is raised."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def runs(self) -> DataFrame:
        return self._read(self.runs_path, RUN_SCHEMA)

    def versions(self) -> DataFrame:
        return self._read(self.versions_path, VERSION_SCHEMA)

    def record_run(
        self,
        experiment_id: int,
        params: dict[str, str],
        metrics: dict[str, float],
        start_ms: int,
        status: str = "FINISHED",
    ) -> str:
        run_id = uuid.uuid4().hex
        row = (run_id, experiment_id, status, start_ms, now_ms(), {k: float(v) for k, v in metrics.items()},
               {k: str(v) for k, v in params.items()})
        self.spark.createDataFrame([row], RUN_SCHEMA).write.mode("append").parquet(self.runs_path)
        return run_id

    def next_version(self, name: str) -> str:
        numbers = self.versions().filter(F.col("name") == name).select(
            F.max(F.when(F.col("version").rlike(r"^[0-9]+$"), F.col("version").cast("long"))).alias("v")
        ).first()
        return str((numbers["v"] or 0) + 1)

    def register(
        self, name: str, model: PipelineModel, run_id: str | None, stage: str = "None", alias: str | None = None
    ) -> str:
        """Save ``model`` as the next version of ``name`` and append its registry record."""
        version = self.next_version(name)
        model.write().overwrite().save(self.model_path(name, version))
        self.append_version(name, version, stage, alias, run_id)
        return version

    def append_version(self, name: str, version: str, stage: str, alias: str | None, run_id: str | None) -> None:
        row = (name, version, stage, alias, self.user, now_ms(), run_id)
        self.spark.createDataFrame([row], VERSION_SCHEMA).write.mode("append").parquet(self.versions_path)

    def current(self, name: str, stage: str = "Production") -> str | None:
        """The largest version of ``name`` whose latest record has ``stage``, or None."""
        v = self.versions().filter(F.col("name") == name)
        latest = v.groupBy("version").agg(F.max_by("stage", "last_updated_timestamp").alias("stage"))
        row = latest.filter(F.col("stage") == stage).select(
            F.max(F.col("version").cast("long")).alias("v")
        ).first()
        return None if row is None or row["v"] is None else str(row["v"])

    def load(self, name: str, version: str) -> PipelineModel:
        return PipelineModel.load(self.model_path(name, version))
