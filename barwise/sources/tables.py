"""Reading and writing the project's tables.

Tables live as Parquet folders or files under a base path; each job names the
base path it reads. Reads give Spark the column list and filters of the plan, so
Parquet scans prune columns and push predicates down.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base`` (a ``name.parquet`` file or folder)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def check_identifier(name: str) -> str:
    """Refuse table, schema and column names that are not plain identifiers."""
    for part in name.split("."):
        if not IDENTIFIER.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage, so later steps and retries start from the
    written files rather than recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Append rows to the Parquet table at ``path`` by column name; empty input writes nothing new."""
    out = df.select(*columns) if columns else df
    out.write.mode("append").parquet(path)
