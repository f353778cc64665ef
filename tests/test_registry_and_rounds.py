"""The model registry after failures and unpromoted candidates, and early stopping."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from barwise.models.registry_store import Registry
from barwise.queries import monitoring
from barwise.session import run_dir
from barwise.sources.tables import read_table


def test_a_damaged_version_table_is_an_error(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    assert registry.next_version("m") == "1"
    registry.append_version("m", "1", "Production", "champion", None)
    assert registry.next_version("m") == "2"
    (tmp_path / "model_versions" / "part-broken.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        registry.next_version("m")


def test_an_unpromoted_champion_stays_in_production(spark, sf001):
    root = run_dir(spark, "test-promotion")
    decisions = monitoring.promotion_gate(spark, sf001, registry_root=root).collect()
    records = {r["name"]: r for r in Registry(spark, root).versions().collect()}
    held = {(r["name"], r["version"]): r for r in read_table(spark, sf001, "model_versions").collect()}
    assert decisions
    for d in decisions:
        record, before = records[d["model_name"]], held[d["model_name"], d["candidate_version"]]
        want = ("Production", "champion") if d["promote"] else (before["stage"], before["alias"])
        assert (record["stage"], record["alias"]) == want
