"""Bounded training samples of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, rows: int) -> pd.DataFrame:
    """At most `rows` labelled documents as columns text and label, the same ones on each call.

    `labels` holds doc_id and what `label` refers to. Rows are picked by a hash
    of doc_id from the narrow label table, so the texts of other documents are
    never moved and the table of picked ids is small enough to broadcast.
    Documents with a null text or label are left out. A document that occurs
    several times may appear as often, up to the bound.
    """
    picked = (
        labels.select("doc_id", label.alias("_label"))
        .where(F.col("_label").isNotNull() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("_label").alias("label")).limit(rows)
    return found.toPandas().sort_values(["doc_id", "label", "text"], ignore_index=True)[["text", "label"]]
