"""From raw documents to token ids: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import mixing, near_text, personal_data, queries, toxicity
from barwise.session import run_dir
from barwise.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(~F.col("toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that similarity links."""
    kept = near_text.join_similar(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and n_chars to match."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated as often as their fitted rate says; every one stays at least once."""
    model = queries.language_model(docs, read_table(spark, sf_dir, "labels"))
    targets = [queries.LANGUAGE_TARGETS[x] for x in sorted(queries.LANGUAGE_TARGETS)]
    return mixing.repeat_documents(docs, model, targets).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as counts and digests."""
    return queries.encode_documents(docs, queries.vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table documents; each result is stored and read again by the next."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
