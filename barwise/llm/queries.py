"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import alignment, mixing, near_text, near_vectors, packing, personal_data, quality, resampling, sharding, tokens, top_vectors, toxicity, warc
from barwise.llm.samples import labelled_sample
from barwise.session import run_dir
from barwise.sources.tables import materialize, read_table

#: Shares of the tokens that documents in each language should have after mixing.
LANGUAGE_TARGETS = {"de": 0.17, "en": 0.5, "es": 0.15, "fr": 0.18}


def toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> toxicity.SeverityModel:
    """The severity model from at most `rows` labelled documents."""
    sample = labelled_sample(docs, labels, F.col("toxic"), rows)
    return toxicity.fit_severity(sample["text"].tolist(), sample["label"].to_numpy() == 1)


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", "severity", "toxic")


def sized_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the exact spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

    def count(kind: int) -> F.Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    return found.withColumn("exact", exact).select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_quality(spark: SparkSession, folder: str, rows: int = 4_000) -> DataFrame:
    """The chance that each document is of good quality, from at most `rows` labels outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = labelled_sample(docs, labels.where(~held_out), F.col("quality"), rows)
    model = quality.fit_subwords(sample["text"].tolist(), sample["label"].to_numpy(dtype=np.int64), 2)
    return quality.score_quality(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder TOKENIZER_DIR of the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a file of the driver, by default the multilingual one in TOKENIZER_DIR."""
    with open(path or tokenizer_file("byte_bpe_multi_50k.tiktoken")) as lines:
        return tokens.read_ranks(list(lines))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id, n_tokens and digests of the token ids and of the decoded bytes of every row of `docs`."""
    return docs.select("doc_id", tokens.round_trip(F.col("text"), ranks).alias("coded")).select("doc_id", "coded.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_documents(read_table(spark, folder, "documents"), vocabulary(spark))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 0.8 of their five-word shingles, as classes with link counts."""
    return near_text.join_similar(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, as components with link counts."""
    return near_vectors.join_near_vectors(read_table(spark, folder, "embeddings"))


def language_model(docs: DataFrame, labels: DataFrame, rows: int = 2_000) -> quality.SubwordModel:
    """A classifier of languages from at most `rows` documents of the labelled table."""
    domains = sorted(LANGUAGE_TARGETS)
    known = labels.select("doc_id").distinct().join(docs.select("doc_id", "lang").where(F.col("lang").isin(domains)), "doc_id")
    sample = labelled_sample(docs, known, F.col("lang"), rows)
    return quality.fit_subwords(sample["text"].tolist(), np.array([domains.index(x) for x in sample["label"]], dtype=np.int64), len(domains), sizes=(3,), epochs=3)


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages reach their target shares of tokens."""
    docs = read_table(spark, folder, "documents")
    model = language_model(docs, read_table(spark, folder, "labels"))
    return mixing.mix_documents(docs, model, [LANGUAGE_TARGETS[x] for x in sorted(LANGUAGE_TARGETS)])


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and return what reading them back yields."""
    pages, out = read_table(spark, folder, "pages"), run_dir(spark, "archives")
    archives = warc.write_archives(pages, f"{out}/files", warc.train_dictionary(pages))
    return warc.read_archives(materialize(archives, f"{out}/manifest"))


def top_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vec_id, against all vectors."""
    return top_vectors.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4,096 tokens."""
    words = Path(tokenizer_file("word_bpe_49k.json")).read_text()
    return packing.pack_documents(read_table(spark, folder, "documents"), words)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary lie over each other in every document."""
    first, second = Path(tokenizer_file("byte_bpe_50k.json")), Path(tokenizer_file("piece_bpe_32k.model"))
    return alignment.align_tokens(read_table(spark, folder, "documents"), first.read_text(), second.read_bytes())


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents drawn for words like those of the benchmark, with every document's weight."""
    return resampling.draw_like(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
