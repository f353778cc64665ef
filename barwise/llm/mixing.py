"""Mixing documents towards target domain weights with soft memberships.

A classifier learned from a labelled table gives each document a chance for each
domain, so a document may count towards several. Rates, the expected number of
times a document is used, are then fitted by projected-gradient least squares:
the domain tokens expected under the rates should match the targets, and no rate
may fall below a floor. Each step is one distributed sum over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.quality import SubwordModel
from barwise.session import run_dir
from barwise.sources.tables import materialize


def domain_posteriors(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """`docs` with tokens (words between white space) and posteriors, a chance for each class of `model`."""

    @F.pandas_udf("tokens long, posteriors array<double>")
    def placed(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            texts = texts.tolist()
            yield pd.DataFrame({"tokens": [len((t or "").split()) for t in texts], "posteriors": list(model.chances(texts))})

    kept = [docs[c] for c in docs.columns if c.lower() not in ("tokens", "posteriors")]
    placed_docs = docs.select(*kept, placed("text").alias("_placed"))
    return placed_docs.select(*[c for c in placed_docs.columns if c != "_placed"], "_placed.tokens", "_placed.posteriors")


def _rates(posteriors: np.ndarray, residuals: list[np.ndarray], step: float, floor: float) -> np.ndarray:
    """Rates after the given steps, each along one residual and back to the floor where below."""
    rates = np.ones(len(posteriors))
    for residual in residuals:
        rates = np.maximum(rates - step * posteriors @ residual, floor)
    return rates


def fit_rates(placed: DataFrame, targets: list[float], floor: float = 1.0, steps: int = 60, tolerance: float = 1e-3) -> DataFrame:
    """`placed`, a stored table, with a column rate at or above `floor`.

    `targets` are the wanted shares of the domains. Their total is the least
    for which no domain must lose tokens when every document is used `floor`
    times. The squares are weighted by one over the domain's tokens before
    mixing, so that full steps are stable and rare domains need no more of them
    than common ones. A step moves each rate along the gradient in proportion to
    the document's share of all tokens, so long and short documents of the same
    posteriors get the same rate. Fitting ends after `steps` or when every
    domain is within `tolerance` of its target as a share of the total.
    Documents without tokens get a rate like others of their posteriors.
    """
    share = np.array(targets, dtype=float) / sum(targets)
    domains = len(share)
    used = placed.select("tokens", "posteriors")
    step, residuals = 1.0, []

    def expected() -> np.ndarray:
        def summed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(domains)
            for part in parts:
                posteriors = np.stack(part["posteriors"].to_list()) if len(part) else np.zeros((0, domains))
                total += (_rates(posteriors, residuals, step, floor) * part["tokens"].to_numpy()) @ posteriors
            yield pd.DataFrame({"domain": range(domains), "total": total})

        sums = used.mapInPandas(summed, "domain int, total double").groupBy("domain").agg(F.sum("total")).collect()
        return np.array([total for _, total in sorted(sums)] or [0.0] * domains)

    natural = expected()
    if natural.sum() > 0:
        wanted = share * (floor * natural / share).max() / natural.sum()
        reached = before = natural / natural.sum()
        while np.abs(reached - wanted).max() > tolerance * wanted.sum() and len(residuals) < steps:
            residuals.append(np.divide(reached - wanted, before, out=np.zeros(domains), where=before > 0))
            reached = expected() / natural.sum()

    @F.pandas_udf("double")
    def rated(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(_rates(np.stack(part.to_list()), residuals, step, floor) if len(part) else [], dtype=float)

    return placed.withColumn("rate", rated("posteriors"))


def _copies(text_key: str) -> F.Column:
    """The rate rounded up or down by a hash of the document, up with the chance of its fraction."""
    chance = F.pmod(text_key, F.lit(1 << 30)) / float(1 << 30)
    return F.floor(F.col("rate") + chance).cast("int")


def mix_documents(docs: DataFrame, model: SubwordModel, targets: list[float], floor: float = 1.0) -> DataFrame:
    """doc_id, tokens, posteriors, rate and copies of every row of `docs`.

    Expected totals of copies equal those of the rates, and reruns agree. Null
    and empty texts have no tokens and the posteriors of the classifier's bias.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    placed = domain_posteriors(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text"), model).drop("text")
    rated = fit_rates(materialize(placed, f"{folder}/placed"), targets, floor)
    return rated.withColumn("copies", _copies("text_key")).drop("text_key")


def repeat_documents(docs: DataFrame, model: SubwordModel, targets: list[float], floor: float = 1.0) -> DataFrame:
    """The rows of `docs`, each as often as its fitted rate says."""
    folder = run_dir(docs.sparkSession, "mixing")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), "text", F.xxhash64("doc_id", "text").alias("text_key"))
    placed = materialize(domain_posteriors(keyed, model).drop("text"), f"{folder}/placed")
    copies = fit_rates(placed, targets, floor).withColumn("copies", _copies("text_key"))
    return copies.where("copies > 0").select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
