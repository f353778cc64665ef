"""Toxicity grades of documents by cumulative-link ordinal regression.

Sparse text features (whole words and word beginnings) share one weight each
across all severity thresholds: P(grade <= k) = sigmoid(threshold_k - w.x). The
expected severity of a document is the sum of its chances to reach each grade.
Word beginnings let the model know an insult by its stem whatever its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.hashing import Batch, batches

PREFIX_BYTES = (3, 4, 5, 6, 7)


def _features(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, and the text each stands in."""
    words, offsets = batch.words()
    beginnings, text = batch.prefixes(PREFIX_BYTES)
    return np.concatenate([words ^ np.uint64(1), beginnings]), np.concatenate([np.repeat(np.arange(batch.n), np.diff(offsets)), text])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the known features (sorted by hash) and the rising thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature and log(1 + count) of every known feature that a text holds."""
        found, start, known = [], 0, np.zeros(1 << 20, dtype=bool)
        known[self.features >> np.uint64(44)] = True
        for batch in batches(texts):
            hashes, text = _features(batch)
            maybe = known[hashes >> np.uint64(44)]
            hashes, text = hashes[maybe], text[maybe]
            at = np.searchsorted(self.features, hashes)
            hit = np.append(self.features, 0)[at] == hashes if len(self.features) else np.zeros(0, dtype=bool)
            found.append((text[hit] + start) * max(len(self.features), 1) + at[hit])
            start += batch.n
        keys, n = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *found]), return_counts=True)
        return *np.divmod(keys, max(len(self.features), 1)), np.log1p(n)

    def grade_chances(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the chances that its grade is at least 1, 2, and so on."""
        text, feature, value = self.counts(texts)
        margin = np.bincount(text, self.weights[feature] * value, len(texts))
        return _sigmoid(margin[:, None] - self.thresholds)


def _telling_features(texts: list[str], toxic: np.ndarray, least: int, ratio: float) -> np.ndarray:
    """Features that at least `least` toxic texts hold, `ratio` times as often as others do."""

    def spread(part: list[str]) -> Iterator[np.ndarray]:
        for batch in batches(part):
            hashes, text = _features(batch)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            yield hashes[np.append(True, (np.diff(hashes) != 0) | (np.diff(text) != 0))[: len(hashes)]]

    bad = [t for t, flag in zip(texts, toxic, strict=True) if flag]
    good = [t for t, flag in zip(texts, toxic, strict=True) if not flag]
    hashes, held = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *spread(bad)]), return_counts=True)
    hashes, held = hashes[held >= least], held[held >= least]
    clean = np.zeros(len(hashes) + 1, dtype=np.int64)
    for found in spread(good):
        at = np.searchsorted(hashes, found)
        clean += np.bincount(at[np.append(hashes, 0)[at] == found], minlength=len(clean))
    return hashes[(held + 0.5) / (len(bad) + 1) > ratio * (clean[:-1] + 0.5) / (len(good) + 1)]


def fit_severity(texts: list[str], toxic: np.ndarray, steps: int = 400, penalty: float = 1e-4, least: int = 5, ratio: float = 5.0) -> SeverityModel:
    """Fit grades 0 (clean), 1 (toxic) and 2 (toxic with many toxic expressions) on labelled texts.

    Labels only say whether a text is toxic. The grade of a toxic text follows
    from how often it uses expressions that mark toxic texts: above the median
    of the toxic texts it is 2. With no toxic text every severity is near 0.
    """
    toxic = np.asarray(toxic, dtype=bool)
    model = SeverityModel(_telling_features(texts, toxic, least, ratio), np.zeros(0), np.zeros(2))
    text, feature, value = model.counts(texts)
    used = np.bincount(text, np.expm1(value), len(texts))
    grade = toxic + (toxic & (used > np.median(used[toxic]) if toxic.any() else toxic)).astype(np.int64)

    size = len(model.features)
    parameters = np.concatenate([np.zeros(size), [2.0, 1.0]])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = np.arange(len(texts))
    for step in range(1, steps + 1):
        weights, first, gap = parameters[:size], parameters[size], np.exp(parameters[size + 1])
        margin = np.bincount(text, weights[feature] * value, len(texts))
        below = np.column_stack([np.zeros(len(texts)), _sigmoid(first - margin), _sigmoid(first + gap - margin), np.ones(len(texts))])
        low, high = below[rows, grade], below[rows, grade + 1]
        chance = np.maximum(high - low, 1e-12)
        push = 1 - low - high  # change of the loss with the margin
        density = below * (1 - below)
        pull = [((grade == k) * density[:, k] - (grade == k - 1) * density[:, k]) / chance for k in (1, 2)]
        slope = np.concatenate([
            np.bincount(feature, push[text] * value, size) / len(rows) + penalty * weights,
            [np.mean(pull[0] + pull[1]), np.mean(pull[1]) * gap],
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        parameters -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    first, gap = parameters[size], np.exp(parameters[size + 1])
    return SeverityModel(model.features, parameters[:size], np.array([first, first + gap]))


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """`docs` with columns severity (expected grade, 0 to 2) and toxic (grade 1 or more is likelier than not).

    Null and empty texts have no features and get the severity of a text without
    any toxic expression. Repeated rows keep their places; columns of these two
    names in `docs` are replaced.
    """

    @F.pandas_udf("severity double, likely boolean")
    def graded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            chances = model.grade_chances(texts.tolist())
            yield pd.DataFrame({"severity": chances.sum(axis=1), "likely": chances[:, 0] > 0.5})

    kept = [docs[c] for c in docs.columns if c.lower() not in ("severity", "toxic")]
    scored = docs.select(*kept, graded("text").alias("_graded"))
    return scored.select(*[c for c in scored.columns if c != "_graded"], F.col("_graded.severity").alias("severity"), F.col("_graded.likely").alias("toxic"))
