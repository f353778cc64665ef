"""Text quality by supervised subword embeddings.

Words and byte n-grams are hashed to learned vectors; a document is the average
of its vectors, and a softmax layer on top gives the class chances. Because both
steps are linear, a trained model folds into one score per hashed feature, so
scoring whole documents needs no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.hashing import Batch, batches


@dataclass(frozen=True)
class SubwordModel:
    """Score of every hashed feature for each class, and the sizes of byte n-grams beside words."""

    scores: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...]

    def chances(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each class for each text; a text without features has the bias alone."""
        out = []
        bits = int(self.scores.shape[0]).bit_length() - 1
        for batch in batches(texts, lower=False):
            total, count = np.zeros((batch.n, len(self.bias))), np.zeros(batch.n)
            for hashes, offsets in _features(batch, self.sizes):
                n = np.diff(offsets)
                count += n
                at = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                for k in range(len(self.bias)):
                    sums = np.concatenate([[0.0], np.cumsum(self.scores[at, k], dtype=np.float64)])
                    total[:, k] += sums[offsets[1:]] - sums[offsets[:-1]]
            out.append(total / np.maximum(count, 1)[:, None] + self.bias)
        return _softmax(np.concatenate([np.zeros((0, len(self.bias))), *out]))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=1, keepdims=True)


def _features(batch: Batch, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of words, of byte n-grams and of immediate repeats, each with the offsets of the texts.

    All repeats of a word right after itself share one hash, whatever the word.
    """
    words, offsets = batch.words()
    yield words, offsets
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    again = again[~np.isin(again, offsets)]
    yield np.full(len(again), 1 << 63, dtype=np.uint64), np.searchsorted(again, offsets)
    for size in sizes:
        yield batch.ngrams(size)


def fit_subwords(
    texts: list[str], classes: np.ndarray, n_classes: int, sizes: tuple[int, ...] = (3, 4), bits: int = 18, dimension: int = 8, epochs: int = 5, rate: float = 0.2, seed: int = 7
) -> SubwordModel:
    """Train vectors of `dimension` numbers for 2**bits hashed features by stochastic gradient descent.

    Each step takes one document. Step sizes shrink with a feature's past
    gradients, since most features are rare. Without texts every class is
    equally likely.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << bits, dimension))
    layer, bias = rng.normal(0, 0.5, (dimension, n_classes)), np.zeros(n_classes)
    vector_past, layer_past, bias_past = np.full(1 << bits, 1e-8), np.full(layer.shape, 1e-8), np.full(n_classes, 1e-8)

    held = []
    for batch in batches(texts, lower=False):
        found = [(hashes >> np.uint64(64 - bits), offsets) for hashes, offsets in _features(batch, sizes)]
        for i in range(batch.n):
            feature, times = np.unique(np.concatenate([at[o[i] : o[i + 1]] for at, o in found]), return_counts=True)
            held.append((feature.astype(np.int64), (times / max(times.sum(), 1))[:, None]))

    for _ in range(epochs):
        for i in rng.permutation(len(held)):
            feature, share = held[i]
            mean = (vectors[feature] * share).sum(axis=0)
            error = _softmax((mean @ layer + bias)[None])[0]
            error[classes[i]] -= 1
            change, slope = share * (layer @ error), np.outer(mean, error)
            vector_past[feature] += (change**2).mean(axis=1)
            layer_past += slope**2
            bias_past += error**2
            vectors[feature] -= rate * change / np.sqrt(vector_past[feature])[:, None]
            layer -= rate * slope / np.sqrt(layer_past)
            bias -= rate * error / np.sqrt(bias_past)
    return SubwordModel((vectors @ layer).astype(np.float32), bias, sizes)


def score_quality(docs: DataFrame, model: SubwordModel, threshold: float = 0.3) -> DataFrame:
    """`docs` with score, the chance of class 1, and predicted, 1 where it reaches `threshold`.

    Null and empty texts get the score of the bias. Repeated rows keep their
    places; columns of these two names in `docs` are replaced.
    """

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.chances(texts.tolist())[:, 1])

    kept = [docs[c] for c in docs.columns if c.lower() not in ("score", "predicted")]
    return docs.select(*kept, scored("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
