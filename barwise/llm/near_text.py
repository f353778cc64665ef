"""Similarity join of documents on the Jaccard similarity of their word shingles.

Texts with the same shingles form one class and are compared once. MinHash bands
bring together classes that may be similar; the bands are set so that a pair at
the threshold is missed with a chance of about one in ten million. Inside a
group, MinHash values are compared a few at a time. A pair is dropped as soon as
the posterior chance of its similarity reaching the threshold falls below a
tolerance. All remaining pairs are verified on their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.hashing import batches, mix, shingles
from barwise.llm.links import components, link_summary, linked_classes, paired_parts
from barwise.session import run_dir
from barwise.sources.tables import materialize

BANDS, ROWS = 40, 5
_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_MASKS = np.random.default_rng(12).integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for batch in batches(texts):
        hashes, offsets = shingles(*batch.words(), size)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            yield np.unique(hashes[start:end])


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash values for each set; an empty set has the largest value everywhere."""
    out = np.full((len(sets), BANDS * ROWS), np.iinfo(np.uint32).max, dtype=np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        values = np.concatenate([sets[i] for i in filled]) >> np.uint64(32)
        values = values.astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
            out[filled, k] = np.minimum.reduceat((values ^ mask) * factor, starts)
    return out


@cache
def least_matches(threshold: float, tolerance: float, step: int) -> list[tuple[int, int]]:
    """After how many compared values a pair needs how many matches.

    With a uniform prior, the chance that the similarity reaches t after m
    matches in n is that of at most m successes in n + 1 trials of chance t.
    """
    out = []
    for n in range(step, BANDS * ROWS + 1, step):
        total, m = 0.0, 0
        while m <= n:
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                break
            m += 1
        out.append((n, m))
    return out


def similar_pairs(sets: list[np.ndarray], parts: np.ndarray, threshold: float, tolerance: float = 1e-9, step: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of sets whose Jaccard similarity is at least `threshold`.

    If `parts` holds two values, only pairs across them are compared.
    """
    signs = np.ascontiguousarray(minhashes(sets).T)
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, dtype=np.int64)
    ends = np.cumsum(sizes)
    present = np.zeros(ids.max(initial=-1) + 1, dtype=bool)
    needed, across = least_matches(threshold, tolerance, step), len(np.unique(parts)) > 1
    left, right = [], []
    for i in range(len(sets)):
        other = np.arange(i + 1, len(sets))
        if across:
            other = other[parts[other] != parts[i]]
        other = other[np.minimum(sizes[other], sizes[i]) >= threshold * np.maximum(sizes[other], sizes[i])]
        matches = np.zeros(len(other), dtype=np.int64)
        for n, least in needed:
            matches += (signs[n - step : n, other] == signs[n - step : n, i, None]).sum(axis=0)
            likely = matches >= least
            other, matches = other[likely], matches[likely]
        if len(other):
            own = ids[ends[i] - sizes[i] : ends[i]]
            present[own] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            theirs = np.repeat(ends[other] - sizes[other] - starts, sizes[other]) + np.arange(sizes[other].sum())
            common = np.add.reduceat(present[ids[theirs]].astype(np.int64), starts)
            present[own] = False
            other = other[common >= threshold * (sizes[i] + sizes[other] - common) - 1e-9]
            left.append(np.full(len(other), i))
            right.append(other)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def join_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, part_size: int = 500) -> DataFrame:
    """One row per row of `docs`: doc_id, class_id, n_links and kept.

    n_links counts the other documents with a similarity of at least `threshold`.
    class_id is the smallest doc_id that can be reached by such links, and kept
    marks the one row that stands for its class. Texts are compared in lower
    case; a text shorter than `words` is one shingle. Null, empty and blank texts
    and rows without doc_id link with nothing. Rows that repeat a doc_id with an
    equal text count as further copies, of which one is kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-text")

    @F.pandas_udf("key binary, bands array<long>")
    def sketched(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            keys, bands, texts = [], [], texts.tolist()
            for start in range(0, len(texts), 200):
                sets = list(shingle_sets(texts[start : start + 200], words))
                values = minhashes(sets).reshape(-1, BANDS, ROWS).astype(np.uint64)
                total = np.arange(BANDS, dtype=np.uint64)[None]
                for row in range(ROWS):
                    total = mix(total + values[:, :, row])
                bands += list(total.view(np.int64))
                keys += [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pd.DataFrame({"key": keys, "bands": bands})

    sketch = docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.key", "s.bands")
    sketch = materialize(sketch.withColumn("row", F.monotonically_increasing_id()), f"{folder}/sketch")
    usable = sketch.where("doc_id is not null and key is not null")
    classes = materialize(usable.groupBy("key").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), f"{folder}/classes")
    classes = classes.select("key", F.col("first.row").alias("node"), F.col("first.doc_id").alias("first_id"), "copies", "bands")

    banded = classes.select("node", F.posexplode("bands").alias("band", "value"))
    least = banded.groupBy("band", "value").agg(F.min("node").alias("root"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = components(banded.join(least, ["band", "value"]).select("node", "root"), f"{folder}/candidates")

    members = near.join(classes.drop("bands"), "node").select("component", "node", "copies", "key", F.col("first_id").alias("doc_id"))
    found = docs.select("doc_id", "text").join(members, "doc_id")

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(group["text"].tolist(), words))
        # A doc_id may stand for several texts: only the text of the class counts, once.
        own = np.array([blake2b(s.tobytes(), digest_size=16).digest() == key for s, key in zip(sets, group["key"], strict=True)])
        own &= ~group["node"].where(own).duplicated().to_numpy()
        group, sets = group[own], [s for s, ok in zip(sets, own, strict=True) if ok]
        pairs = similar_pairs(sets, group["part"].to_numpy(), threshold)
        return link_summary(group["node"].to_numpy(), group["copies"].to_numpy(), *pairs)

    parts = paired_parts(found, ["component"], "node", part_size)
    links = parts.groupBy("component", "left_part", "right_part").applyInPandas(linked, "node long, links long, root long")
    links = materialize(links, f"{folder}/links")
    grouped = linked_classes(classes.drop("bands"), links, f"{folder}/components")
    result = sketch.withColumn("key", F.when(F.col("doc_id").isNotNull(), F.col("key"))).join(grouped, "key", "left")
    return result.select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce(F.col("row") == F.col("head_row"), F.lit(True)).alias("kept")
    )
