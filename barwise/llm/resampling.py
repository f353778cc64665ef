"""Importance resampling: draw the documents whose words look most like those of a target set.

Features are runs of one to three words, hashed to buckets. How much commoner a
bucket is in the target than in the corpus is its gain; a document's weight is
the sum of its gains, and noise from a hash of its id makes the draw random but
repeatable. Lines cut texts into segments: many documents share lines, so the
features of a distinct line are computed once and counted as often as the line
occurs. Features that cross from one line into the next are added separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources.tables import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
#: Bytes of texts handled at once; a longer text is handled alone.
BATCH_BYTES = 1 << 20
#: A-Z in lower case; digits, small letters and all bytes of other characters stay; the rest separates words.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _zero_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """What 0 to 63, and 64, 128, 256... zero bytes make of each byte of a CRC-32."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> np.uint32(1)) ^ np.where(one & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    places = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * np.uint32(8))[:, None]
    few = [places]
    for _ in range(64):
        few.append((few[-1] >> np.uint32(8)) ^ one[few[-1] & np.uint32(255)])
    many = [few[64]]
    for _ in range(32):
        many.append(_apply(many[-1][None], np.zeros(1, dtype=np.int64), many[-1]))
    return np.stack(few[:64]), np.stack(many)


def _apply(tables: np.ndarray, which: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Each CRC after the zero bytes that its row of the tables stands for."""
    out, flat, start = np.zeros_like(crc), tables.ravel(), which * 1024
    for place in range(4):
        out ^= flat.take(start + place * 256 + ((crc >> np.uint32(8 * place)) & np.uint32(255)))
    return out


_FEW, _MANY = _zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from the CRC-32 of both parts and the size of the second."""
    out, rest = _apply(_FEW, right_sizes & 63, left), right_sizes >> 6
    for power in range(int(rest.max(initial=0)).bit_length()):
        odd = np.flatnonzero(rest >> power & 1)
        out[odd] = _apply(_MANY, np.full(len(odd), power), out[odd])
    return out ^ right


class Segments:
    """The distinct lines of some texts, their words, and where each text uses them."""

    def __init__(self, texts: list[bytes | None]):
        lines = [(text or b"").split(b"\n") for text in texts]
        number = {line: i for i, line in enumerate(dict.fromkeys(chain.from_iterable(lines)))}
        #: The distinct line and the text of every line in order.
        self.used = np.fromiter(map(number.__getitem__, chain.from_iterable(lines)), np.int64)
        self.text = np.repeat(np.arange(len(texts)), [len(x) for x in lines])
        self.n_texts, self.n_lines = len(texts), len(number)

        words = [line.translate(_CLEAN).split() for line in number]
        self._counts = np.array([len(x) for x in words], dtype=np.int64)
        self._starts = np.cumsum(self._counts) - self._counts
        known = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
        self._word = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64)
        self._crc = np.fromiter(map(crc32, known), np.uint32, len(known))
        self._spaced = np.fromiter((crc32(b" ", crc32(word)) for word in known), np.uint32, len(known))
        self._size = np.fromiter(map(len, known), np.int64, len(known))

    def _buckets(self, words: np.ndarray, length: int) -> np.ndarray:
        """The bucket of each row of word numbers, a run of `length` words."""
        crc = self._crc[words[:, 0]] if length == 1 else self._spaced[words[:, 0]]
        for at in range(1, length):
            last = at == length - 1
            part, extra = (self._crc, 0) if last else (self._spaced, 1)
            crc = joined_crc(crc, part[words[:, at]], self._size[words[:, at]] + extra)
        return (crc % np.uint32(BUCKETS)).astype(np.int64)

    def inside(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct line and bucket of every feature within a line, one array for each length of runs."""
        line = np.repeat(np.arange(self.n_lines), self._counts)
        for length in range(1, LONGEST_RUN + 1):
            first = np.arange(max(len(line) - length + 1, 0))
            first = first[line[first] == line[first + length - 1]]
            yield line[first], self._buckets(self._word[first[:, None] + np.arange(length)], length)

    def across(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text and bucket of every feature that begins in one line of a text and ends in a later one."""
        counts = self._counts[self.used]
        place = np.repeat(np.arange(len(self.used)), counts)
        word = self._word[np.repeat(self._starts[self.used] - np.cumsum(counts) + counts, counts) + np.arange(len(place))]
        for length in range(2, LONGEST_RUN + 1):
            first = np.flatnonzero(place[: len(place) - length + 1] != place[length - 1 :])
            first = first[self.text[place[first]] == self.text[place[first + length - 1]]]
            yield self.text[place[first]], self._buckets(word[first[:, None] + np.arange(length)], length)

    def weights(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of features of every text, and the sum of their gains."""
        count, total = np.zeros(self.n_lines), np.zeros(self.n_lines)
        for line, bucket in self.inside():
            count += np.bincount(line, minlength=self.n_lines)
            total += np.bincount(line, gains[bucket], self.n_lines)
        count, total = (np.bincount(self.text, x[self.used], self.n_texts) for x in (count, total))
        for text, bucket in self.across():
            count += np.bincount(text, minlength=self.n_texts)
            total += np.bincount(text, gains[bucket], self.n_texts)
        return count.astype(np.int64), total.astype(np.int64)


def _in_batches(texts: list[bytes | None]) -> Iterator[slice]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or b"") > BATCH_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or b"")
    if start < len(texts):
        yield slice(start, len(texts))


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch], lines: bool) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            texts, times = batch["text"].to_pylist(), batch["times"].to_numpy()
            for some in _in_batches(texts):
                found = Segments(texts[some])
                for at, bucket in found.inside() if lines else found.across():
                    total += np.bincount(bucket, times[some][at], BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total.astype(np.int64))], ["bucket", "n"])

    text = F.col("text").cast("binary").alias("text")
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("times"))
    within = lines.select(text, "times").mapInArrow(lambda b: counted(b, True), "bucket long, n long")
    broken = docs.where(F.contains("text", F.lit("\n"))).select(text, F.lit(1).cast("long").alias("times"))
    across = broken.mapInArrow(lambda b: counted(b, False), "bucket long, n long")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in within.unionByName(across).groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(target share / corpus share)) of every bucket, with one more feature in each."""
    corpus_total, target_total = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * corpus_total / ((s + 1.0) * target_total))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of `docs` (doc_id, text).

    Of the documents with at least `least_words` words, `percent` in a hundred
    are drawn and ranked 1, 2, 3... by falling score, ties by rising doc_id; the
    rank of all others is null. `target` (text) holds the wanted kind of texts.
    Null and empty texts have no features, a weight of 0 and no rank. Rows
    without doc_id share one noise value and come last among ties; repeated rows
    count as often as they occur. Either table may be empty.
    """
    folder = run_dir(docs.sparkSession, "resampling")
    gains = bucket_gains(feature_counts(docs), feature_counts(target))

    @F.pandas_udf("n_features long, weight long")
    def weighed(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part.tolist()
            found = [Segments(texts[some]).weights(gains) for some in _in_batches(texts)]
            yield pd.DataFrame({name: np.concatenate([np.zeros(0, dtype=np.int64), *[x[i] for x in found]]) for i, name in enumerate(("n_features", "weight"))})

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / float(1 << 32))))
    rows = docs.select("doc_id", weighed(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"))
    # A text of n words, 3 or more, has n + (n - 1) + (n - 2) features.
    able = F.col("n_features") >= LONGEST_RUN * (least_words - 1)
    rows = materialize(rows.withColumn("able", able), f"{folder}/scored")
    drawn = rows.where("able").count() * percent // 100

    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranges = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), f"{folder}/ranges")
    sizes = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    placed = ranges.join(F.broadcast(before), "part").withColumn("rank", place)
    rank = F.when(F.col("able") & (F.col("rank") <= drawn), F.col("rank"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
