"""Aligning the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes. Where tokens of both end at the same
byte, a group ends; inside a group every overlap of two tokens is a link. Groups
and links follow from merging the two rising lists of token ends. The merge is
cut along its diagonals: binary searches find where it stands after every so
many steps, so all pieces are of equal work, however the tokens lie, and each is
merged on its own. Group ends of all pieces together give the groups, also those
that lie across pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tokens import Decoder, Encoder, in_steps
from barwise.session import run_dir
from barwise.sources.tables import materialize

#: Merge steps of one piece.
PIECE = 65_536


def byte_level_tokens(vocabulary: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level tokenizer file, in which a printable character stands for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in json.loads(vocabulary)["model"]["vocab"].items()}


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes behind each id of a sentencepiece model with byte pieces."""
    out = {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            out[i] = bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            out[i] = piece.replace("▁", " ").encode()
    return out


def merge_cuts(left: np.ndarray, right: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each rising list come first after 0, `piece`, 2 * `piece`... steps of their merge, and at its end.

    Of equal values, that of `left` comes first.
    """
    steps = np.append(np.arange(0, len(left) + len(right), piece), len(left) + len(right))
    low, high = np.maximum(steps - len(right), 0), np.minimum(steps, len(left))
    while (active := low < high).any():
        middle = (low + high) // 2
        earlier = active.copy()
        earlier[active] = left[middle[active]] <= right[steps[active] - middle[active] - 1]
        low = np.where(earlier, middle + 1, low)
        high = np.where(active & ~earlier, middle, high)
    return low, steps - low


def overlaps(left: np.ndarray, right: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the tokens of every link, and how many tokens of each side end with each group.

    `left` and `right` are the rising ends of two token sequences with a common last end.
    """
    links, ends = [], []
    cuts = np.column_stack(merge_cuts(left, right, piece))
    for (i, j), (i_end, j_end) in zip(cuts[:-1], cuts[1:], strict=True):
        a, b = left[i:i_end], right[j:j_end]
        # The byte before an end links the token that ends there with the one over it.
        links.append((np.arange(i, i_end), j + np.searchsorted(b, a)))
        over = i + np.searchsorted(a, b, side="right")
        both = (over > 0) & (left[over - 1] == b)
        links.append((over[~both], np.arange(j, j_end)[~both]))
        ends.append((over[both], np.arange(j + 1, j_end + 1)[both]))
    none = np.zeros(0, dtype=np.int64)
    (a, b), (a_ends, b_ends) = (map(np.concatenate, zip((none, none), *found, strict=True)) for found in (links, ends))
    return a, b, a_ends, b_ends


class Aligner:
    """Aligns the tokens of texts, each after one space, by a byte-level and by a sentencepiece tokenizer."""

    COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, tokens_a: dict[bytes, int], model_b: bytes):
        self._encoder = Encoder(tokens_a)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        bytes_a, bytes_b = {i: token for token, i in tokens_a.items()}, piece_tokens(self._model)
        self._a, self._b = Decoder(bytes_a), Decoder(bytes_b)
        self._names = Decoder({i: b"%d," % i for i in range(max(*bytes_a, *bytes_b) + 1)})

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and group digest of each text; then text, pair of ids and number of links of every linked pair."""
        n = len(texts)
        spaced = [" " + text if text else "" for text in texts]
        a = [np.frombuffer(ids, dtype="<u4").astype(np.int64) for ids in self._encoder.encode(spaced)]
        b = [np.array(ids, dtype=np.int64) for ids in self._model.encode([text or "" for text in texts], num_threads=1)]
        for i, text in enumerate(spaced):
            raw = text.encode()
            if self._a.gather(a[i]).tobytes() != raw or self._b.gather(b[i]).tobytes() != raw:
                a[i] = b[i] = np.zeros(0, dtype=np.int64)
        counts = {"n_a": np.array([len(x) for x in a], dtype=np.int64), "n_b": np.array([len(x) for x in b], dtype=np.int64)}
        none = np.zeros(0, dtype=np.int64)
        a, b = np.concatenate([none, *a]), np.concatenate([none, *b])
        text_a = np.repeat(np.arange(n), counts["n_a"])

        left, right, a_ends, b_ends = overlaps(np.cumsum(self._a.sizes[a]), np.cumsum(self._b.sizes[b]))
        counts["n_groups"] = np.bincount(text_a[a_ends - 1], minlength=n)
        counts["n_links"] = np.bincount(text_a[left], minlength=n)
        key, times = np.unique(text_a[left] << 40 | a[left] << 20 | b[right], return_counts=True)

        names, stops = self._listed(a, b, a_ends, b_ends), np.cumsum(counts["n_a"] + counts["n_b"])
        widths = np.append(0, np.cumsum(self._names.sizes[self._order(a, b, a_ends, b_ends)]))
        digests = [sha256(names[widths[stop - size] : widths[stop] - 1]).hexdigest() if size else "" for stop, size in zip(stops, counts["n_a"] + counts["n_b"], strict=True)]
        return counts, digests, key >> 40, key & ((1 << 40) - 1), times

    @staticmethod
    def _order(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
        """The ids of each group, those of a before those of b."""
        out = np.empty(len(a) + len(b), dtype=np.int64)
        out[np.arange(len(a)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))] = a
        out[np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = b
        return out

    def _listed(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> bytes:
        """The ids of `_order` in decimal: a bar follows the last of a in each group, a semicolon the last of b."""
        order = self._order(a, b, a_ends, b_ends)
        names, stops = self._names.gather(order), np.cumsum(self._names.sizes[order])
        names[stops[a_ends + np.append(0, b_ends[:-1]) - 1] - 1] = ord("|")
        names[stops[a_ends + b_ends - 1] - 1] = ord(";")
        return names.tobytes()


def aligned_texts(docs: DataFrame, vocabulary_a: str, model_b: bytes) -> DataFrame:
    """`docs` without text, with the counts and the group digest of each row and arrays of its linked pairs and their links."""
    tokens_a, kept = byte_level_tokens(vocabulary_a), [c for c in docs.columns if c != "text"]
    columns = [*kept, *Aligner.COLUMNS, "groups_sha256", "pairs", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokens_a, model_b)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for step in in_steps(texts):
                counts, digests, text, pairs, times = aligner.align(texts[step])
                offsets = pa.array(np.searchsorted(text, np.arange(step.stop - step.start + 1)), pa.int32())
                same = batch.slice(step.start, step.stop - step.start)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([*(same[c] for c in kept), *(pa.array(counts[c]) for c in Aligner.COLUMNS), pa.array(digests, pa.string()), *lists], columns)

    schema = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept]
    schema += [f"{c} long" for c in Aligner.COLUMNS] + ["groups_sha256 string", "pairs array<long>", "times array<long>"]
    return docs.mapInArrow(aligned, ", ".join(schema))


def align_tokens(docs: DataFrame, vocabulary_a: str, model_b: bytes, slice_pairs: int = 2_000_000) -> DataFrame:
    """One row per row of `docs` (doc_id, text) on how the tokens of tokenizers A and B lie over each other.

    n_a and n_b count tokens, n_groups the groups, n_links the overlaps. The
    count of a pair of ids is the number of its links in all of `docs`;
    count_sum adds it up over the links of a text, and n_best counts the links
    whose A id is the commonest partner of their B id, ties included.
    groups_sha256 is a digest of the groups written out. Null and empty texts,
    and texts that either tokenizer changes, have no tokens, zeros and an empty
    digest. Repeated rows count as often as they occur.

    Counts of pairs are looked up in slices of at most about `slice_pairs`
    pairs, each small enough to send to all executors, however many there are.
    """
    folder = run_dir(docs.sparkSession, "alignment")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    aligned = materialize(aligned_texts(rows, vocabulary_a, model_b), f"{folder}/aligned")
    single = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counted = single.groupBy("pair").agg(F.sum("times").alias("n"))
    partner = F.col("pair").bitwiseAND((1 << 20) - 1)
    counted = materialize(counted, f"{folder}/pairs")
    best = counted.groupBy(partner.alias("b")).agg(F.max("n").alias("most"))
    scored = counted.join(best, partner == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    scored = materialize(scored, f"{folder}/scored")

    slices = max(1, -(-scored.count() // slice_pairs))
    parts = [single.join(F.broadcast(scored.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k)), "pair") for k in range(slices)]
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")]
    totals = reduce(DataFrame.unionByName, parts).groupBy("row").agg(*sums)
    out = aligned.drop("pairs", "times").join(totals, "row", "left").fillna(0, ["n_best", "count_sum"])
    return out.select("doc_id", *Aligner.COLUMNS, "n_best", "count_sum", "groups_sha256")
