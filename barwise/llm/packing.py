"""Packing tokenised documents into sequences of one length with little padding.

Documents longer than a sequence are first cut into full ones. What remains of
them, and all shorter documents, stay whole and are placed by best-fit
decreasing: the longest piece first, each into the open sequence with the least
room that still holds it. A segment tree over the room left finds that sequence
in logarithmic time. Pieces are packed in groups of bounded size, whatever
documents they come from, so packing spreads over the cluster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.tokens import PartEncoder, in_steps
from barwise.session import run_dir
from barwise.sources.tables import materialize


#: Runs that the tokenizer encodes apart from each other, in texts whose A-Z are in lower case. White space separates them,
#: and a run with other than ASCII characters is left whole up to the next white space, since these combine.
_RUNS = re.compile(rb"[^\s\x80-\xff]*[\x80-\xff]\S*|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9\x80-\xff]+")
WORD_END = "</w>"


def _is_one_word(run: bytes) -> bool:
    """True if the tokenizer surely takes a run as one word."""
    if run.isascii():
        return _RUNS.fullmatch(run) is not None
    text = run.decode()
    return text.isalpha() and text.lower().isalpha() and is_normalized("NFC", text)


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> PartEncoder:
    """An encoder by a tokenizer that lowers texts and marks the last token of each word with WORD_END.

    `vocabulary` is the content of its file. Its ids are those of the tokenizers
    library for whole texts. The tasks of a worker process share one encoder.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has its own task already
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(vocabulary)
    is_end = np.zeros(model.get_vocab_size(), dtype=bool)
    is_end[[i for token, i in model.get_vocab().items() if token.endswith(WORD_END)]] = True

    def split(text: str) -> list[bytes]:
        # The strings of special tokens count in their own case and inside words.
        return text.encode().split() if "<|" in text else _RUNS.findall(text.encode().lower())

    def encoded(texts: list[str]) -> list[list[int]]:
        return [found.ids for found in model.encode_batch_fast(texts, add_special_tokens=False)]

    def merge(parts: list[bytes]) -> Iterator[list[int]]:
        """Ids of each part; those that are surely one word are encoded as one text, which is faster."""
        for start in range(0, len(parts), 10_000):
            some = parts[start : start + 10_000]
            single = list(map(_is_one_word, some))
            (ids,) = encoded([b" ".join(compress(some, single)).decode()])
            stops = (np.flatnonzero(is_end[ids]) + 1).tolist()
            words = map(ids.__getitem__, map(slice, [0, *stops], stops))
            others = iter(encoded([part.decode() for part, alone in zip(some, single, strict=True) if not alone]))
            for alone in single:
                yield next(words if alone else others)

    return PartEncoder(split, merge, limit=144 << 20)


class OpenSequences:
    """Sequences with room left, in a segment tree over the room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._any = [False] * (2 * self._leaves)
        self._held: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, room: int, sequence: int) -> None:
        self._held[room].append(sequence)
        at = self._leaves + room
        while at and not self._any[at]:
            self._any[at] = True
            at >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least `need`; return its room and number."""
        at = self._leaves + need
        while not self._any[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self._leaves:
            at = 2 * at if self._any[2 * at] else 2 * at + 1
        room = at - self._leaves
        sequence = self._held[room].pop()
        while at and not (self._held[room] if at >= self._leaves else self._any[2 * at] or self._any[2 * at + 1]):
            self._any[at] = False
            at >>= 1
        return room, sequence


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece of at most `size` tokens, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened, n = OpenSequences(size), 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        room, number = opened.take_tightest(length) or (size, n)
        n += number == n
        sequence[at], offset[at] = number, size - room
        if room > length:
            opened.put(room - length, number)
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of pieces of at most `size` tokens; each text ends with `end_id`."""
    end = np.array([end_id], dtype="<u4").tobytes()
    columns = ["start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for step in in_steps(texts):
                row, out = [], []
                for i, ids in enumerate(encoder.encode(texts[step]), step.start):
                    ids += end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        row.append(i)
                        out.append((start // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in zip(*out, strict=True))], ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in columns))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 4096, end_id: int = 2, group_size: int = 50_000) -> DataFrame:
    """The pieces of `token_pieces` with sequence_id and offset, their place in a sequence of `size` tokens.

    Pieces of a sequence follow each other without gaps from offset 0. Null and
    empty texts are packed as `end_id` alone; rows without doc_id and repeated
    rows are packed like all others. An empty table gives no sequences.
    """
    folder = run_dir(docs.sparkSession, "packing")
    pieces = token_pieces(docs, vocabulary, size, end_id).withColumn("_row", F.monotonically_increasing_id())
    pieces = materialize(pieces, f"{folder}/pieces")
    groups = max(1, -(-pieces.count() // group_size))

    def packed(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), size)
        number = group["_group"][0].as_py()
        return group.drop_columns(["_row", "_group"]).append_column("sequence_id", pa.array(sequence + (number << 32))).append_column("offset", pa.array(offset))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "_row")
    dealt = pieces.withColumn("_group", F.pmod("_row", F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, f"{schema}, sequence_id long, offset long")
