"""Byte-level BPE token ids of texts, and the texts back from the ids.

The vocabulary is a file of ranked byte strings. It is turned into a
sentencepiece BPE model without any training: every byte becomes one character,
a piece's score is its negative rank, and normalisation is off, so merging by
best score equals merging by lowest rank. Its merge queue keeps very long runs
without a gap fast. Words repeat, so each task keeps the ids of recent ones.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate, chain, filterfalse

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The character that stands for each byte: 256 letters without special meaning to the model.
BYTE_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """The vocabulary from lines of a base64 byte string and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length-delimited value."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; missing ranks are filled with unused pieces."""
    tokens = {rank: token for token, rank in ranks.items()}
    size = max(tokens) + 1
    pieces = [
        _field(1, tokens[rank].decode("latin-1").translate(BYTE_CHARACTERS).encode()) + _field(2, float(-rank))
        if rank in tokens
        else _field(1, b"<unused %d>" % rank) + _field(2, 0.0) + _field(3, 5)
        for rank in range(size)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, size + 1) + _field(40, size)
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class PartEncoder:
    """Ids of texts from the ids of their parts, as bytes of little-endian unsigned 32-bit integers.

    `split` cuts a text into parts that never merge with each other; `merge`
    gives the ids of each of some parts. Parts repeat, so the ids of recent ones
    are remembered in about `limit` bytes.
    """

    #: Bytes that a remembered part takes beside its characters and ids.
    ENTRY = 150

    def __init__(self, split: Callable[[str], list], merge: Callable[[list], Iterable[Sequence[int]]], limit: int = 48 << 20):
        self._split, self._merge, self._limit = split, merge, limit
        self._known: dict[str | bytes, bytes] = {}
        self._held = 0

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        split = [self._split(text or "") for text in texts]
        if self._held > self._limit:
            self._known, self._held = {}, 0
        new = list(set(filterfalse(self._known.__contains__, chain.from_iterable(split))))
        for part, ids in zip(new, self._merge(new), strict=True):
            self._known[part] = array("I", ids).tobytes()
            self._held += self.ENTRY + len(part) + 4 * len(ids)
        return [b"".join(map(self._known.__getitem__, parts)) for parts in split]


class Encoder(PartEncoder):
    """The ids of a ranked vocabulary, merged by the sentencepiece model made from it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        super().__init__(regex.compile(pattern).findall, self._merged)

    def _merged(self, parts: list[str]) -> Iterator[Sequence[int]]:
        """Ids of parts of text; one that is a token itself is taken whole."""
        raw = [part.encode() for part in parts]
        mapped = b"".join(raw).decode("latin-1").translate(BYTE_CHARACTERS)
        merged = self._model.encode([mapped[end - len(r) : end] for r, end in zip(raw, accumulate(map(len, raw)), strict=True)], num_threads=1)
        for r, ids in zip(raw, merged, strict=True):
            whole = self._ranks.get(r)
            yield ids if whole is None else [whole]


class Decoder:
    """Bytes behind ids, by the inverse of the vocabulary laid end to end."""

    def __init__(self, tokens: dict[int, bytes]):
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._bytes = np.frombuffer(b"".join(parts), dtype=np.uint8)
        #: The number of bytes behind each id.
        self.sizes = np.array([len(p) for p in parts])
        self._starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: bytes) -> bytes:
        return self.gather(np.frombuffer(ids, dtype="<u4")).tobytes()

    def gather(self, ids: np.ndarray) -> np.ndarray:
        """The bytes as an array."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[ids] - ends + sizes, sizes)
        return self._bytes[at + np.arange(len(at))]


#: Characters of texts that a worker encodes before it hands results on.
STEP_CHARACTERS = 500_000


def in_steps(texts: Sequence[str | None], limit: int = STEP_CHARACTERS) -> Iterator[slice]:
    """Slices of the texts with at most `limit` characters, or with one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text or "") > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def token_ids(text: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a text as bytes of little-endian unsigned 32-bit integers; none for null and empty texts."""

    @F.pandas_udf("binary")
    def encoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks)
        for texts in parts:
            some = texts.tolist()
            yield pd.Series([ids for step in in_steps(some) for ids in encoder.encode(some[step])], dtype=object)

    return encoded(text)


def token_bytes(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The UTF-8 bytes that the ids of `token_ids` stand for."""

    @F.pandas_udf("binary")
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder({rank: token for token, rank in ranks.items()})
        for some in parts:
            yield pd.Series([decoder.decode(ids) for ids in some], dtype=object)

    return decoded(ids)


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """n_tokens, ids_sha256 and decoded_sha256 of a text: it is encoded, and its ids are decoded again.

    Only counts and digests leave the worker, so its memory holds the ids and
    bytes of one step of texts. Null and empty texts have no tokens.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def coded(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = Encoder(ranks), Decoder({rank: token for token, rank in ranks.items()})
        for texts in parts:
            some, out = texts.tolist(), []
            for step in in_steps(some):
                out += [(len(ids) // 4, sha256(ids).hexdigest(), sha256(decoder.decode(ids)).hexdigest()) for ids in encoder.encode(some[step])]
            yield pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return coded(text)
