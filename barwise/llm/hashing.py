"""Word and n-gram hashes of many texts at once, as numpy arrays.

A batch of texts is laid out as one byte buffer. Prefix sums of a polynomial
hash give the hash of any slice of the buffer by one subtraction, so words,
word shingles and character n-grams need no Python loop per word. All hashes
are 64-bit and end in a mixing step, so any of their bits can pick a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = 0xD6E8FEB86659FD93
#: True for the bytes that separate words: ASCII white space and control characters.
_SEPARATOR = np.arange(256) <= 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


class Batch:
    """The bytes of some texts in one buffer, each text followed by one space.

    Nulls count as empty texts. `starts` and `ends` bound each text.
    """

    def __init__(self, texts: Iterable[str | None], lower: bool = True):
        parts = [((t or "").lower() if lower else (t or "")).encode("utf-8", "replace") for t in texts]
        self.n = len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, self.n) + 1
        self.ends = np.cumsum(lengths) - 1
        self.starts = self.ends - lengths + 1
        self.bytes = np.frombuffer(b" ".join([*parts, b""]), dtype=np.uint8)
        self._prefix: np.ndarray | None = None

    def _slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of buffer[start:end] for arrays of bounds."""
        if self._prefix is None:
            size = len(self.bytes)
            self._prefix = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size), out=self._prefix[1:])
            self._down = _powers(_BASE_INVERSE, size + 1)
        return mix((self._prefix[end] - self._prefix[start]) * self._down[start])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and where each text's words begin in that array (n + 1 offsets)."""
        first, last = self.word_bounds()
        return self._slices(first, last), np.append(np.searchsorted(first, self.starts), len(first))

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word."""
        gap = _SEPARATOR[self.bytes]
        change = np.flatnonzero(np.diff(gap, prepend=True))
        return change[0::2], change[1::2]

    def prefixes(self, sizes: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the first `size` bytes of every word that is that long, for each size; and the word's text."""
        first, last = self.word_bounds()
        text = np.searchsorted(self.ends, first)
        found = [(self._slices(first[ok], first[ok] + size), text[ok]) for size in sizes for ok in [last - first >= size]]
        return np.concatenate([h for h, _ in found]), np.concatenate([t for _, t in found])

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of `size` bytes that stays in its text, and the offsets of the texts."""
        counts = np.maximum(self.ends - self.starts - size + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(offsets[-1]) + np.repeat(self.starts - offsets[:-1], counts)
        return self._slices(at, at + size), offsets


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words inside each text, and the offsets of the texts.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(offsets)
    out = np.maximum(counts - size + 1, np.minimum(counts, 1))
    new = np.concatenate([[0], np.cumsum(out)])
    at = np.arange(new[-1]) + np.repeat(offsets[:-1] - new[:-1], out)
    end = np.repeat(offsets[1:], out)
    total, factor = np.zeros(len(at), dtype=np.uint64), 1
    for j in range(size):
        inside = at + j < end
        total += np.where(inside, words[np.minimum(at + j, max(len(words) - 1, 0))], np.uint64(0)) * np.uint64(factor) if len(words) else np.uint64(0)
        factor = factor * _SHINGLE_BASE % (1 << 64)
    return mix(total), new


def batches(texts: Sequence[str | None], lower: bool = True, limit: int = 500_000) -> Iterator[Batch]:
    """The texts in order, in batches of at most `limit` characters or of one longer text."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "") + 1
        if i > start and total + size > limit:
            yield Batch(texts[start:i], lower)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield Batch(texts[start:], lower)
