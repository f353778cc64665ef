"""Packing, token alignment and importance resampling against plain versions, on made-up rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, log
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwise.llm import alignment, packing, resampling

DOCS = "doc_id long, text string"


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    """Made-up texts with shared lines, odd white space, special-token strings, repeated and missing ids."""
    rng = random.Random(5)
    bits = ["the", "Don't", "''s", "x1,2", "é", "é", "ΑΣ", "日本", "😀", "Aİb", "<|endoftext|>", "<s>", "\t", "\x0b", "\x1c", "\x85", " ", "\n", "\n\n", "a▁b", "|", "of the", "  "]
    lines = [" ".join(rng.choices(bits, k=rng.randrange(1, 12))) for _ in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 8))) for _ in range(250)]
    texts += [None, "", " ", "\n", "word", "a b", "w" * 5000, "many short words here " * 900, texts[0]]
    return [*enumerate(texts), (0, "again"), (None, "no id " * 30), (None, "no id " * 30)]


def test_packing_keeps_every_token_once(spark, odd_rows):
    words = tokenizer_file("word_bpe_49k.json").read_text()
    docs = spark.createDataFrame(odd_rows, DOCS).withColumn("length", F.lit("clash"))
    size = 256
    pieces = packing.pack_documents(docs, words, size=size, group_size=150).collect()

    model = Tokenizer.from_str(words)
    expected = Counter()
    for doc_id, text in odd_rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), size):
            piece = ids[start : start + size]
            expected[doc_id, start, len(piece), zlib.crc32(np.array(piece, dtype="<u4").tobytes()), len(ids)] += 1
    assert Counter(tuple(p)[:5] for p in pieces) == expected

    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [0, *np.cumsum([n for _, n in placed])[:-1]]
        assert sum(n for _, n in placed) <= size
    tokens = sum(p["length"] for p in pieces)
    assert tokens > 0.97 * size * (len(sequences) - 4)  # at most one open sequence in each group
    assert packing.pack_documents(docs.where("false"), words).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 101, 400)
    sequence, offset = packing.best_fit(lengths, 100)
    rooms: list[int] = []
    for at in np.argsort(-lengths, kind="stable"):
        fitting = [room for room in rooms if room >= lengths[at]]
        room = min(fitting) if fitting else 100
        assert offset[at] == 100 - room
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[at])
    assert len(rooms) == len(set(sequence))


def plain_alignment(a: list[tuple[int, bytes]], b: list[tuple[int, bytes]]) -> tuple[list, str]:
    """Linked id pairs and groups by walking over both token sequences byte by byte."""
    at_a, at_b = ([(k, i) for k, (i, token) in enumerate(side) for _ in token] for side in (a, b))
    links = list(dict.fromkeys(zip(at_a, at_b, strict=True)))
    groups, now = [], ([], [])
    for n, (x, y) in enumerate(zip(at_a, at_b, strict=True), 1):
        ends = [n == len(at_a) or side[n] != one for side, one in ((at_a, x), (at_b, y))]
        for part, end, (_, i) in zip(now, ends, (x, y), strict=True):
            part.extend([str(i)] * end)
        if all(ends):
            groups.append("|".join(",".join(part) for part in now))
            now = ([], [])
    return [(x[1], y[1]) for x, y in links], ";".join(groups)


def test_alignment_equals_a_walk_over_the_bytes(spark, odd_rows):
    vocabulary, pieces = tokenizer_file("byte_bpe_50k.json").read_text(), tokenizer_file("piece_bpe_32k.model").read_bytes()
    docs = spark.createDataFrame(odd_rows, DOCS).withColumn("pairs", F.lit("clash"))
    model, other = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    model.encode_special_tokens = True
    bytes_a = {i: token for token, i in alignment.byte_level_tokens(vocabulary).items()}
    bytes_b = alignment.piece_tokens(other)

    found = []
    for doc_id, text in odd_rows:
        raw = b" " + (text or "").encode()
        a = [(i, bytes_a[i]) for i in model.encode(raw.decode(), add_special_tokens=False).ids] if text else []
        b = [(i, bytes_b.get(i, b"")) for i in other.encode(text)] if text else []
        if any(b"".join(token for _, token in side) != raw for side in (a, b)):
            a = b = []
        found.append((doc_id, len(a), len(b), *plain_alignment(a, b)))
    count = Counter(pair for row in found for pair in row[3])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    expected = Counter(
        (doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), sha256(groups.encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, links, groups in found
    )
    for pairs in (2_000_000, 100):
        assert Counter(map(tuple, alignment.align_tokens(docs, vocabulary, pieces, slice_pairs=pairs).collect())) == expected
    assert alignment.align_tokens(docs.where("false"), vocabulary, pieces).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 7, 10_000])
def test_pieces_of_a_merge_do_not_change_it(piece):
    rng = np.random.default_rng(piece)
    left, right = (np.append(np.flatnonzero(rng.random(500) < share), 500) for share in (0.5, 0.1))
    cuts = np.column_stack(alignment.merge_cuts(left, right, piece))
    assert (np.diff(cuts.sum(axis=1)) <= piece).all() and cuts[-1].tolist() == [len(left), len(right)]
    a, b, a_ends, b_ends = alignment.overlaps(left, right, piece)
    starts = [np.append(-1, side[:-1]) for side in (left, right)]
    want = {(i, j) for i in range(len(left)) for j in range(len(right)) if starts[0][i] < right[j] and starts[1][j] < left[i]}
    assert len(a) == len(want) and set(zip(a.tolist(), b.tolist(), strict=True)) == want
    assert left[a_ends - 1].tolist() == right[b_ends - 1].tolist() == sorted(set(left.tolist()) & set(right.tolist()))


def plain_features(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_counts_over_whole_texts(spark, odd_rows):
    rng = random.Random(8)
    wanted = [(" ".join(rng.choices(["the", "of", "x1", "日本", "new"], k=30)) + "\nend",) for _ in range(20)] + [(None,), ("",)]
    docs = spark.createDataFrame(odd_rows, DOCS).withColumn("weight", F.lit("clash"))
    out = resampling.draw_like(docs, spark.createDataFrame(wanted, "text string"), percent=20)

    features = [plain_features(text) for _, text in odd_rows]
    s, t = (Counter(b for one in texts for b in one) for texts in (features, [plain_features(x) for (x,) in wanted]))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = [floor(1000 * log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    rows = []
    for (doc_id, _), found in zip(odd_rows, features, strict=True):
        noise = (int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        rows.append((doc_id, len(found), weight, weight + floor(-1000 * log(-log(noise)))))
    able = sorted((r for r in rows if r[1] >= 57), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [(*r, rank) for rank, r in enumerate(able[: 20 * len(able) // 100], 1)]
    assert len(drawn) > 10
    assert sorted(map(tuple, out.where("rank is not null").collect()), key=lambda r: r[4]) == drawn
    assert Counter(tuple(r)[:4] for r in out.collect()) == Counter(rows)


def test_resampling_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a few words"), (2, None)], DOCS), spark.createDataFrame([], DOCS)
    assert resampling.draw_like(none, docs).count() == 0
    assert {(r["doc_id"], r["n_features"], r["rank"]) for r in resampling.draw_like(docs, none, least_words=1).collect()} == {(1, 6, None), (2, 0, None)}


def test_joined_checksums():
    rng = random.Random(1)
    parts = [[rng.randbytes(rng.choice([0, 1, 5, 63, 64, 65, 9000])) for _ in range(60)] for _ in range(2)]
    got = resampling.joined_crc(*(np.array([zlib.crc32(x) for x in side], dtype=np.uint32) for side in parts), np.array([len(x) for x in parts[1]]))
    assert got.tolist() == [zlib.crc32(x + y) for x, y in zip(*parts, strict=True)]
