"""Text operators against brute-force versions, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from barwise.llm import mixing, near_text, personal_data, quality, queries, sharding, tokens, toxicity

DOCS = "doc_id long, text string"
SIMPLE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Exact spans by the plain patterns and checks."""
    out = []
    for kind, pattern in SIMPLE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if fits:
                out.append((kind, m.start(), m.end()))
    return out


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    """Made-up texts in which personal data, separators and digits meet in every way."""
    rng = random.Random(3)
    bits = ["a@b.com", "_x@y.zz", "@", ".", "-", " ", "+", "1", "22", "255", "256", "10.0.0.1", "1.2.3.4.5.6.7.8", "001.2.3.4", "4111111111111111", "4111 1111 1111 1111", "+1 (555) 010-9999", "(", ")", "é", "😀", "\n", "x", "%", "5500-0000-0000-0004", "000"]
    return [None, "", " ", "9" * 30_000, "a" * 30_000 + "@", *("".join(rng.choice(bits) for _ in range(rng.randrange(1, 14))) for _ in range(3000))]


def test_exact_personal_data_equals_the_plain_patterns(spark, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), DOCS).withColumn("spans", F.lit("clash"))
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(odd_texts):
        got = [(personal_data.KINDS[s["kind"]], s["start"], s["stop"]) for s in found[i] if s["exact"]]
        assert got == plain_spans(text), text


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up personal data.
    text = "ann@b.com bob@c.org eve@d.net, 10.0.0.1 and 10.0.0.2, 4111 1111 1111 1111"
    spark.createDataFrame([(1, text), (2, None)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    names = ("n_email", "n_ip", "n_card", "n_phone")
    assert [rows[1][n] for n in names] == [3, 2, 1, 0] and [rows[2][n] for n in names] == [0, 0, 0, 0]
    listed = ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in plain_spans(text))
    assert rows[1]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_spans_without_exact_pattern_and_masking(spark):
    # Made-up personal data.
    text = "Write to ann [at] mail.example.com or call the phone 212-555-0187. é 10.1.2.3 ok"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "nothing here", "z")], DOCS + ", spans string")
    out = {r["doc_id"]: r for r in personal_data.redact(docs).collect()}
    assert "10.1.2.3" not in out[1]["text"] and "[IP] ok" in out[1]["text"] and out[1]["spans"] == "x"
    assert out[2]["text"] is None and out[3]["text"] == "nothing here"
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_added_spans_stand_where_the_pattern_matched(spark):
    # Made-up phone numbers: the first belongs to an order number and is no match.
    text = "order x212-555-0187, then phone 212-555-0187. \x01 ok"
    docs = spark.createDataFrame([(1, text)], DOCS)
    (row,) = personal_data.with_candidates(docs).collect()
    assert [(s["start"], s["stop"]) for s in row["spans"]] == [(32, 44)]


def test_long_texts_full_of_numbers_take_linear_time(spark):
    text = "call 212-555-0187 or 12 34 5 now, " * 12_000
    start = time.monotonic()
    (row,) = personal_data.with_candidates(spark.createDataFrame([(1, text)], DOCS)).collect()
    assert len(row["spans"]) == 12_000 and row["spans"][-1]["stop"] == 34 * 11_999 + 17
    assert time.monotonic() - start < 30


def test_votes_favour_labelers_that_agree():
    chance = personal_data.vote_reliability({(True, True, True): 50, (False, False, False): 50, (False, True, True): 5, (True, False, False): 1})
    assert chance[(True, True, True)] > 0.9 > 0.1 > chance[(False, False, False)]


def test_token_ids_equal_the_reference_library(spark, odd_texts):
    ranks = queries.vocabulary(spark)
    other = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts[:600], "don't  stop\t\n it's <unk> ▁ \x00 世界", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for row in queries.encode_documents(docs, ranks).collect():
        text = texts[row["doc_id"]] or ""
        ids = other.encode_ordinary(text)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def made_up_texts(n: int, seed: int, extra: list[str]) -> list[str]:
    """Texts of 60 words from one made-up vocabulary; a tenth of the words are from `extra`."""
    rng = random.Random(0)
    words = ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) if rng.random() > 0.1 or not extra else rng.choice(extra) for _ in range(60)) for _ in range(n)]


def test_toxicity_on_texts_it_has_not_seen(spark):
    # Invented insults: one word, and one stem with changing endings.
    bad = ["zorbag", *(f"kwixel{end}" for end in ("o", "ta", "mur", "is", "en"))]
    clean, toxic = made_up_texts(300, 1, []), made_up_texts(100, 2, bad)
    model = toxicity.fit_severity(clean[:200] + toxic[:60], np.array([0] * 200 + [1] * 60))
    rows = [(i, t) for i, t in enumerate(clean[200:] + toxic[60:] + ["kwixelable zorbag kwixelu", None, ""])]
    out = toxicity.score_toxicity(spark.createDataFrame(rows, DOCS).withColumn("severity", F.lit("clash")), model).orderBy("doc_id").collect()
    assert [r["toxic"] for r in out] == [False] * 100 + [True] * 41 + [False] * 2
    assert all(0 <= r["severity"] <= 2 for r in out)
    more = model.grade_chances(["zorbag", "zorbag " * 30]).sum(axis=1)
    assert more[1] > more[0] and (np.diff(model.thresholds) > 0).all()


def test_severity_without_toxic_labels():
    model = toxicity.fit_severity(["a b c", "d e f"], np.array([0, 0]))
    assert model.grade_chances(["a b", None, ""]).max() < 0.5


def test_quality_on_held_out_documents(spark, sf001):
    scored = queries.text_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_quality_scores_of_odd_texts(spark):
    model = quality.fit_subwords(made_up_texts(20, 5, []) + ["!!! ???" * 30] * 20, np.array([1] * 20 + [0] * 20), 2)
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "!!! ???" * 9)], DOCS).withColumn("score", F.lit("clash"))
    out = [r["score"] for r in quality.score_quality(rows, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in out) and out[0] == out[1] and out[3] < 0.3


def test_shards_keep_their_limit(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(0, 90)) for i in range(3000)] + [(7, "same")] * 500 + [(None, None), (-1, "é" * 800)]
    out = sharding.shard_documents(spark.createDataFrame(rows, DOCS), limit_bytes=1000).toPandas()
    assert len(out) == len(rows)
    total = out.groupby("shard")["doc_bytes"].sum()
    alone = out.groupby("shard")["doc_id"].count() == 1
    assert (total[~alone] <= 1000).all() and total.max() == 1600
    assert (out["shard_bytes"] == out["shard"].map(total)).all()
    prefixes = {s[1:] for s in out["shard"] if "-" not in s}
    for prefix in prefixes:  # a shard split only because its parent was too large
        family = out["shard"].str.startswith("s" + prefix[:-1])
        assert not prefix or out["doc_bytes"][family].sum() > 1000
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).count() == 0


def plain_links(texts: list[str | None], threshold: float) -> list[set[int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    return [{j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b)} for i, a in enumerate(sets)]


def test_similarity_join_equals_brute_force(spark):
    rng = random.Random(4)
    base = made_up_texts(12, 8, [])
    texts: list[str | None] = [None, None, "", " \n", "one two", "One  TWO", "three"]
    for text in base:
        for _ in range(25):
            words = text.split()
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS + ", class_id string")
    out = {r["doc_id"]: r for r in near_text.join_similar(rows, part_size=10).collect()}
    links = plain_links(texts, 0.8)
    for i, linked in enumerate(links):
        assert out[i]["n_links"] == len(linked)
        assert all(out[i]["class_id"] == out[j]["class_id"] for j in linked)
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        assert out[i]["class_id"] == min(reached) and out[i]["kept"] == (i == min(reached))


def test_similarity_join_with_repeated_and_missing_ids(spark):
    text = "a b c d e f g h"
    rows = [(1, text), (1, text), (1, "other words stand in this row"), (None, text), (5, text)]
    out = near_text.join_similar(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["kept"]) for r in out) == [(0, 0, True), (1, 0, True), (1, 2, False), (1, 2, True), (5, 2, False)]
    assert near_text.join_similar(spark.createDataFrame([], DOCS)).count() == 0


def test_mixing_reaches_its_targets(spark, sf001):
    out = queries.language_mix(spark, sf001).toPandas()
    used = (np.stack(out["posteriors"]) * (out["tokens"] * out["rate"]).to_numpy()[:, None]).sum(axis=0)
    assert np.abs(used / used.sum() - [queries.LANGUAGE_TARGETS[x] for x in sorted(queries.LANGUAGE_TARGETS)]).max() < 0.01
    assert (out["copies"] >= 1).all() and (np.abs(out["copies"] - out["rate"]) < 1).all()


def test_mixing_odd_rows(spark):
    model = quality.fit_subwords(["aaa aaa"] * 9 + ["bbb bbb"] * 9, np.array([0] * 9 + [1] * 9), 2, sizes=(3,))
    rows = spark.createDataFrame([(1, "aaa aaa aaa", "x"), (2, "bbb", "x"), (None, None, "x"), (2, "bbb", "x")], DOCS + ", tokens string")
    out = mixing.repeat_documents(rows, model, [0.5, 0.5])
    assert out.columns == ["doc_id", "text", "tokens"] and out.where("doc_id is null").count() >= 1 and out.where("doc_id = 2").count() >= 2
    assert mixing.repeat_documents(rows.where("false"), model, [0.5, 0.5]).count() == 0


def test_vocabulary_comes_from_its_folder():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])


def test_ids_decode_to_their_text(spark):
    ranks = queries.vocabulary(spark)
    rows = spark.createDataFrame([(1, "né 世界  x"), (2, None), (3, "")], DOCS).select("text", tokens.token_ids(F.col("text"), ranks).alias("ids"))
    assert [bytes(r[1]).decode() for r in rows.select("text", tokens.token_bytes(F.col("ids"), ranks)).collect()] == ["né 世界  x", "", ""]
