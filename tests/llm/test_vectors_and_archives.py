"""Vector searches against brute force, and archives against what was written."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import near_vectors, top_vectors, warc
from barwise.session import run_dir
from barwise.sources.tables import materialize

VECTORS = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Random directions, close groups, equal rows and unusable vectors."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 20))
    found = [c + rng.normal(size=20) * rng.choice([0.05, 0.2, 0.3]) for c in centres for _ in range(8)]
    rows = [(i, [float(np.float32(x)) for x in v], "a") for i, v in enumerate(found)]
    rows += [(1000 + i, rows[i][1], "b") for i in range(10)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [None] + [1.0] * 19]
    return rows + [(2000 + i, v, None) for i, v in enumerate(odd)] + [(None, rows[0][1], "c")]


def usable(rows: list[tuple]) -> list[tuple]:
    return [(i, np.array(v)) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all()]


def test_near_vectors_equal_brute_force(spark, vectors):
    out = {r["vec_id"]: r for r in near_vectors.join_near_vectors(spark.createDataFrame(vectors, VECTORS), part_size=50).collect()}
    good = [(i, v / np.linalg.norm(v)) for i, v in usable(vectors) if np.linalg.norm(v)]
    ids, unit = np.array([i for i, _ in good]), np.stack([v for _, v in good])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    reach = near | np.eye(len(ids), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    assert len(out) == len(vectors)
    for k, i in enumerate(ids):
        assert (out[i]["n_links"], out[i]["component_id"]) == (near[k].sum(), ids[reach[k]].min())
        assert out[i]["kept"] == (out[i]["component_id"] == i)
    assert all(out[2000 + k]["n_links"] == 0 and out[2000 + k]["kept"] for k in range(6))


def test_few_random_pairs_are_compared_in_full():
    vectors = np.random.default_rng(6).normal(size=(2000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    budget = (2 - 2 * 0.95) / 8
    for start in range(0, 64, 8):
        candidates = sum(len(i) for i, _ in near_vectors.near_in_block(unit[:, start : start + 8], None, budget))
        assert candidates < 0.001 * 2000 * 1999 / 2


def test_top_vectors_equal_brute_force(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS)
    out = top_vectors.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, shard_size=60, block_size=5).collect()
    good = usable(vectors)
    ids, whole = np.array([i for i, _ in good]), np.stack([np.floor(64 * v) for _, v in good]).astype(np.int64)
    found = {}
    for r in out:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == set(ids[ids % 20 == 0])
    for k in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[k]
        order = [i for i in np.lexsort((ids, -scores)) if i != k][:7]
        assert found[ids[k]] == {rank: (ids[i], scores[i]) for rank, i in enumerate(order, 1)}


def test_rows_with_the_same_id_find_each_other(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0], "a"), (0, [3.0, 1.0], "b"), (1, [0.5, 0.0], "c")], VECTORS)
    out = top_vectors.top_inner_products(table, F.col("vec_id") == 0, k=1).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in out) == [(0, 0, 64 * 64 * 5)] * 2


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert near_vectors.join_near_vectors(empty).count() == 0
    assert top_vectors.top_inner_products(empty, F.lit(True)).count() == 0


def test_archives_return_what_was_written(spark):
    long = "<p>né</p>" * 40
    rows = [(5, "http://a/ b", long), (3, "u", long), (9, None, long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (None, "u", long), (10, "u", "x" * 100), (11, "u", "x" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    folder = run_dir(spark, "test-archives")
    for name, dictionary in (("plain", b""), ("trained", warc.train_dictionary(spark.range(300).select(F.col("id").alias("page_id"), F.concat(F.lit(long), F.sha2(F.col("id").cast("string"), 256)).alias("html"))))):
        manifest = materialize(warc.write_archives(pages, f"{folder}/{name}", dictionary, pages_per_file=3), f"{folder}/{name}-manifest")
        out = {r["page_id"]: r for r in warc.read_archives(manifest, payloads=True).collect()}
        assert len(out) == len(rows)
        first = {9: 3, 5: 3, 11: 10}
        for page_id, _, html in rows:
            payload, got = (html or "").encode(), out[page_id]
            assert (got["payload_bytes"], got["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (got["record_type"], got["refers_to"]) == (("revisit", first[page_id]) if page_id in first else ("response", None))
            assert bytes(got["payload"]) == (b"" if page_id in first else payload)


def test_damaged_records_are_refused():
    record = warc.encode_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert warc.decode_record(record)["payload"] == b"payload"
    for broken in (record[:-1], record.replace(b"payload\r\n", b"pay1oad\r\n"), b"junk"):
        with pytest.raises((ValueError, KeyError)):
            warc.decode_record(broken)
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(b"\0" * 16)))
