"""Shards of bounded size by extendible hashing.

Every document has a hash; a shard is a prefix of its bits. One shard, the empty
prefix, holds everything at first. Only a shard over its byte limit splits, on
the next bit, so shards differ in depth and each is as large as it may be. The
whole directory follows from byte sums over fixed-length prefixes, so the
documents are read once and no split moves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources.tables import materialize


def _prefix(cell: str, bits: int, depth: str) -> F.Column:
    """The first `depth` of a cell's `bits` bits, as a number."""
    return F.expr(f"shiftrightunsigned({cell}, {bits} - {depth})")


def shard_documents(docs: DataFrame, limit_bytes: int = 64 << 20, bits: int = 24) -> DataFrame:
    """doc_id, shard, depth, doc_bytes and shard_bytes of every row of `docs`.

    Bytes are those of the UTF-8 text; a null text has none. The shard is the
    letter s and its hash bits. Documents are told apart by the hash of doc_id
    and text. Rows that still share a prefix of `bits` bits and together exceed
    the limit, such as many equal rows, go to numbered overflow pages of that
    shard, cut per input partition. A document that alone exceeds the limit has
    a page to itself, the only case of a shard over the limit. An empty table
    has no shards.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cell = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - bits)
    rows = materialize(docs.select("doc_id", size.alias("doc_bytes"), cell.alias("cell"), F.spark_partition_id().alias("part")), f"{folder}/rows")
    cells = materialize(rows.groupBy("cell").agg(F.sum("doc_bytes").alias("bytes")), f"{folder}/cells")

    every = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn("prefix", _prefix("cell", bits, "depth"))
    buckets = every.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"))
    parent = Window.partitionBy("depth", F.shiftrightunsigned("prefix", 1))
    split = (F.col("depth") == 0) | (F.sum("shard_bytes").over(parent) > limit_bytes)
    leaves = (
        buckets.withColumn("reached", split)
        .where(F.col("reached") & ((F.col("shard_bytes") <= limit_bytes) | (F.col("depth") == bits)))
        .select("depth", "prefix", "shard_bytes")
    )
    name = F.concat(F.lit("s"), F.when(F.col("depth") > 0, F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))).otherwise(""))
    directory = materialize(every.join(leaves, ["depth", "prefix"]).select("cell", "depth", "shard_bytes", name.alias("shard")), f"{folder}/directory")

    placed = rows.join(directory, "cell")
    columns = ["doc_id", "shard", "depth", "doc_bytes", "shard_bytes"]
    fitting = placed.where(F.col("shard_bytes") <= limit_bytes).select(columns)

    large = F.col("doc_bytes") > limit_bytes // 2
    chain = Window.partitionBy("shard", "part", large).orderBy("doc_id", "doc_bytes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("doc_bytes").over(chain) - F.col("doc_bytes")
    page = F.when(large, F.concat(F.lit("d"), F.count(F.lit(1)).over(chain))).otherwise(F.concat(F.lit("p"), F.floor(before / max(limit_bytes // 2, 1))))
    overflow = placed.where(F.col("shard_bytes") > limit_bytes).withColumn("shard", F.concat_ws("-", "shard", "part", page))
    overflow = overflow.withColumn("shard_bytes", F.sum("doc_bytes").over(Window.partitionBy("shard")))
    return fitting.unionByName(overflow.select(columns))
