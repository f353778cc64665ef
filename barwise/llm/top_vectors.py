"""Exact highest inner products by KD-trees.

Vectors are dealt over shards, and each shard is cut by medians into leaves with
tight bounding boxes. A query visits leaves by falling upper bound of the inner
product in their boxes and stops when the bound falls below its k-th best score
so far. Each query first searches the shard it lies in; its k-th score there
then bounds the search of all other shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources.tables import materialize

LEAF = 64
RESULT = "query_row long, vec_id long, score long"


class Tree:
    """Leaves of at most LEAF points, from splits at the median of the widest dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, points: np.ndarray):
        order, todo, self.bounds = [], [np.arange(len(ids))], [0]
        while todo:
            some = todo.pop()
            if len(some) <= LEAF:
                order.append(some)
                self.bounds.append(self.bounds[-1] + len(some))
                continue
            widest = np.argmax(np.ptp(points[some], axis=0))
            some = some[np.argpartition(points[some, widest], len(some) // 2)]
            todo += [some[: len(some) // 2], some[len(some) // 2 :]]
        order = np.concatenate(order)
        self.ids, self.rows, self.points, self.bounds = ids[order], rows[order], points[order], np.array(self.bounds)
        self.low = np.minimum.reduceat(self.points, self.bounds[:-1], axis=0)
        self.high = np.maximum.reduceat(self.points, self.bounds[:-1], axis=0)

    def best(self, query: np.ndarray, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best points but for row `own`, or of fewer if the others score below `least`."""
        limit = np.maximum(query, 0) @ self.high.T + np.minimum(query, 0) @ self.low.T
        order = np.argsort(-limit, kind="stable")
        ids, scores, at, wave = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.points.dtype), 0, 1
        while at < len(order) and limit[order[at]] >= least:
            leaves = order[at : at + wave]
            leaves = np.sort(leaves[limit[leaves] >= least])
            rows = np.concatenate([np.arange(self.bounds[x], self.bounds[x + 1]) for x in leaves])
            found = self.points[rows] @ query
            ok = (found >= least) & (self.rows[rows] != own)
            ids, scores = np.append(ids, self.ids[rows][ok]), np.append(scores, found[ok])
            if len(ids) > k:
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
            if len(ids) == k:
                least = max(least, scores.min())
            at, wave = at + wave, wave * 2
        return ids, scores


def whole_numbers(embedding: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors in the fastest type that keeps their inner products exact."""
    found = np.stack(rows.to_list()).astype(np.int64)
    largest = float(np.abs(found.astype(np.float64)).max(initial=0)) ** 2 * found.shape[1]
    return found.astype(np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, shard_size: int = 8000, block_size: int = 2000) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors for each row where `is_query` holds.

    Scores are inner products of components as `whole_numbers`. Ties go to the
    smaller vec_id. Rows without vec_id, and vectors that are null, empty or hold
    null or non-finite components, take no part; vectors of different lengths do
    not meet. A row is no candidate for itself, but other rows with its vec_id are.
    """
    folder = run_dir(vectors.sparkSession, "top-vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = materialize(rows.withColumns({"row": F.monotonically_increasing_id(), "size": F.size("v")}), f"{folder}/rows")
    total, queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_size)), max(1, -(-queries // block_size))

    def dealt() -> DataFrame:
        """The written rows, read anew so that the two sides of a search differ for Spark."""
        again = vectors.sparkSession.read.parquet(f"{folder}/rows")
        dealt_to = {"shard": F.pmod(F.xxhash64("row"), F.lit(shards)), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))}
        return again.withColumns({name: to.cast("int") for name, to in dealt_to.items()})

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = _matrix(pd.concat([points["v"], asked["v"]])) if len(points) and len(asked) else None
        if found is None:
            return pd.DataFrame({"query_row": [], "vec_id": [], "score": []})
        tree = Tree(points["vec_id"].to_numpy(), points["row"].to_numpy(), found[: len(points)])
        out = [(row, *tree.best(q, row, k, least)) for row, least, q in zip(asked["row"], asked["least"], found[len(points) :], strict=True)]
        return pd.DataFrame({"query_row": np.repeat([r for r, _, _ in out], [len(i) for _, i, _ in out]), "vec_id": np.concatenate([i for _, i, _ in out]), "score": np.concatenate([s for _, _, s in out]).astype(np.int64)})

    points = dealt().select("shard", "size", "row", "vec_id", "v")
    asked = dealt().where("is_query").withColumn("least", F.lit(float("-inf")))
    own = points.groupBy("shard", "size").cogroup(asked.groupBy("shard", "size")).applyInPandas(search, RESULT)
    own = materialize(own, f"{folder}/own")
    least = own.groupBy("query_row").agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).otherwise(float("-inf")).alias("least"))
    asked = asked.drop("least").join(least.withColumnRenamed("query_row", "row"), "row", "left").fillna(float("-inf"), ["least"])

    asked = asked.withColumnRenamed("shard", "home").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    points = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "block", "size"]
    rest = points.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = own.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(dealt().where("is_query").select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id")), "query_row").select("query_id", "rank", "vec_id", "score")
