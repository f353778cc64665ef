"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least t lie within a squared distance of
2 - 2t. After a rotation, the vectors are cut into blocks of a few dimensions.
If each block has a share of that distance as its budget, a linked pair must
keep within the budget of some block. So every block is range-joined alone: a
grid over its first coordinates brings together what may be near, the distance
in the block picks candidates, and these are verified exactly. Of random pairs
only some in ten thousand become candidates, but on vectors spread evenly over
all directions the grid itself prunes little at a cosine of 0.95, so the cheap
first comparison still grows faster than the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.links import link_summary, linked_classes, paired_parts
from barwise.session import run_dir
from barwise.sources.tables import materialize

BLOCK = 8
#: Coordinates of a block that the grid uses, and the bits for the cell of each.
GRID, CELL_BITS = 2, 16
#: Allows for rounding in comparisons that only pick candidates.
SLACK = 1e-9
#: The same in single precision, for squared distances of unit vectors.
ROUGH = 1e-5


@cache
def _rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of a length."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _rotated(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ _rotation(vectors.shape[1])


def _budgets(size: int, threshold: float) -> np.ndarray:
    """Squared distance allowed in each block, in proportion to its dimensions."""
    widths = np.diff([*range(0, size, BLOCK), size])
    return (2 - 2 * threshold) * widths / size + SLACK


def usable(embedding: Column) -> Column:
    """True for vectors with a direction: not null, all components finite, some not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def grid_cells(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """A row of codes for each vector: block, cell, and one bit for each grid coordinate; -1 for none.

    A vector is at home in the cell of its coordinates. Along each coordinate it
    also visits the cell below if it lies within the block's radius of it; the
    bit says that it is at home there.
    """
    rotated, out = _rotated(vectors), []
    rotated = np.hstack([rotated, np.zeros((len(vectors), GRID))])  # the last block may have fewer coordinates
    for block, budget in enumerate(_budgets(vectors.shape[1], threshold)):
        width = max(2 * np.sqrt(budget), 1e-4)
        codes = np.full((len(vectors), 1), block, dtype=np.int64)
        for x in rotated[:, block * BLOCK : block * BLOCK + GRID].T:
            cell = np.floor(x / width).astype(np.int64)
            home = np.where(codes >= 0, (codes << CELL_BITS) + (cell + (1 << CELL_BITS - 1))[:, None], -1)
            visits = (home >= 0) & (x - cell * width <= width / 2 + SLACK)[:, None]
            codes = np.hstack([home, np.where(visits, home - 1, -1)])
        # Bit k of a column's number says that it came from a visit along coordinate k.
        at_home = ~np.arange(1 << GRID) & (1 << GRID) - 1
        out.append(np.where(codes >= 0, codes << GRID | at_home, -1))
    return np.hstack(out)


def near_in_block(left: np.ndarray, right: np.ndarray | None, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of rows within a squared distance of about `budget`, a part at a time.

    Without `right`, each two rows of `left` are compared once.
    """
    other = left if right is None else right
    a, b = (x.astype(np.float32) for x in (left, other))
    ones = np.ones((1, 1), dtype=np.float32)
    a = np.hstack([-2 * a, (a**2).sum(axis=1, keepdims=True), ones.repeat(len(a), 0)])
    b = np.hstack([b, ones.repeat(len(b), 0), (b**2).sum(axis=1, keepdims=True)])
    for start in range(0, len(a), 500):
        first = start if right is None else 0
        i, j = np.nonzero(a[start : start + 500] @ b[first:].T <= np.float32(budget + ROUGH))
        i, j = i + start, j + first
        yield (i[i < j], j[i < j]) if right is None else (i, j)


def similar_in_cell(vectors: np.ndarray, home: np.ndarray, parts: np.ndarray, block: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs of a cell for which `block` is the first within its budget.

    `home` holds the bits of `grid_cells`: a pair counts in the one cell where one
    of both is at home along each coordinate. If `parts` holds two values, only
    pairs across them are compared.
    """
    rotated, budgets = _rotated(vectors), _budgets(vectors.shape[1], threshold)
    norms = np.linalg.norm(vectors, axis=1)
    own = rotated[:, block * BLOCK : (block + 1) * BLOCK]
    first, second = np.flatnonzero(parts == parts[0]), np.flatnonzero(parts != parts[0])
    pairs = near_in_block(own[first], own[second] if len(second) else None, budgets[block])
    left, right = [], []
    for i, j in pairs:
        i, j = first[i], second[j] if len(second) else first[j]
        ok = (home[i] | home[j]) == (1 << GRID) - 1
        i, j = i[ok], j[ok]
        for at in range(0, len(i), 20_000):
            a, b = i[at : at + 20_000], j[at : at + 20_000]
            ok = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= threshold
            a, b = a[ok], b[ok]
            apart = np.add.reduceat((rotated[a] - rotated[b]) ** 2, range(0, vectors.shape[1], BLOCK), axis=1)
            once = np.argmax(apart <= budgets, axis=1) == block
            left.append(a[once])
            right.append(b[once])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def join_near_vectors(vectors: DataFrame, threshold: float = 0.95, part_size: int = 10_000) -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least `threshold`, in
    double precision. component_id is the smallest vec_id that links reach.
    Vectors that are null, empty, zero or not finite in every component, and rows
    without vec_id, link with nothing; vectors of different lengths do not link.
    """
    folder = run_dir(vectors.sparkSession, "near-vectors")
    rows = materialize(vectors.select("vec_id", "embedding").withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    classes = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy(F.col("embedding").alias("key"))
    classes = classes.agg(F.min(F.struct("vec_id", "row")).alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes.select("key", F.col("first.row").alias("node"), F.col("first.vec_id").alias("first_id"), "copies"), f"{folder}/classes")

    @F.pandas_udf("array<long>")
    def cells(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in parts:
            out = pd.Series([None] * len(some), dtype=object)
            for _, same in some.groupby(some.map(len)):
                for at, codes in zip(same.index, grid_cells(np.stack(same.to_list()).astype(np.float64), threshold), strict=True):
                    out[at] = codes[codes >= 0]
            yield out

    placed = classes.withColumn("code", F.explode(cells("key"))).withColumns({"size": F.size("key"), "cell": F.shiftright("code", GRID), "home": F.col("code") % (1 << GRID)})

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        block = int(group["cell"].iloc[0]) >> CELL_BITS * GRID
        found = np.stack(group["key"].to_list()).astype(np.float64)
        pairs = similar_in_cell(found, group["home"].to_numpy(), group["part"].to_numpy(), block, threshold)
        return link_summary(group["node"].to_numpy(), group["copies"].to_numpy(), *pairs)

    parts = paired_parts(placed, ["size", "cell"], "node", part_size)
    links = parts.groupBy("size", "cell", "left_part", "right_part").applyInPandas(linked, "node long, links long, root long")
    grouped = linked_classes(classes, materialize(links, f"{folder}/links"), f"{folder}/components")
    result = rows.withColumn("key", F.when(F.col("vec_id").isNotNull(), F.col("embedding"))).join(grouped, "key", "left")
    component = F.coalesce("class_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
