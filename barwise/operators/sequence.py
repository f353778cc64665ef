"""Ordered per-key sequences without sorting a whole key in one task.

Per-symbol features are row-frame windows (last k rows, previous row, next row)
and whole-history recursions (exponential moving averages). A plain
``Window.partitionBy("symbol")`` puts every bar of a symbol into one task, which
fails when one symbol carries a large share of the rows. This module splits each
key's sequence into bounded pieces:

1. ``with_positions`` numbers the rows of each key 0, 1, 2, ... in sort order.
   Rows are first grouped into (key, bucket) slices by a monotone bucket of the
   sort column (a time span or a value range), numbered inside each slice, and
   shifted by the running count of earlier slices. Only the small table of slice
   counts is scanned per key.
2. ``with_blocks`` cuts the numbered sequence into blocks of ``block_rows`` rows
   and copies the last ``back`` rows of each block into the next one (and the
   first ``ahead`` rows into the previous one) as halo rows. Any window that
   looks at most ``back`` rows behind and ``ahead`` rows ahead is then exact
   inside a block; halo rows are dropped afterwards.
3. ``smooth`` computes e1 = x1, et = (1 - a)·et-1 + a·xt over the whole history
   as running sums inside chunks of rows. The end of each chunk is handed to the
   chunks after it for as long as its weight is above zero in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import is_finite

POS = "_pos"
BLK = "_blk"
SLICE = "_tb"
HALO = "_halo"
INFINITE = "_infinite"

DEFAULT_BLOCK_ROWS = 1 << 16
DEFAULT_BUCKET_SECONDS = 30 * 86400


def time_bucket(ts: str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Monotone bucket of a timestamp column: whole spans of ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def value_bucket(col: str, width: int = 1 << 20) -> Column:
    """Monotone bucket of an integer column such as an arrival number."""
    return F.floor(F.col(col) / F.lit(width))


def in_slices(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Rows brought together by key and ``_tb``, their ``bucket``; work inside such slices needs no further shuffle.

    Rows without a key or bucket are left out here, as joins with sums over the slices
    would do. So all readers of the slices share one plan, and one shuffle.
    """
    sliced = df.withColumn(SLICE, bucket)
    return sliced.filter(" AND ".join(f"`{c}` IS NOT NULL" for c in [*keys, SLICE])).repartition(*keys, SLICE)


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    dedupe: Sequence[str] | None = None,
    infinite: str | None = None,
) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row within its key in ``order``.

    ``bucket`` must not decrease along ``order`` within a key; None stands for rows
    that are ``in_slices`` already. With ``dedupe``,
    rows equal on those columns (plus key and bucket) are kept once. ``infinite``
    names a column without nulls; ``_infinite`` is then the sum of its infinities
    up to each row, or null before the first: what a recursive average keeps.
    """
    keys = list(keys)
    tb = SLICE
    sliced = df if bucket is None else in_slices(df, keys, bucket)
    if dedupe:
        sliced = sliced.dropDuplicates([*keys, tb, *dedupe])
    inside = Window.partitionBy(*keys, tb).orderBy(*order)
    numbered = sliced.withColumn("_rn", F.row_number().over(inside))
    sizes = [F.count(F.lit(1)).alias("_n")]
    if infinite:
        odd = F.when(~is_finite(F.col(infinite)), F.col(infinite))
        numbered = numbered.withColumn(INFINITE, F.sum(odd).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        sizes.append(F.sum(odd).alias("_odd"))
    earlier = Window.partitionBy(*keys).orderBy(tb).rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy(*keys, tb).agg(*sizes).withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if infinite:
        offsets = offsets.withColumn("_odd", F.sum("_odd").over(earlier))
    out = numbered.join(offsets.drop("_n"), [*keys, tb]).withColumn(POS, (F.col("_off") + F.col("_rn") - 1).cast("long"))
    if infinite:
        out = out.withColumn(INFINITE, F.coalesce(F.col(INFINITE) + F.col("_odd"), INFINITE, "_odd")).drop("_odd")
    return out.drop("_off", "_rn", tb)


def with_blocks(
    df: DataFrame, back: int, ahead: int = 0, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Assign ``_blk`` from ``_pos`` and add halo copies (``_halo`` true) across block edges."""
    if block_rows <= max(back, ahead):
        raise ValueError("block_rows must exceed the window reach")
    b = F.lit(block_rows)
    blk = F.floor(F.col(POS) / b)
    off = F.col(POS) - blk * b
    targets = F.array(
        F.struct(blk.alias("b"), F.lit(False).alias("h"), F.lit(True).alias("k")),
        F.struct((blk + 1).alias("b"), F.lit(True).alias("h"), (off >= b - back).alias("k")),
        F.struct(
            (blk - 1).alias("b"), F.lit(True).alias("h"), ((off < ahead) & (blk > 0)).alias("k")
        ),
    )
    return (
        df.withColumn("_t", F.explode(F.filter(targets, lambda t: t["k"])))
        .withColumn(BLK, F.col("_t.b"))
        .withColumn(HALO, F.col("_t.h"))
        .drop("_t")
    )


def block_window(keys: Sequence[str]) -> Window:
    """The ordered window of one block."""
    return Window.partitionBy(*keys, BLK).orderBy(POS)


def last_rows(keys: Sequence[str], k: int) -> Window:
    """Frame of the current row and the k - 1 rows before it."""
    return block_window(keys).rowsBetween(-(k - 1), 0)


def full_mean(col: str, keys: Sequence[str], k: int) -> Column:
    """Mean of the last k values, null until k non-null values exist."""
    w = last_rows(keys, k)
    return F.when(F.count(col).over(w) == k, F.avg(col).over(w))


def full_stddev(col: str, keys: Sequence[str], k: int, sample: bool = True) -> Column:
    """Standard deviation of the last k values, null until k non-null values exist."""
    w = last_rows(keys, k)
    fn = F.stddev_samp if sample else F.stddev_pop
    return F.when(F.count(col).over(w) == k, fn(col).over(w))


def ema_chunk_rows(alphas: Sequence[float]) -> int:
    """Rows per chunk: as many as keep (1 - alpha)^-rows below e^460 for every alpha, at most 65,536."""
    return max(1, min(1 << 16, int(460.0 / max(-math.log1p(-a) for a in alphas))))


@dataclass(frozen=True)
class Smoothing:
    """One recursive average: column ``x`` from position ``first`` on, written to ``out``.

    ``infinite`` names the running sum of the infinities in ``x`` (see
    ``with_positions``); without it ``x`` must be finite.
    """

    out: str
    x: str
    alpha: float
    first: int = 0
    infinite: str | None = None


def smooth(df: DataFrame, keys: Sequence[str], averages: Sequence[Smoothing]) -> DataFrame:
    """Add recursive averages over each key's whole ``_pos`` sequence.

    e = x at position ``first``, then e = (1 - alpha)·previous + alpha·x; null
    before. The last row of each chunk is copied into the next chunks, as far as
    its weight can be told from zero in double precision, and gives them the
    state they start from. All averages share the two shuffles.
    """
    keys = list(keys)
    c = ema_chunk_rows([a.alpha for a in averages])
    reach = max(math.ceil(760.0 / (c * -math.log1p(-a.alpha))) for a in averages)
    p, chunk = F.col(POS), F.floor(F.col(POS) / F.lit(c))
    inside = p - chunk * c
    running = Window.partitionBy(*keys, "_ek").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    local = []
    for a in averages:
        x = F.when(is_finite(F.col(a.x)), F.col(a.x)).otherwise(0.0) if a.infinite else F.col(a.x)
        weight = F.when(p < a.first, 0.0).when(p == a.first, 1.0).otherwise(a.alpha)
        grown = F.sum(x * weight * F.pow(F.lit(1.0 - a.alpha), -inside)).over(running)
        local.append((F.pow(F.lit(1.0 - a.alpha), inside) * F.coalesce(grown, F.lit(0.0))).alias(a.out))
    summed = df.withColumn("_ek", chunk).select("*", *local)
    later = F.when(inside == c - 1, F.sequence(chunk, chunk + reach)).otherwise(F.array(chunk))
    spread = summed.withColumn("_ek", F.explode(later)).withColumn("_gap", F.col("_ek") - chunk)
    whole = Window.partitionBy(*keys, "_ek")
    states = [
        F.sum(F.when(F.col("_gap") > 0, F.col(a.out) * F.pow(F.lit(1.0 - a.alpha), (F.col("_gap") - 1) * c))).over(whole).alias(f"_from_{i}")
        for i, a in enumerate(averages)
    ]
    out = spread.select("*", *states).filter(F.col("_gap") == 0)
    for i, a in enumerate(averages):
        value = F.col(a.out) + F.pow(F.lit(1.0 - a.alpha), inside + 1) * F.coalesce(F.col(f"_from_{i}"), F.lit(0.0))
        if a.infinite:
            value = F.coalesce(F.col(a.infinite), value)
        out = out.withColumn(a.out, F.when(p >= a.first, value))
    return out.drop("_ek", "_gap", *[f"_from_{i}" for i in range(len(averages))])


def ema(df: DataFrame, keys: Sequence[str], x: str, alpha: float, out: str, infinite: str | None = None) -> DataFrame:
    """The recursive average of one column over each key's whole ``_pos`` sequence."""
    if not 0.0 < alpha < 1.0:
        raise ValueError("alpha must lie between 0 and 1")
    return smooth(df, keys, [Smoothing(out, x, alpha, infinite=infinite)])
