"""Linear price models from sums of products: daily retraining replayed in one pass, and forecasts for several days.

Least squares needs only sums of products of features and target. These sums are
taken once per day of the history; running totals then give the training sums of
every day, and each day's fit is the solution of ten equations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.models.training import finite_rows
from barwise.operators import metrics
from barwise.operators.features import REGRESSION_FEATURES
from barwise.operators.sequence import BLK, HALO, POS, block_window, time_bucket, with_blocks, with_positions
from barwise.session import run_dir
from barwise.sources.tables import materialize

#: Features on the scale of prices. Their distance to BASE is fitted, which allows the same predictions
#: and keeps the equations well conditioned.
BASE = "lag_1"
PRICES = ("ma_10", "ma_50", "sma_20", "ema_20", "lag_2")


def _terms(features: Sequence[str]) -> list[F.Column]:
    """The constant and the features as the equations use them."""
    return [F.lit(1.0), *[F.col(c) - F.col(BASE) if c in PRICES else F.col(c).cast("double") for c in features]]


def _weights(products: Sequence[float], size: int) -> list[float]:
    """Least-squares coefficients from the upper triangle of products of the terms, the label last."""
    square = np.zeros((size, size))
    square[np.triu_indices(size)] = products
    square += np.triu(square, 1).T
    scale = np.sqrt(np.maximum(square.diagonal()[:-1], 1e-300))
    left, right = square[:-1, :-1] / np.outer(scale, scale), square[:-1, -1] / scale
    return (np.linalg.lstsq(left, right, rcond=1e-13)[0] / scale).tolist()


def _product_sums(terms: Sequence[F.Column]) -> list[F.Column]:
    """The sums that ``_weights`` needs, as aggregates."""
    return [F.sum(terms[i] * terms[j]).alias(f"p{i}_{j}") for i, j in combinations_with_replacement(range(len(terms)), 2)]


def _predicted(weights: str, features: Sequence[str]) -> F.Column:
    return F.col(BASE) + sum(F.col(weights)[i] * term for i, term in enumerate(_terms(features)))


def _solved(days: pd.DataFrame, size: int) -> pd.DataFrame:
    """Training rows and coefficients of every day from the products that each day added before it."""
    days = days.sort_values("day", ignore_index=True)
    totals = np.vstack([np.zeros(days.shape[1] - 1), days.drop(columns="day").fillna(0.0).to_numpy(dtype=float).cumsum(axis=0)[:-1]])
    return pd.DataFrame({"day": days["day"], "train_rows": totals[:, 0].astype(int), "weights": [_weights(t[1:], size) for t in totals]})


def walk_forward(rows: DataFrame, features: Sequence[str] = REGRESSION_FEATURES, min_train: int = 100) -> DataFrame:
    """One row per UTC day: train_rows, test_rows, rmse, mae and r2 of that day's predictions, and naive_rmse.

    ``rows`` holds features and ``target`` (the next close). A day's model is
    fitted on all rows whose target was known before the day: those with a later
    row of their symbol on an earlier day. Its figures are null below
    ``min_train`` such rows. ``naive_rmse`` is the error of each row's own close.
    """
    usable = finite_rows(rows, [*features, "target"]).select("symbol", "ts", "seq", "close", "target", *features)
    numbered = with_positions(usable, ["symbol"], ["ts", "seq"], time_bucket("ts"))
    blocked = with_blocks(numbered, back=0, ahead=1).withColumn("day", F.to_date("ts"))
    known = F.lead("day").over(block_window(["symbol"]))
    rows = blocked.withColumn("known_on", known).where(~F.col(HALO)).drop(BLK, HALO, POS)
    rows = materialize(rows, f"{run_dir(rows.sparkSession, 'backtest')}/rows")

    terms = [*_terms(features), F.col("target") - F.col(BASE)]
    size = len(terms)
    added = rows.where("known_on is not null").groupBy(F.col("known_on").alias("day")).agg(F.count(F.lit(1)).alias("n"), *_product_sums(terms))
    days = rows.select("day").distinct().join(added, "day", "left")
    # One row per calendar day of the history, whatever the number of bars.
    models = days.groupBy().applyInPandas(lambda d: _solved(d, size), "day date, train_rows long, weights array<double>")

    tested = rows.join(F.broadcast(models), "day").withColumn("prediction", _predicted("weights", features))
    keys = ["day", "train_rows"]
    fitted = metrics.regression_metrics(tested, keys, "target", "prediction")
    naive = metrics.regression_metrics(tested, keys, "target", "close").select("day", F.col("rmse").alias("naive_rmse"))
    enough = F.col("train_rows") >= min_train
    return fitted.join(naive, "day").select(
        "day", "train_rows", F.col("n").alias("test_rows"), *[F.when(enough, F.col(c)).alias(c) for c in ("rmse", "mae", "r2")], "naive_rmse"
    )


def forecast_days(
    rows: DataFrame, days: int = 5, features: Sequence[str] = REGRESSION_FEATURES, min_train: int = 10
) -> tuple[DataFrame, DataFrame]:
    """(forecasts, errors) of each symbol's close on its next ``days`` trading days, one linear model for each distance.

    A symbol's last row of each day whose close and features are finite stands for
    that day. Forecasts start from every symbol's last day, whenever it was, and
    are null below ``min_train`` training rows. Errors come from models fitted
    again without the last fifth of each symbol's days, tested on these;
    ``naive_rmse`` is that of a price which stays as it is.
    """
    spark, values = rows.sparkSession, ["close", *features]
    usable = finite_rows(rows, values)
    daily = usable.groupBy("symbol", F.to_date("ts").alias("day")).agg(F.max_by(F.struct(*values), F.struct("ts", "seq")).alias("_r"))
    numbered = with_positions(daily.select("symbol", "day", "_r.*"), ["symbol"], ["day"], F.floor(F.unix_date("day") / 1000))
    blocked = with_blocks(numbered, back=0, ahead=days)
    later = F.array(*[F.lead("close", h).over(block_window(["symbol"])) for h in range(1, days + 1)])
    known = blocked.withColumn("later", later).where(~F.col(HALO)).drop(BLK, HALO)
    known = known.join(numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")), "symbol")
    known = materialize(known, f"{run_dir(spark, 'forecast')}/days")

    labelled = known.select("*", F.posexplode("later").alias("_h", "label")).withColumn("horizon", F.col("_h") + 1).where("label is not null")
    cut = F.floor(F.col("n") * 0.8)
    # Days whose label lies in the test days belong to neither side of the test.
    part = F.when(F.col(POS) >= cut, "test").when(F.col(POS) + F.col("horizon") < cut, "train").otherwise("between")
    labelled = labelled.withColumn("part", part)
    terms = [*_terms(features), F.col("label") - F.col(BASE)]
    size = len(terms)
    sums = labelled.groupBy("horizon", "part").agg(F.count(F.lit(1)).alias("n"), *_product_sums(terms))

    def fitted(parts: pd.DataFrame) -> pd.DataFrame:
        products = parts.drop(columns=["horizon", "part", "n"])
        both = [_weights(p.sum().to_numpy(dtype=float), size) for p in (products, products[parts["part"] == "train"])]
        return pd.DataFrame({"horizon": parts["horizon"].iloc[:1], "train_rows": [parts["n"].sum()], "weights": both[:1], "test_weights": both[1:]})

    # One row for each distance.
    models = sums.groupBy("horizon").applyInPandas(fitted, "horizon int, train_rows long, weights array<double>, test_weights array<double>")
    models = materialize(models, f"{run_dir(spark, 'forecast')}/models")

    last = known.where(F.col(POS) == F.col("n") - 1).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(days))))
    last = last.join(F.broadcast(models), "horizon", "left").withColumn("train_rows", F.coalesce("train_rows", F.lit(0).cast("long")))
    forecast = F.when(F.col("train_rows") >= min_train, _predicted("weights", features))
    forecasts = last.select("symbol", "horizon", F.col("day").alias("as_of"), "close", "train_rows", forecast.alias("forecast"))

    tested = labelled.where("part = 'test'").join(F.broadcast(models), "horizon").withColumn("prediction", _predicted("test_weights", features))
    errors = metrics.regression_metrics(tested, ["horizon"], "label", "prediction").withColumnRenamed("n", "test_rows")
    naive = metrics.regression_metrics(tested, ["horizon"], "label", "close").select("horizon", F.col("rmse").alias("naive_rmse"))
    return forecasts, errors.join(naive, "horizon")
