"""Every version of each bar, with the arrivals between which it held.

Bars are corrected after they were first loaded. A version starts with the
arrival (``seq``) that brought new values and ends where the next one starts, so
the bars as known at any past arrival can be read back. Each version also keeps
the arrivals that repeated its values. With these, a load may come late, in
parts or twice, and the history is the same as after one load of everything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources.tables import materialize

BAR = ["symbol", "ts"]
VALUES = ["open", "high", "low", "close", "volume"]
COLUMNS = [*BAR, "version", *VALUES, "valid_from", "valid_to", "is_current"]


def bar_versions(arrivals: DataFrame) -> DataFrame:
    """One row per version from arrivals (symbol, ts, the five values, seq); ``arrivals`` lists those of each version.

    Rows with equal seq count once. An arrival starts a version if it differs
    from the one just before it; nulls are equal to each other, and so are NaNs.
    """
    order = Window.partitionBy(*BAR).orderBy("seq")
    values = F.struct(*VALUES)
    before = F.lag(values).over(order)
    new = F.when(before.isNull() | ~before.eqNullSafe(values), 1).otherwise(0)
    marked = arrivals.select(*BAR, *VALUES, "seq").dropDuplicates(["seq"]).withColumn("_new", new)
    numbered = marked.withColumn("version", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = numbered.groupBy(*BAR, "version").agg(
        *[F.min_by(c, "seq").alias(c) for c in VALUES], F.min("seq").alias("valid_from"), F.array_sort(F.collect_list("seq")).alias("arrivals")
    )
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*BAR).orderBy("version")))
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*COLUMNS, "arrivals")


def load_arrivals(bars: DataFrame, path: str) -> DataFrame:
    """Add arrivals to the history table at ``path`` and return the whole table.

    The table is partitioned by month of the bar. Only months that the load
    touches are read and rewritten. A load that failed half-way can be repeated.
    """
    spark = bars.sparkSession
    month = F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("none"))
    staged = run_dir(spark, "bar-history")
    new = materialize(bars.select(*BAR, *VALUES, "seq").withColumn("month", month), f"{staged}/arrivals")
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        merged = new
    else:
        touched = F.broadcast(new.select("month").distinct())  # one row per calendar month
        known = stored.join(touched, "month", "left_semi").withColumn("seq", F.explode("arrivals"))
        merged = new.unionByName(known.select(new.columns))
    versions = materialize(bar_versions(merged).withColumn("month", month), f"{staged}/versions")
    writer = versions.repartition("month", F.pmod(F.xxhash64("symbol"), F.lit(16))).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return spark.read.parquet(path)


def bars_known_at(history: DataFrame, seq: int) -> DataFrame:
    """The bars as they stood after arrival ``seq``."""
    held = (F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq))
    return history.where(held).select(*BAR, *VALUES, F.col("valid_from").alias("seq"))
