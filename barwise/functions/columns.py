"""Column expressions shared by the operators.

Spark runs with ANSI arithmetic, so plain division by zero raises. Feature maths
follows IEEE doubles instead: x/0 is +/-Infinity and 0/0 is NaN. These helpers
keep that explicit and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def ieee_div(num: Column, den: Column) -> Column:
    """num / den with IEEE results for a zero divisor; null if either side is null."""
    zero_case = (
        F.when(num > 0, F.lit(INF))
        .when(num < 0, F.lit(-INF))
        .otherwise(F.lit(float("nan")))
    )
    return F.when(num.isNull() | den.isNull(), F.lit(None).cast("double")).when(
        den == 0, zero_case
    ).otherwise(num.cast("double") / den.cast("double"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when the divisor is null or zero."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def is_missing(c: Column) -> Column:
    """Null or NaN."""
    return c.isNull() | F.isnan(c)


def is_finite(c: Column) -> Column:
    """Not null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a null condition does not count."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def normalise_symbol(c: Column) -> Column:
    """Trim and upper-case a ticker; empty text becomes null."""
    s = F.upper(F.trim(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def half_up(c: Column, digits: int) -> Column:
    """Round half away from zero, as SQL ROUND does on doubles."""
    return F.round(c, digits)
