"""Null rules for numbers.

One rule holds everywhere: a feature value is either a finite double or
NULL.  NaN and infinities read from data become NULL on entry, and every
derived value that would be NaN or infinite (a zero divisor, ``log1p(-1)``,
``sqrt(-1)``, an overflowing ``exp``) becomes NULL too.  Spark's ANSI mode
would otherwise raise on a zero divisor, and its ``NaN >= t`` is true, which
would let undefined values pass a threshold screen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """``c`` if it is a finite number, else NULL (as double)."""
    c = c.cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(c)


def as_double(c: Column) -> Column:
    """Bind a numeric column: cast to double, NaN and infinities to NULL."""
    return finite_or_null(c)


def ratio(a: Column, b: Column, offset: float = 1.0) -> Column:
    """``a / (b + offset)``; NULL when either side is NULL or the divisor is 0."""
    divisor = b.cast("double") + F.lit(float(offset)) if offset else b.cast("double")
    return finite_or_null(F.try_divide(a.cast("double"), divisor))


def product(a: Column, b: Column) -> Column:
    """``a * b`` in double; NULL when either side is NULL or it overflows."""
    return finite_or_null(a.cast("double") * b.cast("double"))


def null_skipping_sum(columns: list[Column]) -> Column:
    """Row-wise sum that skips NULLs and gives 0 when all are NULL."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return finite_or_null(total)


def strict_sum(columns: list[Column]) -> Column:
    """Row-wise sum that is NULL when any input is NULL."""
    total = columns[0].cast("double")
    for c in columns[1:]:
        total = total + c.cast("double")
    return finite_or_null(total)


def row_max(columns: list[Column]) -> Column:
    """Largest non-NULL value of a row; NULL when all are NULL."""
    return F.greatest(*[c.cast("double") for c in columns]) if len(columns) > 1 else columns[0].cast("double")


def row_min(columns: list[Column]) -> Column:
    """Smallest non-NULL value of a row; NULL when all are NULL."""
    return F.least(*[c.cast("double") for c in columns]) if len(columns) > 1 else columns[0].cast("double")


def row_mean(columns: list[Column]) -> Column:
    """Mean of the non-NULL values of a row; NULL when all are NULL."""
    count = F.lit(0)
    for c in columns:
        count = count + F.when(c.isNotNull(), 1).otherwise(0)
    total = F.lit(0.0)
    for c in columns:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return finite_or_null(F.try_divide(total, count.cast("double")))


# Row reducers by name, for merging several columns into one base.
ROW_REDUCERS = {
    "sum": strict_sum,
    "nansum": null_skipping_sum,
    "max": row_max,
    "min": row_min,
    "mean": row_mean,
}
