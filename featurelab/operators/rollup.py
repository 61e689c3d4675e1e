"""Per-entity roll-ups of base columns.

One ``groupBy(key).agg(...)``: Spark aggregates partially on every task, so
a player who owns a third of all lines costs one partial row per task, not
a third of the data in one task.  Medians are the exception — an exact
median needs the values — so they come from the distributed rank machinery
grouped by (key, feature), which spreads a hot player's values over many
range partitions, and are joined back on the key.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.util import PythonEvalType

from featurelab.functions.columns import check_columns, col, plain_name
from featurelab.functions.numeric import finite_or_null
from featurelab.functions.stats import adjusted_skew
from featurelab.operators import ranks
from featurelab.operators.selection import unpivot_features

# Default aggregates of a roll-up, in output order.
DEFAULT_AGGREGATES = ("sum", "max", "median", "min", "mean", "std", "skew", "count")


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[col(c) for c in order])


def _product(x: Column) -> Column:
    """The product of the non-NULL values: 1 without any, NULL when it is too large.

    Large and small factors are multiplied apart, so neither part can run over on the
    way and come back.  Where one leaves the range of a double but their product may
    not, the product comes from the sum of logarithms."""
    large, small = F.product(F.when(F.abs(x) >= 1, x)), F.product(F.when((F.abs(x) < 1) & (x != 0), x))
    large, small = F.coalesce(large, F.lit(1.0)), F.coalesce(small, F.lit(1.0))
    sign = 1 - 2 * (F.count_if(x < 0) % 2)
    by_logs = sign * F.exp(F.coalesce(F.sum(F.when(x != 0, F.log(F.abs(x)))), F.lit(0.0)))
    in_range = (F.abs(large) < float("inf")) & (F.abs(small) >= sys.float_info.min)
    return F.when(F.count_if(x == 0) > 0, 0.0).otherwise(finite_or_null(F.when(in_range, large * small).otherwise(by_logs)))


def _is_python_aggregate(fn: Callable) -> bool:
    return getattr(fn, "evalType", None) in (PythonEvalType.SQL_GROUPED_AGG_PANDAS_UDF, PythonEvalType.SQL_GROUPED_AGG_ARROW_UDF)


def aggregate_column(name: str, x: Column, order: Sequence[str] = ()) -> Column | None:
    """The built-in aggregate ``name`` of ``x`` (None for median, which is
    computed separately).  ``first`` and ``last`` take the non-NULL value of
    the earliest and latest row by the ``order`` columns."""
    if name == "sum":
        return F.coalesce(F.sum(x), F.lit(0.0))
    if name == "max":
        return F.max(x)
    if name == "min":
        return F.min(x)
    if name == "mean":
        return F.avg(x)
    if name == "std":
        return F.stddev_samp(x)
    if name == "var":
        return F.var_samp(x)
    if name == "sem":
        return F.stddev_samp(x) / F.sqrt(F.count(x))
    if name == "skew":
        return adjusted_skew(x)
    if name in ("prod", "product"):
        return _product(x)
    if name == "count":
        return F.count(x)
    if name == "nunique":
        return F.count_distinct(x)
    if name == "size":
        return F.count(F.lit(1))
    if name in ("first", "last"):
        if not order:
            raise ValueError(f"aggregate {name!r} needs order columns")
        key = F.when(x.isNotNull(), _order_struct(order))
        return F.min_by(x, key) if name == "first" else F.max_by(x, key)
    if name == "median":
        return None
    raise ValueError(f"unknown aggregate {name!r}")


def entity_rollup(df: DataFrame, key: str | Sequence[str], bases: Sequence[str],
                  aggregates: Sequence[str | tuple[str, Callable[[Column], Column]]] = DEFAULT_AGGREGATES,
                  order: Sequence[str] = (), median_accuracy: int | None = None) -> DataFrame:
    """One row per entity with ``<aggregate>_<base>`` for every base and
    aggregate, in base order then aggregate order.  Rows with a NULL key are
    dropped; aggregates skip NULLs.  An aggregate is a built-in name or a
    ``(name, fn)`` pair where ``fn`` maps a column to an aggregate column or is a
    grouped pandas or Arrow UDF.  Such a UDF takes all values of an entity at once,
    so an entity's values must fit in a task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    check_columns(df, keys + list(bases))
    rows = df
    for k in keys:
        rows = rows.where(col(k).isNotNull())
    exprs, in_python, names, want_median = [], [], [], []
    for b in bases:
        x = col(b).cast("double")
        for a in aggregates:
            aname, fn = (a, None) if isinstance(a, str) else a
            out = f"{aname}_{plain_name(b)}"
            names.append(out)
            if fn is not None:
                (in_python if _is_python_aggregate(fn) else exprs).append(fn(x).alias(out))
                continue
            e = aggregate_column(aname, x, order)
            if e is None:
                want_median.append((b, out))
            else:
                exprs.append(e.alias(out))
    agg = rows.groupBy(*[col(k) for k in keys]).agg(*exprs) if exprs else rows.select(*keys).distinct()
    if in_python:  # Spark does not take them beside its own aggregates
        agg = agg.join(rows.groupBy(*[col(k) for k in keys]).agg(*in_python), keys, "left")
    if want_median:
        long = unpivot_features(rows, keys, [b for b, _ in want_median])
        if median_accuracy is None:
            med = ranks.exact_quantiles(long, keys + ["feature"], [0.5], ["m"])
        else:
            med = ranks.approx_quantiles(long, keys + ["feature"], [0.5], ["m"], median_accuracy)
        wide = med.groupBy(*keys).agg(*[F.max(F.when(F.col("feature") == b, F.col("m"))).alias(o)
                                       for b, o in want_median])
        agg = agg.join(wide, keys, "left")
    return agg.select(*keys, *names)
