"""Aggregate helpers with the sample conventions used by feature reports.

Spark's ``skewness`` and ``kurtosis`` are the population forms; reports use
the bias-adjusted forms.  The corrections are applied here, once, with the
small-n and constant-column guards.  The Student-t p-value is evaluated on
a result of one row per column pair, so a plain Python helper is enough.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def adjusted_skew(x: Column) -> Column:
    """Bias-adjusted skewness g1 * sqrt(n(n-1))/(n-2) of the non-NULL values.

    NULL when fewer than 3 values, 0 when they are all equal."""
    n = F.count(x).cast("double")
    g = F.skewness(x)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(x) == 0, F.lit(0.0))
            .otherwise(g * F.sqrt(n * (n - 1)) / (n - 2)))


def adjusted_kurtosis(x: Column) -> Column:
    """Bias-adjusted excess kurtosis ((n+1)g2 + 6)(n-1)/((n-2)(n-3)).

    NULL when fewer than 4 values or when the values are all equal."""
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    return (F.when((n < 4) | (F.var_pop(x) == 0), F.lit(None).cast("double"))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def pearson_from_moments(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moment sums; NULL for n < 2 or a constant side."""
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # rounding can push |r| a hair past 1; least/greatest skip NULLs, so
    # clamp only where r is defined
    clamped = F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0) & r.isNotNull(), clamped)


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over the rows where both ``a`` and ``b`` are non-NULL."""
    return pearson_from_moments(F.regr_count(a, b), F.regr_sxy(a, b),
                                F.regr_syy(a, b), F.regr_sxx(a, b))


# From here on Student's t is the normal distribution to about nine digits.
NORMAL_FROM = 1e9


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, dof: float | None) -> float | None:
    """P(|T| > |t|) for a Student t variable with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t) or math.isnan(dof):
        return None
    if math.isinf(t):
        return 0.0
    if dof >= NORMAL_FROM:
        return math.erfc(abs(t) / math.sqrt(2.0))
    return regularized_beta(dof / (dof + t * t), dof / 2.0, 0.5)


@pandas_udf(DoubleType())
def t_two_sided_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised :func:`t_two_sided_p` for a small per-pair result."""
    out = [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")
