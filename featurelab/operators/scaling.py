"""Column scalers: fit per-column statistics, then apply them in a projection.

A fit is one aggregate over the table (partial aggregates on every task)
whose result has one row per column; it is collected to the driver like a
model's coefficients — its size is bounded by the number of columns — and
the transform is a single projection with those values as literals, so it
adds no join and no shuffle to the scan it follows.  Missing values are
ignored when fitting and stay missing; a zero scale is replaced by 1.

``exact`` quantiles (robust scaling) use the distributed prefix-sum
machinery; ``accuracy`` switches to ``percentile_approx``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import check_columns, col
from featurelab.functions.numeric import as_double
from featurelab.operators import ranks
from featurelab.operators.selection import unpivot_features


@dataclass
class FittedScaler:
    """Per-column parameters and the function that applies them."""

    kind: str
    params: dict[str, dict[str, float | None]]
    apply_fn: Callable[[Column, Mapping[str, float | None]], Column] = field(repr=False)

    def column(self, name: str, source: Column | None = None) -> Column:
        x = as_double(col(name)) if source is None else source
        return self.apply_fn(x, self.params[name])

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = (),
                  keep_other: bool = False) -> DataFrame:
        """Scaled columns under their own names; with ``keep_other`` every
        other column of ``df`` is kept, else only ``keys``."""
        names = list(columns or self.params)
        scaled = {n: self.column(n).alias(n) for n in names}
        if keep_other:
            return df.select(*[scaled.get(c, col(c)) for c in df.columns])
        return df.select(*[col(k) for k in keys], *scaled.values())


def _nonzero(v: float | None) -> float:
    return 1.0 if v is None or v == 0 else float(v)


def _center_scale(x: Column, p: Mapping[str, float | None]) -> Column:
    if p["center"] is None:
        return F.lit(None).cast("double")
    return (x - F.lit(float(p["center"]))) / F.lit(_nonzero(p["scale"]))


def _collect(stats: DataFrame) -> dict[str, dict[str, float | None]]:
    out = {}
    for r in stats.collect():
        d = r.asDict()
        out[d.pop("feature")] = d
    return out


def fit_robust(df: DataFrame, columns: Sequence[str], accuracy: int | None = None) -> FittedScaler:
    """(x - median) / (Q3 - Q1) with interpolated quantiles (exact unless
    ``accuracy`` is given)."""
    check_columns(df, columns, numeric=True)
    long = unpivot_features(df, [], columns)
    if accuracy is None:
        q = ranks.exact_quantiles(long, ["feature"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    else:
        q = ranks.approx_quantiles(long, ["feature"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy)
    fitted = _collect(q.select("feature", F.col("q2").alias("center"), (F.col("q3") - F.col("q1")).alias("scale")))
    params = {c: fitted.get(c, {"center": None, "scale": None}) for c in columns}
    return FittedScaler("robust", params, _center_scale)


def _fit_agg(df: DataFrame, columns: Sequence[str], aggs: Callable[[Column], dict[str, Column]]) -> dict:
    check_columns(df, columns, numeric=True)
    exprs = []
    for i, c in enumerate(columns):
        for k, e in aggs(as_double(col(c))).items():
            exprs.append(e.alias(f"{k}__{i}"))
    row = df.agg(*exprs).collect()[0].asDict()
    out: dict[str, dict] = {c: {} for c in columns}
    for key, v in row.items():
        k, i = key.rsplit("__", 1)
        out[columns[int(i)]][k] = v
    return out


def fit_standard(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """(x - mean) / population std."""
    p = _fit_agg(df, columns, lambda x: {"center": F.avg(x), "scale": F.stddev_pop(x)})
    return FittedScaler("standard", p, _center_scale)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """(x - min) / (max - min); a constant column becomes 0."""
    p = _fit_agg(df, columns, lambda x: {"center": F.min(x), "hi": F.max(x)})
    for v in p.values():
        v["scale"] = None if v["center"] is None else v["hi"] - v["center"]
    return FittedScaler("minmax", p, _center_scale)


def fit_maxabs(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """x / max|x|; zeros stay zero."""
    p = _fit_agg(df, columns, lambda x: {"scale": F.max(F.abs(x))})
    for v in p.values():
        v["center"] = None if v["scale"] is None else 0.0
    return FittedScaler("maxabs", p, _center_scale)


def fit_custom(df: DataFrame, columns: Sequence[str], fit: Callable[[DataFrame], DataFrame],
               apply: Callable[[Column, Mapping[str, float | None]], Column], kind: str = "custom"
               ) -> FittedScaler:
    """A caller-supplied scaler: ``fit`` maps the long (feature, value) table
    to one row per feature with named parameters; ``apply`` maps a column
    and its parameters to the scaled column."""
    check_columns(df, columns, numeric=True)
    fitted = _collect(fit(unpivot_features(df, [], columns).where(F.col("value").isNotNull())))
    return FittedScaler(kind, {c: fitted.get(c, {}) for c in columns}, apply)


def row_normalize(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), norm: str = "l2") -> DataFrame:
    """Divide each row's values by the row's L1, L2 or max norm over its
    non-NULL values; NULLs stay NULL and a zero norm leaves values as they
    are.  Nothing is fitted: a projection."""
    check_columns(df, columns, numeric=True)
    xs = [as_double(col(c)) for c in columns]
    zero = F.lit(0.0)
    if norm == "l1":
        total = sum((F.coalesce(F.abs(x), zero) for x in xs), zero)
    elif norm == "max":
        total = F.coalesce(F.greatest(*[F.abs(x) for x in xs]), zero) if len(xs) > 1 else F.coalesce(F.abs(xs[0]), zero)
    else:
        total = F.sqrt(sum((F.coalesce(x * x, zero) for x in xs), zero))
    div = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return df.select(*[col(k) for k in keys], *[(x / div).alias(c) for x, c in zip(xs, columns)])
