"""Scaling jobs: fit each feature column over all lines, apply to every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.jobs.common import LINES_SQL, materialize, measure_lines
from featurelab.operators import ranks, scaling
from featurelab.sources.tables import LINE_KEY

KEY = list(LINE_KEY)
SCALE_FEATURES = ["playtime", "kills", "getgold", "usegold"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(measure_lines(spark, data_dir, SCALE_FEATURES))


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - median) / (Q3 - Q1), exact interpolated quantiles."""
    df = _lines(spark, data_dir)
    return scaling.fit_robust(df, SCALE_FEATURES).transform(df, SCALE_FEATURES, KEY)


def _fit_sql(center: str, scale: str) -> str:
    fits = ", ".join(f"{center.format(f=f)} AS m_{f}, "
                     f"CASE WHEN coalesce({scale.format(f=f)}, 0) = 0 THEN 1 ELSE {scale.format(f=f)} END AS s_{f}"
                     for f in SCALE_FEATURES)
    cols = ", ".join(f"({f} - m_{f}) / s_{f} AS {f}" for f in SCALE_FEATURES)
    return f"WITH {LINES_SQL}, fit AS (SELECT {fits} FROM lines) SELECT logid, logdetailid, {cols} FROM lines, fit"


SCALE_ROBUST_SQL = _fit_sql("quantile_cont({f}, 0.5)", "(quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25))")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / population standard deviation."""
    df = _lines(spark, data_dir)
    return scaling.fit_standard(df, SCALE_FEATURES).transform(df, SCALE_FEATURES, KEY)


SCALE_STANDARD_SQL = _fit_sql("avg({f})", "stddev_pop({f})")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - min) / (max - min)."""
    df = _lines(spark, data_dir)
    return scaling.fit_minmax(df, SCALE_FEATURES).transform(df, SCALE_FEATURES, KEY)


SCALE_MINMAX_SQL = _fit_sql("min({f})", "(max({f}) - min({f}))")


def scale_maxabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """x / max |x|."""
    df = _lines(spark, data_dir)
    return scaling.fit_maxabs(df, SCALE_FEATURES).transform(df, SCALE_FEATURES, KEY)


SCALE_MAXABS_SQL = _fit_sql("0", "max(abs({f}))")

ROW_NORM_FEATURES = ["getgold", "usegold", "getexp"]


def scale_row_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's getgold, usegold, getexp divided by their L2 norm."""
    df = measure_lines(spark, data_dir, ROW_NORM_FEATURES)   # one pass: nothing to fit
    return scaling.row_normalize(df, ROW_NORM_FEATURES, KEY)


_NORM = "sqrt(" + " + ".join(f"coalesce({f} * {f}, 0)" for f in ROW_NORM_FEATURES) + ")"
SCALE_ROW_NORM_SQL = f"""
WITH {LINES_SQL}, n AS (SELECT *, CASE WHEN {_NORM} = 0 THEN 1 ELSE {_NORM} END AS norm FROM lines)
SELECT logid, logdetailid, {", ".join(f"{f} / norm AS {f}" for f in ROW_NORM_FEATURES)} FROM n
"""


def p95abs_fit(long: DataFrame) -> DataFrame:
    """Fit of the p95abs scaler: the interpolated 95% quantile of |x|."""
    q = ranks.exact_quantiles(long.select("feature", F.abs("value").alias("value")), ["feature"], [0.95], ["f"])
    return q.select("feature", "f")


def p95abs_apply(x, params):
    """Apply of the p95abs scaler: x / f, with f = 0 replaced by 1."""
    f = params.get("f")
    return x / F.lit(1.0 if not f else float(f))


def udf_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-supplied scaler: divide by the 95th percentile of |x|."""
    df = _lines(spark, data_dir)
    fitted = scaling.fit_custom(df, SCALE_FEATURES, p95abs_fit, p95abs_apply, "p95abs")
    return fitted.transform(df, SCALE_FEATURES, KEY)


UDF_SCALER_SQL = _fit_sql("0", "quantile_cont(abs({f}), 0.95)")


def approx_scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with approximate quartiles (rank error <= 0.001 n)."""
    df = _lines(spark, data_dir)
    return scaling.fit_robust(df, SCALE_FEATURES, accuracy=10000).transform(df, SCALE_FEATURES, KEY)
