"""Table profiles: the statistics of a data-profiling report, as tables.

Every statistic is an aggregate over the table read once (or a grouped
aggregate over (column, value) pairs); nothing is collected except results
bounded by the number of columns.  Top-k lists use ``row_number() <= k``,
which Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.columns import col
from featurelab.functions.stats import adjusted_kurtosis, adjusted_skew
from featurelab.operators import ranks
from featurelab.session import checkpointed

_FLOATS = (T.DoubleType, T.FloatType)
_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _missing(c: Column, dtype) -> Column:
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, _FLOATS) else c.isNull()


def _present(c: Column, dtype) -> Column:
    """The value, or NULL when missing (NaN counts as missing)."""
    return F.when(~F.isnan(c), c) if isinstance(dtype, _FLOATS) else c


def _hash_ready(c: Column, dtype) -> Column:
    """A value whose hash agrees for values that grouping treats as equal
    (all NaNs alike, -0.0 as 0.0)."""
    if isinstance(dtype, _FLOATS):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def profile_overview(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_columns, missing_cells, missing_share and
    duplicate_rows (rows equal in every column, NULLs and NaNs equal).

    Counting duplicates does not shuffle whole rows: a 64-bit hash of each
    row is counted first, and only rows whose hash occurs more than once —
    the only rows that can have an equal twin — are compared in full."""
    fields = df.schema.fields
    n_cols = len(fields)
    missing = sum((F.count_if(_missing(col(f.name), f.dataType)) for f in fields), F.lit(0))
    base = df.agg(F.count(F.lit(1)).alias("n_rows"), missing.cast("long").alias("missing_cells")).collect()[0]
    row_hash = F.xxhash64(*[_hash_ready(col(f.name), f.dataType) for f in fields]).alias("_h")
    hashed = df.select("*", row_hash)
    shared = checkpointed(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
                          .select("_h"))
    twins = hashed.join(shared, "_h", "left_semi").drop("_h")
    dup = (twins.groupBy(*[col(f.name) for f in fields]).agg(F.count(F.lit(1)).alias("c"))
           .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_rows")))
    n_rows, missing_cells = int(base["n_rows"]), int(base["missing_cells"])
    share = missing_cells / (n_rows * n_cols) if n_rows else None
    return dup.select(F.lit(n_rows).cast("long").alias("n_rows"), F.lit(n_cols).cast("int").alias("n_columns"),
                      F.lit(missing_cells).cast("long").alias("missing_cells"),
                      F.lit(share).cast("double").alias("missing_share"),
                      F.col("duplicate_rows").cast("long").alias("duplicate_rows"))


def _kind(dtype) -> str:
    if isinstance(dtype, _NUMBERS):
        return "numeric"
    if isinstance(dtype, _DATES):
        return "date"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "unsupported"


def _distinct_counts(df: DataFrame) -> DataFrame:
    """One row with the number ``d<i>`` of distinct non-missing values of column i."""
    cells = []
    for i, f in enumerate(df.schema.fields):
        c = _hash_ready(_present(col(f.name), f.dataType), f.dataType)
        text = F.when(F.length(c) > 32, F.md5(c)).otherwise(c) if isinstance(f.dataType, T.StringType) else c.cast("string")
        cells.append(F.struct(F.lit(i).alias("i"), text.alias("value")))
    pairs = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("i").count().agg(*[F.coalesce(F.max(F.when(F.col("i") == i, F.col("count"))), F.lit(0)).alias(f"d{i}") for i in range(len(cells))])


def profile_columns(df: DataFrame, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per column: distinct non-missing values, missing and infinite cells,
    and a class (constant, unique, numeric, date, categorical,
    unsupported).  ``approx`` counts distinct values with HyperLogLog++.

    Exact distinct values are (column, value) pairs, merged on every task before
    they are shuffled; a text longer than its digest is counted by that."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        v = _present(c, f.dataType)
        if approx:
            aggs.append(F.approx_count_distinct(v, rsd).alias(f"d{i}"))
        aggs.append(F.count_if(_missing(c, f.dataType)).alias(f"m{i}"))
        inf = F.count_if(F.abs(c) == F.lit(float("inf"))) if isinstance(f.dataType, _FLOATS) else F.lit(0)
        aggs.append(inf.cast("long").alias(f"i{i}"))
    row = df.agg(*aggs) if approx else df.agg(*aggs).join(_distinct_counts(df))
    recs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("feature"), F.col(f"d{i}").cast("long").alias("distinct"),
                 F.col(f"m{i}").cast("long").alias("missing"), F.col(f"i{i}").alias("infinite"),
                 F.lit(_kind(f.dataType)).alias("kind"), F.lit(i).alias("ordinal"))
        for i, f in enumerate(fields)]))
    out = row.select("_rows", recs.alias("r")).select("_rows", "r.*")
    cls = (F.when(F.col("distinct") == 0, "unsupported").when(F.col("distinct") == 1, "constant")
           .when(F.col("distinct") == F.col("_rows"), "unique").otherwise(F.col("kind")))
    return out.select("feature", "distinct", "missing", "infinite", cls.alias("class"), "_rows", "ordinal")


def _finite_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(feature, value) for the finite non-missing values of some columns."""
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), col(n).cast("double").alias("value")) for n in names]))
    long = df.select(values.alias("kv")).select("kv.feature", "kv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))


def _numeric_names(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMBERS) and (columns is None or f.name in columns)]


def numeric_moments(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column, over finite non-missing values: the figures of
    :func:`profile_numeric` that one aggregate gives, no percentiles."""
    x, names = F.col("value"), _numeric_names(df, columns)
    moments = _finite_values(df, names).groupBy("feature").agg(
        F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.var_samp(x).alias("variance"),
        F.min(x).alias("min"), F.max(x).alias("max"), adjusted_skew(x).alias("skew"),
        adjusted_kurtosis(x).alias("kurtosis"), F.sum(x).alias("sum"), F.count_if(x == 0).alias("zeros"))
    named = df.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return named.join(moments, "feature", "left").withColumns(
        {"zeros": F.coalesce("zeros", F.lit(0)), **{c: F.when(F.col("variance") > 0, F.col(c)) for c in ("skew", "kurtosis")}})


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int | None = None) -> DataFrame:
    """Per numeric column, over finite non-missing values: moments
    (bias-adjusted skew and excess kurtosis), interpolated percentiles 5 to
    95, spread, sum, mean absolute deviation, coefficient of variation and
    the count of zeros."""
    fields, x = _numeric_names(df, columns), F.col("value")
    long, moments = _finite_values(df, fields), numeric_moments(df, columns)
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    names = ["p5", "p25", "p50", "p75", "p95"]
    if accuracy is None:
        pct = ranks.exact_quantiles(long, ["feature"], probs, names).drop("n")
    else:
        pct = ranks.approx_quantiles(long, ["feature"], probs, names, accuracy).drop("n")
    # one row per column: bounded by the number of columns
    means = F.broadcast(moments.select("feature", F.col("mean").alias("_m")))
    mad = long.join(means, "feature").groupBy("feature").agg(F.avg(F.abs(x - F.col("_m"))).alias("mad"))
    order = F.array_position(F.array(*[F.lit(f) for f in fields]), F.col("feature"))
    out = moments.join(pct, "feature", "left").join(mad, "feature", "left")
    cv = F.when(F.col("mean") != 0, F.col("std") / F.col("mean"))
    return (out.select("feature", "mean", "std", "variance", "min", "max", (F.col("max") - F.col("min")).alias("range"),
                       *names, (F.col("p75") - F.col("p25")).alias("iqr"), "skew", "kurtosis", "sum", "mad",
                       cv.alias("cv"), "zeros", order.alias("ordinal")))


def value_counts_text(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """(feature, value, count) with values as text; NULLs are left out."""
    vals = F.explode(F.array(*[
        F.struct(F.lit(prefix + c).alias("feature"), col(c).cast("string").alias("value")) for c in columns]))
    long = df.select(vals.alias("kv")).select("kv.feature", "kv.value").where(F.col("value").isNotNull())
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """(feature, rank, value, count): the k most frequent values per feature,
    ties by value text ascending."""
    w = Window.partitionBy("feature").orderBy(F.desc("count"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("feature", F.col("rank").cast("int").alias("rank"), "value", "count"))


def extremes(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """(feature, end, rank, value, count): the k smallest and largest
    distinct finite values of each column with their counts."""
    vals = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("value")) for c in columns]))
    long = (df.select(vals.alias("kv")).select("kv.feature", "kv.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    parts = []
    for end, order in (("min", F.asc("value")), ("max", F.desc("value"))):
        w = Window.partitionBy("feature").orderBy(order)
        parts.append(counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                     .select("feature", F.lit(end).alias("end"), F.col("rank").cast("int").alias("rank"),
                             "value", "count"))
    return parts[0].unionByName(parts[1])


def date_ranges(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """(feature, min, max, span_seconds) of timestamp columns."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}")]
    row = df.agg(*aggs)
    recs = F.explode(F.array(*[
        F.struct(F.lit(prefix + c).alias("feature"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)]))
    out = row.select(recs.alias("r")).select("r.*")
    span = F.expr("CAST(CAST(max - min AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return out.select("feature", "min", "max", span.alias("span_seconds"))


def profile_warnings(columns_profile: DataFrame, numeric_profile: DataFrame, string_columns: Sequence[str],
                     high_cardinality: int = 50, missing_share: float = 0.05, zeros_share: float = 0.10,
                     skew_limit: float = 20.0) -> DataFrame:
    """(feature, warning, value) for each warning that applies: constant,
    high_cardinality (string columns), missing, zeros (numeric columns) and
    skewed, with the figure that triggered it."""
    cp = columns_profile
    rows = F.col("_rows").cast("double")
    constant = cp.where(F.col("distinct") == 1).select(
        "feature", F.lit("constant").alias("warning"), F.col("distinct").cast("double").alias("value"))
    high = cp.where(F.col("feature").isin(list(string_columns)) & (F.col("distinct") > high_cardinality)).select(
        "feature", F.lit("high_cardinality").alias("warning"), F.col("distinct").cast("double").alias("value"))
    miss = cp.where(F.col("missing") / rows > missing_share).select(
        "feature", F.lit("missing").alias("warning"), (F.col("missing") / rows).alias("value"))
    num = numeric_profile.join(cp.select("feature", "_rows"), "feature")
    zeros = num.where(F.col("zeros") / rows > zeros_share).select(
        "feature", F.lit("zeros").alias("warning"), (F.col("zeros") / rows).alias("value"))
    skewed = numeric_profile.where(F.abs("skew") > skew_limit).select(
        "feature", F.lit("skewed").alias("warning"), F.col("skew").alias("value"))
    return constant.unionByName(high).unionByName(miss).unionByName(zeros).unionByName(skewed)
