"""Distribution tables: sparsity, summaries, box statistics and histograms.

Every operator takes a *long* table with a ``feature`` column and a
``value`` column (see :func:`featurelab.operators.selection.unpivot_features`)
so one scan serves any number of features and results are one row per
feature (or per feature and bin).  Quantiles come from the distributed
exact machinery in :mod:`featurelab.operators.ranks`, or from
``percentile_approx`` when ``accuracy`` is given.  Per-feature results such
as fences and ranges are bounded by the number of features and meet the
rows in broadcast joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators import ranks



def is_expressed(value: str = "value"):
    """Neither NULL nor 0."""
    return F.col(value).isNotNull() & (F.col(value) != 0)


def expressed(long: DataFrame) -> DataFrame:
    """Rows whose value is neither NULL nor 0."""
    return long.where(is_expressed())


def quantiles(long: DataFrame, group_cols: Sequence[str], probs: Sequence[float],
              names: Sequence[str], accuracy: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Exact interpolated quantiles, or approximate ones with ``accuracy``.
    The exact ones are read from ``counted``, the cumulative counts, if given."""
    if accuracy is None:
        return ranks.exact_quantiles(long, group_cols, probs, names, counted)
    return ranks.approx_quantiles(long, group_cols, probs, names, accuracy)


def sparsity_profile(long: DataFrame) -> DataFrame:
    """Per feature: total, null, zero and expressed counts, and each as a
    share of the total rounded half to even to 2 places."""
    v = F.col("value")
    counts = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v == 0).alias("zero_count"), F.count_if(is_expressed()).alias("expressed_count"))
    shares = [F.bround(F.col(c) / F.col("total"), 2).alias(c.replace("_count", "") + "_ratio")
              for c in ("total", "null_count", "zero_count", "expressed_count")]
    return counts.select("feature", "total", "null_count", "zero_count", "expressed_count", *shares)


def summary_stats(long: DataFrame, digits: int | None = 4, accuracy: int | None = None) -> DataFrame:
    """Per feature over non-NULL values (zeros kept): min, median, max, mean;
    rounded half to even to ``digits`` places unless ``digits`` is None."""
    basic = long.groupBy("feature").agg(
        F.min("value").alias("min"), F.max("value").alias("max"), F.avg("value").alias("mean"))
    med = quantiles(long, ["feature"], [0.5], ["median"], accuracy).drop("n")
    out = basic.join(med, "feature", "left")
    r = (lambda c: F.bround(F.col(c), digits)) if digits is not None else F.col
    return out.select("feature", r("min").alias("min"), r("median").alias("median"),
                      r("max").alias("max"), r("mean").alias("mean"))


def box_fences(long: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Per feature: n, q1, median, q3, iqr and the 1.5 IQR fences."""
    q = quantiles(long, ["feature"], [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)
    iqr = F.col("q3") - F.col("q1")
    return q.select("feature", "n", "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                    (F.col("q3") + 1.5 * iqr).alias("upper_fence"))


def box_stats(long: DataFrame, accuracy: int | None = None, features: Sequence[str] = ()) -> DataFrame:
    """Box-plot statistics of the non-NULL values of ``long`` per feature:
    quartiles, fences, whiskers (extreme values inside the fences) and the
    number of values outside them.  Filter ``long`` first to choose which
    values count (e.g. :func:`expressed`).  Each of ``features`` has a row even
    without values: ``n`` 0 and the rest null."""
    vals = long.where(F.col("value").isNotNull())
    fences = box_fences(vals, accuracy)
    v, lo, hi = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    # one row per feature: broadcast, bounded by the number of features
    tagged = vals.join(F.broadcast(fences.select("feature", "lower_fence", "upper_fence")), "feature")
    whiskers = tagged.groupBy("feature").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"), F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))
    stats = fences.join(whiskers, "feature", "left")
    if features:
        stats = long.sparkSession.createDataFrame([(f,) for f in features], "feature string").join(stats, "feature", "left")
    return (stats.select("feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                    "lower_whisker", "upper_whisker", "outliers"))


def box_outliers(long: DataFrame, keys: Sequence[str], accuracy: int | None = None) -> DataFrame:
    """(keys..., feature, value, side) for values beyond the fences of their
    feature; side is 'low' or 'high'."""
    vals = long.where(F.col("value").isNotNull())
    fences = box_fences(vals, accuracy).select("feature", "lower_fence", "upper_fence")
    v = F.col("value")
    j = vals.join(F.broadcast(fences), "feature")
    side = F.when(v < F.col("lower_fence"), "low").when(v > F.col("upper_fence"), "high")
    return j.select(*keys, "feature", "value", side.alias("side")).where(F.col("side").isNotNull())


def histogram(long: DataFrame, group_cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of the non-NULL values per group.

    Each group spans its own [min, max] (v +- 0.5 when constant); value x
    falls in bin min(floor((x - lo) * bins / (hi - lo)), bins - 1).  All
    bins appear, empty ones with count 0; a group without values has none.
    Output: (group..., bin, bin_lo, bin_hi, count)."""
    groups = list(group_cols)
    vals = long.where(F.col("value").isNotNull())
    rng = vals.groupBy(*groups).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    const = F.col("lo") == F.col("hi")
    rng = rng.select(*groups, F.when(const, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                     F.when(const, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    # one row per group: bounded by the number of groups (features x sides)
    binned = vals.join(F.broadcast(rng), groups).select(
        *groups, F.least(F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))),
                         F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    width = (F.col("hi") - F.col("lo")) / bins
    grid = (rng.select(*groups, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .select(*groups, "bin", (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi")))
    return (grid.join(counts, [*groups, "bin"], "left")
            .select(*groups, "bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def split_histogram(long: DataFrame, threshold: float, bins: int = 30) -> DataFrame:
    """Histograms of the values on each side of ``threshold`` ('data' for
    <= threshold, 'data_outlier' above), each side over its own range."""
    v = F.col("value")
    sided = long.where(v.isNotNull()).withColumn(
        "side", F.when(v <= F.lit(float(threshold)), "data").otherwise("data_outlier"))
    return histogram(sided, ["feature", "side"], bins)


def _counted_sets(long: DataFrame) -> DataFrame:
    """Cumulative counts per feature and value set, 'all' non-NULL values and the
    'expressed' ones.  The values are counted once: without the zeros, each
    positive value has just that many fewer below it."""
    v = F.col("value")
    every = ranks.cumulative_counts(ranks.value_counts(long, ["feature"], "value"), ["feature"], broadcast_edges=True)
    zeros = every.where(v == 0).select("feature", F.col("cnt").alias("zeros"))
    above_zeros = F.when(v > 0, F.coalesce("zeros", F.lit(0))).otherwise(0)
    sets = F.explode(F.array(F.struct(F.lit("all").alias("set"), F.col("below").alias("below")),
                             F.struct(F.lit("expressed").alias("set"), (F.col("below") - above_zeros).alias("below"))))
    # zeros: one row per feature
    return (every.join(F.broadcast(zeros), "feature", "left").select("feature", "value", "cnt", sets.alias("s"))
            .select("feature", "s.set", "value", "cnt", "s.below").where((F.col("set") == "all") | (v != 0)))


def family_report(long: DataFrame, threshold: float, accuracy: int | None = None) -> DataFrame:
    """One row per feature: sparsity counts; min, median, max, mean over
    non-NULL values (unrounded); q1, q3 and whiskers of the expressed values;
    and the expressed values <= and > ``threshold``.

    The median of all values and the quartiles of the expressed values come
    from one quantile pass grouped by (feature, value set), all else from one
    aggregate that they are broadcast to."""
    v, e, t = F.col("value"), is_expressed(), F.lit(float(threshold))
    both = (long.where(v.isNotNull()).withColumn("set", F.lit("all"))
            .unionByName(long.where(e).withColumn("set", F.lit("expressed"))))
    q = quantiles(both, ["feature", "set"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy,
                  _counted_sets(long) if accuracy is None else None)
    of = lambda name, value_set: F.max(F.when(F.col("set") == value_set, F.col(name)))
    box = q.groupBy("feature").agg(of("q2", "all").alias("median"), of("q1", "expressed").alias("q1"),
                                   of("q3", "expressed").alias("q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    # box: one row per feature, bounded by the number of features
    out = long.join(F.broadcast(box), "feature", "left").groupBy("feature", "median", "q1", "q3").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(v.isNull()).alias("null_count"),
        F.count_if(v == 0).alias("zero_count"), F.count_if(e).alias("expressed_count"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.min(F.when(e & (v >= F.col("q1") - reach), v)).alias("lower_whisker"),
        F.max(F.when(e & (v <= F.col("q3") + reach), v)).alias("upper_whisker"),
        F.count_if(e & (v <= t)).alias("data_count"), F.count_if(e & (v > t)).alias("outlier_count"))
    return out.select("feature", "total", "null_count", "zero_count", "expressed_count", "min", "median",
                      "max", "mean", "q1", "q3", "lower_whisker", "upper_whisker", "data_count", "outlier_count")
