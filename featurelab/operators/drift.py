"""How far a feature's distribution has moved since a reference period.

The reference values give the bins, by their deciles.  The population stability
index compares the shares of two periods in them: 0 for equal ones, and above about
0.25 old thresholds no longer mean what they did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators import ranks

#: Shares below this count as this, so an empty bin gives a finite index.
LEAST_SHARE = 0.0001


def stability_index(long: DataFrame, features: Sequence[str], periods: Sequence[int], reference: int = 0) -> DataFrame:
    """One row per feature and period: ``feature``, ``period``, ``n`` values and
    ``psi``, the sum of (p - q) ln(p / q) over the bins, p and q being the shares of
    the period and of ``reference``.

    ``long`` has ``feature``, ``period`` and ``value``; null values do not count.
    Bins end at the distinct deciles of the reference values, each value in the bin
    of the first decile not below it.  ``psi`` is null when either period has no
    values.  ``long`` is read twice."""
    values = long.where(F.col("value").isNotNull())
    names = [f"d{i}" for i in range(1, 10)]
    deciles = ranks.exact_quantiles(values.where(F.col("period") == reference), ["feature"], [i / 10 for i in range(1, 10)], names)
    edges = deciles.select("feature", F.array_distinct(F.array(*names)).alias("edges"))
    # One row per feature.
    binned = values.join(F.broadcast(edges), "feature", "left").select(
        "feature", "period", F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0)).alias("bin"))
    counts = binned.groupBy("feature", "period", "bin").count().groupBy("feature", "period").agg(
        F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"))

    before = counts.where(F.col("period") == reference).select("feature", F.col("n").alias("n0"), F.col("bins").alias("bins0"))
    wanted = long.sparkSession.createDataFrame([(f, p) for f in features for p in periods], "feature string, period int")
    both = wanted.join(counts, ["feature", "period"], "left").join(before, "feature", "left").join(edges, "feature", "left")

    def share(bins: str, n: str, k):
        return F.greatest(F.coalesce(F.try_element_at(F.col(bins), k), F.lit(0)) / F.col(n), F.lit(LEAST_SHARE))

    def add(total, k):
        p, q = share("bins", "n", k), share("bins0", "n0", k)
        return total + (p - q) * F.ln(p / q)

    psi = F.aggregate(F.sequence(F.lit(0), F.size("edges")), F.lit(0.0), add)
    has_both = F.col("n").isNotNull() & F.col("n0").isNotNull()
    return both.select("feature", "period", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(has_both, psi).alias("psi"))
