"""Threshold screens and synthetic anomalies.

:func:`search_anomaly` keeps the rows whose feature is at or above a
threshold and reports, per entity, how many there are and their sum and
mean.  It is one filter, one partially aggregated group-by (map-side
combine, so a hot entity costs one row per task in the shuffle) and a sort
of the per-entity result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import col, plain_name
from featurelab.functions.draws import uniform_draw
from featurelab.operators.distribution import box_fences, expressed
from featurelab.operators.expansion import expansion_plan
from featurelab.operators.selection import unpivot_features


def search_anomaly(df: DataFrame, feature: str, threshold: float, keys: Sequence[str] | str,
                   level: int | None = None) -> DataFrame:
    """Entities with rows where ``feature >= threshold`` (inclusive).

    ``keys`` is the entity key; with a composite key, ``level`` picks the one
    key column to group by.  Rows with a NULL key or feature never count.
    Output: the key, ``hit_count``, ``sum_<feature>`` and ``mean_<feature>``
    over the hits only, ordered by mean then sum (both descending), then key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    group = [keys[level]] if level is not None else keys
    name = plain_name(feature)
    value = col(feature).cast("double")
    hits = df.where(value >= F.lit(float(threshold)))
    for k in group:
        hits = hits.where(col(k).isNotNull())
    sum_name, mean_name = f"sum_{name}", f"mean_{name}"
    return (hits.groupBy(*[col(k) for k in group])
            .agg(F.count(F.lit(1)).alias("hit_count"),
                 F.sum(value).alias(sum_name),
                 F.avg(value).alias(mean_name))
            .orderBy(F.desc(mean_name), F.desc(sum_name), *[col(k).asc() for k in group]))


def upper_fences(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """The upper box-plot fence of each feature's expressed values (neither NULL
    nor 0), all from one pass; None for a feature without any."""
    fences = box_fences(expressed(unpivot_features(df, [], features))).select("feature", "upper_fence").collect()
    return dict.fromkeys(features) | {r["feature"]: r["upper_fence"] for r in fences}


def fence_hits(df: DataFrame, key: str, group: str, fences: Mapping[str, float | None]) -> DataFrame:
    """Entities with expressed values strictly above their feature's fence: ``key``,
    ``features_hit`` (different features), ``groups_hit`` (different values of
    ``group``, such as days) and ``hit_count``.  Rows with a NULL key never count.

    Hits are flags in the row, so features add columns to one aggregate, not rows."""
    flags = [F.coalesce((col(f) > F.lit(top)) & (col(f) != 0), F.lit(False)).cast("long") for f, top in fences.items() if top is not None]
    if not flags:
        flags = [F.lit(0).cast("long")]
    hits = df.where(col(key).isNotNull()).select(col(key), col(group).alias("_group"), F.array(*flags).alias("_hits"))
    row_hits = F.aggregate("_hits", F.lit(0).cast("long"), lambda total, x: total + x)
    features_hit = sum((F.max(F.col("_hits")[i]) for i in range(1, len(flags))), F.max(F.col("_hits")[0]))
    return hits.where(row_hits > 0).groupBy(col(key)).agg(
        features_hit.alias("features_hit"), F.count_distinct("_group").alias("groups_hit"), F.sum(row_hits).alias("hit_count"))


def synthesize_anomalies(spark: SparkSession, df: DataFrame, partner_map: Mapping[str, Sequence[str]],
                         n: int = 100, weight_range: tuple[float, float] = (1.0, 2.0), seed: int = 7,
                         functions=None) -> DataFrame:
    """Seeded synthetic anomaly rows per base, expanded into features.

    For base ``b`` and sample ``k``: ``b = max(b) * (lo + (hi-lo) * u)`` and
    each partner ``p = mean(p) * (0.5 + 0.5 * u')`` with one draw ``u'`` per
    row, where ``u`` is :func:`uniform_draw` of ``'seed:b:k:w'`` and ``u'`` of
    ``'seed:b:k:q'``.  Then ratios and transforms as in engineer_features.
    Output is long: (base, sample_id, feature, value).

    The column statistics are one global aggregate, read back as literals;
    the ``n`` sample ids come from ``spark.range``.
    """
    lo, hi = weight_range
    bases = list(partner_map)
    stats_exprs = []
    for b in bases:
        stats_exprs.append(F.max(col(b).cast("double")).alias(f"max::{b}"))
        for p in partner_map[b]:
            stats_exprs.append(F.avg(col(p).cast("double")).alias(f"mean::{b}::{p}"))
    # column maxima and means: one row bounded by the number of columns; it
    # enters the plan as literals
    stats = df.agg(*stats_exprs).collect()[0].asDict()
    rows = spark.range(n).select(F.col("id").cast("int").alias("sample_id"))
    parts = []
    for b in bases:
        key = F.concat_ws(":", F.lit(str(seed)), F.lit(b), F.col("sample_id").cast("string"))
        u_w = uniform_draw(F.concat(key, F.lit(":w")))
        u_q = uniform_draw(F.concat(key, F.lit(":q")))
        values = {b: F.lit(stats[f"max::{b}"]).cast("double") * (F.lit(lo) + F.lit(hi - lo) * u_w)}
        for p in partner_map[b]:
            values[p] = F.lit(stats[f"mean::{b}::{p}"]).cast("double") * (F.lit(0.5) + F.lit(0.5) * u_q)
        sample = rows.select("sample_id", *[v.alias(k) for k, v in values.items()])
        plan = expansion_plan([b], {b: list(partner_map[b])}, functions)
        names = list(partner_map[b]) + [n_ for n_ in plan.names if plan.base_of(n_) == b]
        names = list(dict.fromkeys(names))
        stacked = F.explode(F.array(*[F.struct(F.lit(nm).alias("feature"),
                                               plan.column(nm, bound=True).alias("value"))
                                      for nm in names]))
        parts.append(sample.select(F.lit(b).alias("base"), "sample_id", stacked.alias("kv"))
                     .select("base", "sample_id", "kv.feature", "kv.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
