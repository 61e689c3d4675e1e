"""Exact ranks and quantiles without putting a whole group in one task.

Spark's exact ``percentile`` (and a window ordered over a whole column)
holds every distinct value of a group in one task.  That is fine for small
groups but not for a whole column of a very large table, or for a player who
owns a third of all lines.  Here ranks come from a distributed prefix sum:

1. count rows per (group, value), aggregated partially on the map side, so
   heavily repeated values collapse early;
2. range-partition those counts by (group, value) and sort within each
   partition — a hot group is spread over many partitions by its values;
3. in each partition, a pandas pass (Arrow batches) computes running counts
   per group and the totals of its first and last group;
4. the totals of the groups at the partitions' edges (two rows a partition)
   give what other partitions hold of a group, which is joined back.

The result has, per (group, value): ``cnt`` and ``below``, the number of
values in the group smaller than it.  Average ranks and interpolated
quantiles follow from those with ordinary column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.columns import col
from featurelab.session import checkpoint_root, checkpointed, ship_library

PART = "_part"
IS_TOTAL = "_is_total"


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group..., value, cnt) for the non-NULL values."""
    return (df.where(col(value_col).isNotNull())
            .groupBy(*[col(g) for g in group_cols], col(value_col).alias("value"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _running_counts(group_cols: list[str]):
    """pandas pass over one sorted partition: ``below`` within the partition,
    then the totals of its first and its last group, the only ones that may go
    on in other partitions.  The running count of a group carries across Arrow
    batches, wherever they end.  A null is a group key like any other."""

    def key_at(pdf, i):
        return tuple(None if pd.isna(v) else v for v in pdf[group_cols].iloc[i]) if group_cols else ()

    def run(batches):
        part, key, carry, totals = None, None, 0, []
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            part = int(pdf[PART].iloc[0])
            cnt = pdf["cnt"].astype("int64")
            code = pdf.groupby(group_cols, dropna=False, sort=False).ngroup() if group_cols else pd.Series(0, pdf.index)
            below = cnt.groupby(code).cumsum() - cnt
            if key_at(pdf, 0) == key:
                below += carry * (code == code.iloc[0])
            elif key is not None and not totals:
                totals.append((key, carry))
            ends = below + cnt
            if not totals and code.iloc[-1] != code.iloc[0]:
                totals.append((key_at(pdf, 0), int(ends[code == code.iloc[0]].iloc[-1])))
            key, carry = key_at(pdf, -1), int(ends.iloc[-1])
            yield pdf.assign(below=below.astype("int64"), **{IS_TOTAL: False})
        if key is not None:
            rows = [[*k, None, total, part, 0, True] for k, total in [*totals, (key, carry)]]
            tot = pd.DataFrame(rows, columns=[*group_cols, "value", "cnt", PART, "below", IS_TOTAL])
            yield tot.astype({"cnt": "int64", PART: "int32", "below": "int64"})

    return run


def _with_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where nulls match each other."""
    named = right.select(*[col(k).alias(f"_r_{k}") if k in keys else col(k) for k in right.columns])
    if not keys:
        return left.join(named)
    same = [col(k).eqNullSafe(col(f"_r_{k}")) for k in keys]
    return left.join(named, same, "left").drop(*[f"_r_{k}" for k in keys])


def cumulative_counts(counts: DataFrame, group_cols: Sequence[str], num_partitions: int | None = None,
                      broadcast_edges: bool = False) -> DataFrame:
    """Add ``below``: per group, the number of values smaller than ``value``.

    ``counts`` is the output of :func:`value_counts`.  The intermediate
    partition-local table is checkpointed (reliably, in the checkpoint
    folder) so both of its uses see the same partitioning.  With
    ``broadcast_edges`` the totals at the partitions' edges, two rows a
    partition, go to every task, so the counts are not shuffled to meet them.
    """
    spark = counts.sparkSession
    ship_library(spark)
    checkpoint_root(spark)
    groups = list(group_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(n, *[col(g) for g in groups], F.col("value"))
              .sortWithinPartitions(*[col(g) for g in groups], F.col("value"))
              .withColumn(PART, F.spark_partition_id()))
    fields = [f for f in ranged.schema.fields]
    out_schema = T.StructType(fields + [T.StructField("below", T.LongType()),
                                        T.StructField(IS_TOTAL, T.BooleanType())])
    local = checkpointed(ranged.mapInPandas(_running_counts(groups), out_schema))
    totals = local.where(F.col(IS_TOTAL)).select(PART, *groups, F.col("cnt").alias("part_total"))
    by_group = Window.partitionBy(*[col(g) for g in groups]).orderBy(PART).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(PART, *groups,
                            F.coalesce(F.sum("part_total").over(by_group), F.lit(0)).alias("offset"))
    rows = local.where(~F.col(IS_TOTAL))
    joined = _with_groups(rows, F.broadcast(offsets) if broadcast_edges else offsets, [PART, *groups])
    below = F.col("below") + F.coalesce("offset", F.lit(0))
    return joined.select(*[col(g) for g in groups], "value", "cnt", below.alias("below"))


def average_ranks(cum: DataFrame) -> DataFrame:
    """Add ``rank``: the average 1-based rank of tied values."""
    return cum.withColumn("rank", F.col("below") + (F.col("cnt") + 1) / 2.0)


def group_sizes(cum: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., n) from cumulative counts."""
    return cum.groupBy(*[col(g) for g in group_cols]).agg(F.sum("cnt").alias("n"))


def exact_quantiles(long: DataFrame, group_cols: Sequence[str], probs: Sequence[float],
                    names: Sequence[str] | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Interpolated quantiles of ``value`` per group, one column per prob.

    ``long`` has the group columns and a ``value`` column.  The quantile at
    p is x[h] interpolated linearly, h = (n - 1) p over the sorted non-NULL
    values (0-based), as in the usual "linear" definition.  Groups without
    values are absent.  Output: (group..., n, q_0, q_1, ...) or the given
    ``names``.  No group, however hot, is gathered into one task.
    ``counted`` gives the cumulative counts of ``long`` where they are at hand.
    Its groups must stay few as tables grow, like features: their sizes are broadcast.
    """
    groups = list(group_cols)
    names = list(names) if names else [f"q_{i}" for i in range(len(probs))]
    if not groups:
        return exact_quantiles(long.withColumn("_all", F.lit(0)), ["_all"], probs, names).drop("_all")
    cum = cumulative_counts(value_counts(long, groups, "value"), groups) if counted is None else counted
    sizes = group_sizes(cum, groups)
    j = _with_groups(cum, sizes if counted is None else F.broadcast(sizes), groups)
    hit_exprs, aggs = [], []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        in_lo = (F.col("below") <= lo) & (lo < F.col("below") + F.col("cnt"))
        in_hi = (F.col("below") <= hi) & (hi < F.col("below") + F.col("cnt"))
        hit_exprs += [in_lo, in_hi]
        aggs += [F.max(F.when(in_lo, F.col("value"))).alias(f"_lo{i}"),
                 F.max(F.when(in_hi, F.col("value"))).alias(f"_hi{i}"),
                 F.first(h - lo).alias(f"_fr{i}")]
    any_hit = hit_exprs[0]
    for e in hit_exprs[1:]:
        any_hit = any_hit | e
    picked = (j.where(any_hit).groupBy(*[col(g) for g in groups])
              .agg(F.first("n").alias("n"), *aggs))
    outs = [(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(nm)
            for i, nm in enumerate(names)]
    return picked.select(*groups, "n", *outs)


def approx_quantiles(long: DataFrame, group_cols: Sequence[str], probs: Sequence[float],
                     names: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Quantiles by ``percentile_approx``: each is an actual value whose rank
    is within n/accuracy of the exact rank.  One partially aggregated pass."""
    groups = list(group_cols)
    names = list(names) if names else [f"q_{i}" for i in range(len(probs))]
    q = F.percentile_approx(F.col("value"), [float(p) for p in probs], accuracy)
    agg = (long.where(F.col("value").isNotNull()).groupBy(*[col(g) for g in groups])
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
