"""Groups of similar rows by k-means, the same on every run.

Each round is one aggregate over the table: rows find their nearest centre, and
counts and sums per group come back, one row a group.  Sums are taken over fixed
decimals, so they do not depend on the order in which tasks finish, and the first
centres come from quantiles instead of a draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import col
from featurelab.operators import ranks
from featurelab.session import checkpointed

#: Coordinates are summed in units of 10^-9.
UNITS = 1e9
Centre = tuple[float, ...]


def _distance(columns: Sequence[str], centre: Centre) -> Column:
    total = F.lit(0.0)
    for name, at in zip(columns, centre):
        total = total + (col(name) - F.lit(at)) * (col(name) - F.lit(at))
    return F.sqrt(total)


def _nearest(columns: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Distance and number of the nearest centre, the first of equal ones."""
    each = [F.struct(_distance(columns, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return F.least(*each) if len(each) > 1 else each[0]


def _means(points: DataFrame, columns: Sequence[str], group: Column) -> dict[int, tuple[int, Centre]]:
    """Size and mean of every group that has rows."""
    sums = [F.sum((col(c) * UNITS).cast("decimal(28,0)")).alias(f"s{i}") for i, c in enumerate(columns)]
    rows = points.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n"), *sums).collect()
    return {r["g"]: (r["n"], tuple(float(r[f"s{i}"] / r["n"]) / UNITS for i in range(len(columns)))) for r in rows}


def _first_centres(points: DataFrame, columns: Sequence[str], k: int) -> list[Centre]:
    """The means of ``k`` slices of about equal size along the sum of coordinates."""
    total = sum((col(c) for c in columns[1:]), col(columns[0]))
    cuts = [f"c{i}" for i in range(1, k)]
    edges = ranks.exact_quantiles(points.select(total.alias("value")), [], [i / k for i in range(1, k)], cuts).first() if k > 1 else None
    piece = F.lit(0)
    for name in cuts:
        piece = piece + F.when(total > F.lit(edges[name]), 1).otherwise(0)
    return [centre for _, (_, centre) in sorted(_means(points, columns, piece).items())]


def _farthest(points: DataFrame, columns: Sequence[str], centres: Sequence[Centre]) -> Centre | None:
    """The row farthest from its centre; None when every row lies on one."""
    place = F.struct(_nearest(columns, centres)["distance"].alias("distance"), *[col(c).alias(f"x{i}") for i, c in enumerate(columns)])
    far = points.agg(F.max(place).alias("far")).first()["far"]
    return tuple(far[1:]) if far["distance"] > 0 else None


def cluster(df: DataFrame, keys: Sequence[str], columns: Sequence[str], k: int = 4, moved: float = 0.0005) -> DataFrame:
    """``keys``, ``cluster`` and ``distance`` of every row of ``df``.

    Rows go to the nearest of ``k`` centres until at most the share ``moved`` of them
    would change with the centres' next move.  ``distance`` is Euclidean, to the mean
    of the group's rows.  Groups are numbered from 0 by size, largest first.  A group
    that runs empty starts again at the row farthest from its centre, so groups are
    fewer than ``k`` only where there are fewer different rows.  Rows with a null
    coordinate have a null ``cluster`` and ``distance``."""
    points = checkpointed(df.select(*[col(c) for c in keys], *[col(c).cast("double").alias(c) for c in columns]))
    whole = points.dropna(subset=list(columns))
    size = whole.count()
    if not size:
        return points.select(*keys, F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    centres = _first_centres(whole, columns, k)
    while True:
        groups = _means(whole, columns, _nearest(columns, centres)["cluster"])
        held = [centres[i] for i in sorted(groups)]
        if len(held) < k and (far := _farthest(whole, columns, held)):
            centres = [*held, far]
            continue
        means = [groups[i][1] for i in sorted(groups)]
        changed = whole.where(_nearest(columns, held)["cluster"] != _nearest(columns, means)["cluster"]).count()
        if changed <= moved * size:
            break
        centres = means
    order = sorted(range(len(held)), key=lambda i: (-groups[sorted(groups)[i]][0], means[i]))
    at = _nearest(columns, held)["cluster"]
    number, distance = F.lit(None).cast("int"), F.lit(None).cast("double")
    for new, old in enumerate(order):
        number = F.when(at == old, new).otherwise(number)
        distance = F.when(at == old, _distance(columns, means[old])).otherwise(distance)
    known = F.lit(True)
    for c in columns:
        known = known & col(c).isNotNull()
    return points.select(*keys, F.when(known, number).alias("cluster"), F.when(known, distance).alias("distance"))
