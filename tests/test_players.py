import math

import pandas as pd
from pyspark.sql import functions as F

from featurelab.functions.transforms import BuiltinCall
from featurelab.jobs import players
from featurelab.jobs.common import LINES_SQL
from featurelab.operators import anomaly, clusters, drift, rollup
from featurelab.operators.expansion import engineer_features
from featurelab.plans.feature_plan import FeaturePlan

import oracle


def test_products_are_exact_and_never_infinite(spark):
    values = {1: [3.0, 3.0, 3.0], 2: [1e200, 1e200], 3: [None], 4: [1e200, 1e200, 1e-200], 5: [-2.0, 0.0], 6: [-2.0, 3.0, None],
              7: [1e-200, 1e-200, 1e200], 8: [0.5] * 3000, 9: [-1e200, 1e200]}
    df = spark.createDataFrame([(k, x) for k, xs in values.items() for x in xs], "pid long, x double").repartition(5)
    got = {r["pid"]: r["prod_x"] for r in rollup.entity_rollup(df, "pid", ["x"], ["prod"]).collect()}
    assert got[1] == 27.0 and got[2] is None and got[3] == 1.0 and got[5] == 0.0 and got[6] == -6.0 and got[8] == 0.0 and got[9] is None
    assert math.isclose(got[4], 1e200, rel_tol=1e-9) and math.isclose(got[7], 1e-200, rel_tol=1e-9)


def test_a_pandas_aggregate_beside_a_built_in_one(spark):
    @F.pandas_udf("double")
    def spread(x: pd.Series) -> float:
        return x.max() - x.min()

    df = spark.createDataFrame([(1, 2.0), (1, 7.0), (2, 4.0), (None, 9.0)], "pid long, gold double")
    rows = {r["pid"]: tuple(r)[1:] for r in rollup.entity_rollup(df, "pid", ["gold"], [("spread", spread), "count", "median"]).collect()}
    assert rows == {1: (5.0, 2, 4.5), 2: (0.0, 1, 4.0)}


def test_a_saved_plan_carries_its_added_function(spark):
    df = spark.createDataFrame([(3.0, 1.0), (1e200, 0.0), (None, 1.0)], "gold double, kills double")
    _, plan = engineer_features(df, ["gold"], {"gold": ["kills"]}, [("pow2", BuiltinCall("power", (2.0,)))], add_to_defaults=True)
    again = FeaturePlan.from_json(plan.to_json())
    rows = again.apply(df, [], ["pow2(gold)", "pow2(gold/kills)", "np.sqrt(gold)"]).collect()
    assert tuple(rows[0]) == (9.0, 2.25, math.sqrt(3.0)) and rows[1][0] is None and tuple(rows[2]) == (None,) * 3


def test_stability_index_by_hand(spark):
    rows = [("a", 0, float(x)) for x in range(1, 11)] + [("a", 1, float(x)) for x in range(1, 11)] + [("a", 2, 100.0)] * 4
    rows += [("b", 0, 5.0)] * 3 + [("b", 1, 5.0), ("b", 1, 6.0)] + [("c", 1, 1.0), ("d", 0, 1.0), ("d", 1, None)]
    got = {(r["feature"], r["period"]): (r["n"], r["psi"]) for r in
           drift.stability_index(spark.createDataFrame(rows, "feature string, period int, value double"), ["a", "b", "c", "d"], [1, 2]).collect()}
    assert len(got) == 8 and got["a", 1] == (10, 0.0)
    moved = 9 * (0.0001 - 0.1) * math.log(0.0001 / 0.1) + 0.9 * math.log(10)
    assert got["a", 2][0] == 4 and math.isclose(got["a", 2][1], moved)
    tied = (0.5 - 1) * math.log(0.5) + (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert got["b", 1][0] == 2 and math.isclose(got["b", 1][1], tied)
    assert got["b", 2] == (0, None) and got["c", 1] == (1, None) and got["d", 1] == (0, None)


def test_fence_hits_by_hand(spark):
    df = spark.createDataFrame([(1, 1, 5.0, 0.0), (1, 1, 6.0, 3.0), (1, 2, 6.0, None), (2, 1, 4.0, 0.0), (None, 1, 9.0, 9.0)],
                               "pid long, day int, x double, y double")
    assert [tuple(r) for r in anomaly.fence_hits(df, "pid", "day", {"x": 4.5, "y": -1.0, "z": None}).collect()] == [(1, 2, 2, 4)]


def _check_clusters(rows, points, k):
    """Groups by size, distances to the means of their rows, and nearest centres."""
    groups = {}
    for key, number, _ in rows:
        groups.setdefault(number, []).append(key)
    sizes = [len(groups[g]) for g in range(k)]
    assert len(groups) == k and sizes == sorted(sizes, reverse=True)
    means = [[sum(points[key][i] for key in groups[g]) / sizes[g] for i in range(len(points[groups[g][0]]))] for g in range(k)]
    away = 0
    for key, number, distance in rows:
        each = [math.dist(points[key], mean) for mean in means]
        assert math.isclose(each[number], distance, rel_tol=1e-6, abs_tol=1e-6)
        away += min(each) < each[number] - 1e-6
    assert away <= 0.001 * len(rows)


def test_clusters_are_sound_and_repeatable(spark):
    points = {i: (float(i % 7 * 10 + i % 3), float(i % 5)) for i in range(400)} | {1000: (1e6, 0.0)}
    df = spark.createDataFrame([(k, *p) for k, p in points.items()], "id long, x double, y double")
    runs = [sorted(tuple(r) for r in clusters.cluster(df.repartition(n), ["id"], ["x", "y"], 4).collect()) for n in (1, 7)]
    assert runs[0] == runs[1]
    _check_clusters(runs[0], points, 4)
    few = clusters.cluster(spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0), (4, None)], "id long, x double"), ["id"], ["x"], 4)
    assert sorted(tuple(r) for r in few.collect()) == [(1, 0, 0.0), (2, 0, 0.0), (3, 1, 0.0), (4, None, None)]
    assert clusters.cluster(df.limit(0), ["id"], ["x", "y"]).collect() == []


def test_every_player_has_the_nearest_group(spark, small_dir):
    rows = [tuple(r) for r in players.player_clusters(spark, small_dir).collect()]
    scaled = ", ".join(f"(x{i} - quantile_cont(x{i}, 0.5) OVER ()) / coalesce(nullif(quantile_cont(x{i}, 0.75) OVER () "
                       f"- quantile_cont(x{i}, 0.25) OVER (), 0), 1)" for i in range(3))
    sums = ", ".join(f"ln(1 + greatest(coalesce(sum({b}), 0), 0)) AS x{i}" for i, b in enumerate(players.CLUSTER_BASES))
    found = oracle.duck(small_dir).execute(f"WITH {LINES_SQL}, p AS (SELECT pid, {sums} FROM lines WHERE pid IS NOT NULL GROUP BY pid) SELECT pid, {scaled} FROM p").fetchall()
    points = {pid: xs for pid, *xs in found}
    assert points.keys() == {r[0] for r in rows}
    _check_clusters(rows, points, 4)
