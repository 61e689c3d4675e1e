import math

import pytest
from pyspark.sql import functions as F

from featurelab.functions.columns import col
from featurelab.operators import expansion
from featurelab.plans.feature_plan import FeaturePlan, resolve_names
from featurelab.sources.lines import bind_table

from fixtures import by_id, edge


def test_ratio_with_and_without_offset(spark):
    df = edge(spark)
    out, _ = expansion.ratio_features(df, {"gold": ["playtime"]})
    got = {k: r["gold/playtime"] for k, r in by_id(out).items()}
    assert got == {1: 2.0, 2: 0.0, 3: 3.0, 4: None, 5: 5.0, 6: 500.0, 7: None, 8: None}
    out0, _ = expansion.ratio_features(df, {"gold": ["playtime"]}, offset=0)
    got0 = {k: r["gold/playtime"] for k, r in by_id(out0).items()}
    assert got0[1] == 2.5 and got0[2] is None and got0[7] == 1.0 and got0[4] is None
    assert got0[3] == pytest.approx(3.333333, abs=1e-6)


def test_merge_sum_is_missing_when_any_input_is(spark):
    out, bases, _ = expansion.merge_base(edge(spark), "merged", ["gold", "kills"], ["gold", "kills", "playtime"])
    got = {k: r["merged"] for k, r in by_id(out).items()}
    assert got == {1: 11.0, 2: 0.0, 3: 34.0, 4: None, 5: None, 6: 1005.0, 7: -1.0, 8: None}
    assert bases == ["playtime", "merged"]
    assert "gold" in out.columns


def test_merge_reducers_skip_nulls(spark):
    df = edge(spark)
    for reducer, want in [("max", 10.0), ("min", 1.0), ("mean", 5.5), ("nansum", 11.0)]:
        out, _, _ = expansion.merge_base(df, "m", ["gold", "kills"], reducer=reducer)
        assert by_id(out)[1]["m"] == want
    out, _, _ = expansion.merge_base(df, "m", ["gold", "kills"], reducer="nansum")
    assert by_id(out)[8]["m"] == 0.0
    out, _, _ = expansion.merge_base(df, "m", ["gold", "kills"], reducer="max")
    assert by_id(out)[4]["m"] == 2.0


def test_products_include_a_column_with_itself(spark):
    out, plan = expansion.interaction_features(edge(spark), ["gold", "playtime"], ["playtime"])
    assert plan.names == ["(gold*playtime)", "(playtime*playtime)"]
    got = {k: r["(gold*playtime)"] for k, r in by_id(out).items()}
    assert got == {1: 40.0, 2: 0.0, 3: 270.0, 4: None, 5: 60.0, 6: 1000.0, 7: 1.0, 8: None}


def test_engineer_order_width_and_null_rules(spark):
    out, plan = expansion.engineer_features(edge(spark), ["gold"], {"gold": ["playtime", "kills"]},
                                            keys=["row_id"])
    assert out.columns == ["row_id", "gold", "gold/playtime", "gold/kills", "np.log1p(gold)", "np.sqrt(gold)",
                           "np.log1p(gold/playtime)", "np.sqrt(gold/playtime)", "np.log1p(gold/kills)",
                           "np.sqrt(gold/kills)"]
    rows = by_id(out)
    assert rows[7]["np.log1p(gold)"] is None          # log1p(-1) is undefined
    assert rows[7]["np.sqrt(gold)"] is None           # sqrt(-1) is undefined
    assert rows[1]["np.log1p(gold)"] == pytest.approx(math.log1p(10))
    assert rows[4]["np.sqrt(gold/kills)"] is None     # NULL stays NULL
    assert len(plan.family("gold")) == 9


def test_empty_function_list_gives_ratios_only(spark):
    out, _ = expansion.engineer_features(edge(spark), ["gold"], {"gold": ["kills"]}, functions=[])
    assert out.columns == ["gold", "gold/kills"]


def test_binding_turns_nan_and_infinity_into_null(spark):
    df = spark.createDataFrame([(1, float("nan"), float("inf"), 2.0), (2, 1.0, float("-inf"), None)],
                               "k long, a double, b double, c double")
    bound = bind_table(df, ["k"], ["a", "b", "c"])
    rows = by_id(bound, "k")
    assert rows[1]["a"] is None and rows[1]["b"] is None and rows[1]["c"] == 2.0
    assert rows[2]["b"] is None
    assert bind_table(bound, ["k"], ["a", "b", "c"]).collect() == bound.collect()
    with pytest.raises(ValueError):
        bind_table(df, ["k"], ["a", "A"])


def test_replay_equals_generation_and_plans_round_trip(spark):
    df = edge(spark)
    gen, plan = expansion.engineer_features(df, ["gold"], {"gold": ["kills"]}, keys=["row_id"])
    names = ["np.log1p(gold/kills)", "gold/kills"]
    saved = FeaturePlan.from_json(plan.to_json())
    replayed = saved.apply(df, ["row_id"], names)
    from_names = resolve_names(names, df.columns).apply(df, ["row_id"], names)
    want = gen.select("row_id", *[col(n) for n in names]).orderBy("row_id").collect()
    assert replayed.orderBy("row_id").collect() == want
    assert from_names.orderBy("row_id").collect() == want


def test_caller_transform_under_its_own_name(spark):
    out, _ = expansion.engineer_features(edge(spark), ["gold"], {}, functions=[("square", lambda c: c * c)],
                                         plain=True)
    assert out.columns == ["gold", "square_gold"]
    assert out.where(F.col("gold") == 30).collect()[0]["square_gold"] == 900.0
