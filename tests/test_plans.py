import json
import math
import os

from featurelab.plans.feature_plan import FeaturePlan, resolve_names
from featurelab.plans.picks import classify_picks, plan_from_picks, write_plans
from featurelab.session import run_folder


def _picks(spark):
    # made-up saved picks: a padded name, a repeat, a case mismatch and a function of a function
    rows = [("p1", 1, "gold/kills"), ("p1", 2, " gold "), ("p1", 3, "gold/kills"), ("p1", 4, "GOLD/kills"),
            ("p2", 1, "np.log1p(np.sqrt(gold))"), ("p2", 2, "(gold*kills)")]
    return spark.createDataFrame(rows, "plan_id string, position int, feature_name string")


def test_classified_plans_round_trip_through_json(spark):
    classified = classify_picks(_picks(spark), ["gold", "kills"])
    got = {(r["plan_id"], r["position"]): (r["name"], r["kind"], list(r["inputs"]), r["function"])
           for r in classified.collect()}
    assert got == {("p1", 1): ("gold/kills", "ratio", ["gold", "kills"], "divide"),
                   ("p1", 2): ("gold", "column", ["gold"], None),
                   ("p1", 4): ("GOLD/kills", "unknown", [], None),
                   ("p2", 1): ("np.log1p(np.sqrt(gold))", "transform", ["np.sqrt(gold)"], "log1p"),
                   ("p2", 2): ("(gold*kills)", "product", ["gold", "kills"], "multiply")}
    out = f"{run_folder(spark, 'plan_test')}/plans"
    write_plans(classified, out)
    docs = {}
    for folder in os.listdir(out):
        if folder.startswith("plan_id="):
            for f in os.listdir(os.path.join(out, folder)):
                if f.endswith(".json"):
                    for line in open(os.path.join(out, folder, f)):
                        docs[folder.split("=", 1)[1]] = json.loads(line)
    assert [f["position"] for f in docs["p1"]["features"]] == [1, 2, 4]
    assert docs["p2"]["features"][0]["kind"] == "transform"


def test_a_plan_from_picks_replays_and_saves(spark):
    plan, names = plan_from_picks(_picks(spark), "p2", ["gold", "kills"])
    assert names == ["np.log1p(np.sqrt(gold))", "(gold*kills)"]
    again = FeaturePlan.from_json(plan.to_json())
    df = spark.createDataFrame([(4.0, 2.0)], "gold double, kills double")
    row = again.apply(df, [], names, plain=True).collect()[0]
    assert row["log1p_sqrt_gold"] == math.log1p(2.0) and row["gold_x_kills"] == 8.0


def test_features_of_features_do_not_grow_with_every_step(spark):
    names = ["np.sqrt(np.log1p(np.sqrt(np.log1p(gold/kills))))", "np.log1p(gold/kills)", "gold"]
    df = spark.createDataFrame([(1, 8.0, 1.0), (2, 8.0, -1.0), (3, float("nan"), 1.0)], "logid long, gold double, kills double")
    out = resolve_names(names, df.columns).apply(df, ["logid"], names)
    assert out._jdf.queryExecution().analyzed().toString().count("try_divide") <= 3
    deep = math.sqrt(math.log1p(math.sqrt(math.log1p(4.0))))
    assert out.columns == ["logid", *names]
    assert sorted(out.collect())[0] == (1, deep, math.log1p(4.0), 8.0)
    assert sorted(map(tuple, out.where("logid > 1").collect())) == [(2, None, None, 8.0), (3, None, None, None)]
