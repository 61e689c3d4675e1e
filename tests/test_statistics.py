import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featurelab.operators import anomaly, distribution, ranks, rollup, scaling, selection

from fixtures import by_id, edge


def _long(df, features):
    return selection.unpivot_features(df, ["row_id"], features)


def test_rollup_of_gold(spark):
    out = rollup.entity_rollup(edge(spark), "pid", ["gold"])
    rows = by_id(out, "pid")
    assert rows[1]["sum_gold"] == 40 and rows[1]["median_gold"] == 10 and rows[1]["count_gold"] == 3
    assert rows[1]["std_gold"] == pytest.approx(15.275252, abs=1e-6)
    assert rows[1]["skew_gold"] == pytest.approx(0.935220, abs=1e-6)
    assert rows[2]["std_gold"] is None and rows[2]["skew_gold"] is None and rows[2]["median_gold"] == 20
    assert rows[3]["median_gold"] == 499.5 and rows[3]["std_gold"] == pytest.approx(707.813888, abs=1e-6)
    assert rows[4]["sum_gold"] == 0 and rows[4]["count_gold"] == 0 and rows[4]["median_gold"] is None


def test_skew_is_zero_for_a_constant_group(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 5.0)], "pid long, x double")
    assert rollup.entity_rollup(df, "pid", ["x"], ["skew"]).collect()[0]["skew_x"] == 0.0


def test_sparsity_summary_and_box(spark):
    long = _long(edge(spark), ["gold"])
    sp = distribution.sparsity_profile(long).collect()[0]
    assert (sp["total"], sp["null_count"], sp["zero_count"], sp["expressed_count"]) == (8, 2, 1, 5)
    assert (sp["total_ratio"], sp["null_ratio"], sp["zero_ratio"], sp["expressed_ratio"]) == (1.0, 0.25, 0.12, 0.62)
    s = distribution.summary_stats(long).collect()[0]
    assert (s["min"], s["median"], s["max"], s["mean"]) == (-1.0, 15.0, 1000.0, 176.5)
    b = distribution.box_stats(distribution.expressed(long)).collect()[0]
    assert (b["q1"], b["median"], b["q3"]) == (10.0, 20.0, 30.0)
    assert (b["lower_fence"], b["upper_fence"], b["lower_whisker"], b["upper_whisker"], b["outliers"]) == \
        (-20.0, 60.0, -1.0, 30.0, 1)
    out = distribution.box_outliers(distribution.expressed(long), ["row_id"]).collect()
    assert [(r["row_id"], r["side"]) for r in out] == [(6, "high")]


def _family(spark):
    values = {"mixed": [-4.0, -1.0, 0.0, -0.0, None, 2.0, 2.0, 3.0, 50.0], "zeros": [0.0, 0.0, None],
              "empty": [None, None], "below": [-3.0, -2.0, 0.0, -1.0]}
    return spark.createDataFrame([(f, x) for f, xs in values.items() for x in xs], "feature string, value double")


def test_family_report_of_negative_zero_and_missing_values(spark):
    rows = by_id(distribution.family_report(_family(spark), 2.5), "feature")
    shown = ["total", "null_count", "zero_count", "expressed_count", "min", "median", "max", "mean", "q1", "q3",
             "lower_whisker", "upper_whisker", "data_count", "outlier_count"]
    assert {f: [r[c] for c in shown] for f, r in rows.items()} == {
        "mixed": [9, 1, 2, 6, -4.0, 1.0, 50.0, 6.5, -0.25, 2.75, -4.0, 3.0, 4, 2],
        "zeros": [3, 1, 2, 0, 0.0, 0.0, 0.0, 0.0, None, None, None, None, 0, 0],
        "empty": [2, 2, 0, 0, None, None, None, None, None, None, None, None, 0, 0],
        "below": [4, 0, 1, 3, -3.0, -1.5, 0.0, -1.5, -2.5, -1.5, -3.0, -1.0, 3, 0]}


def test_family_report_shuffles_each_value_once(spark, monkeypatch):
    ranked, whole = [], ranks.cumulative_counts
    monkeypatch.setattr(ranks, "cumulative_counts", lambda counts, *a, **k: ranked.append(counts) or whole(counts, *a, **k))
    long = _family(spark)
    distribution.family_report(long, 2.5)
    assert sum(c.count() for c in ranked) == long.where("value IS NOT NULL").distinct().count()


def test_histogram_bins_cover_all_values(spark):
    long = _long(edge(spark), ["gold", "playtime"])
    h = distribution.histogram(long, ["feature"]).toPandas()
    assert len(h) == 60
    assert h.groupby("feature")["count"].sum().to_dict() == {"gold": 6, "playtime": 8}
    assert h[(h.feature == "gold")].sort_values("bin")["count"].iloc[-1] == 1   # the maximum lands in bin 29
    const = spark.createDataFrame([(1, 7.0), (2, 7.0)], "row_id long, value double").withColumn("feature", F.lit("c"))
    hc = distribution.histogram(const, ["feature"]).orderBy("bin").collect()
    assert hc[0]["bin_lo"] == 6.5 and hc[-1]["bin_hi"] == pytest.approx(7.5) and sum(r["count"] for r in hc) == 2


def test_scalers(spark):
    df = edge(spark)
    robust = scaling.fit_robust(df, ["gold"]).transform(df, ["gold"], ["row_id"])
    rows = by_id(robust)
    assert rows[1]["gold"] == pytest.approx(-0.2) and rows[6]["gold"] == pytest.approx(39.4)
    assert rows[4]["gold"] is None
    std = scaling.fit_standard(df, ["gold"])
    assert std.params["gold"]["scale"] == pytest.approx(368.439841, abs=1e-6)
    const = spark.createDataFrame([(1, 3.0), (2, 3.0)], "row_id long, c double")
    mm = scaling.fit_minmax(const, ["c"]).transform(const, ["c"], ["row_id"]).collect()
    assert [r["c"] for r in mm] == [0.0, 0.0]
    ma = scaling.fit_maxabs(df, ["gold"]).transform(df, ["gold"], ["row_id"])
    assert by_id(ma)[7]["gold"] == pytest.approx(-0.001) and by_id(ma)[2]["gold"] == 0.0
    norm = scaling.row_normalize(df, ["gold", "kills"], ["row_id"])
    r1 = by_id(norm)[1]
    assert r1["gold"] ** 2 + r1["kills"] ** 2 == pytest.approx(1.0)
    assert by_id(norm)[2]["gold"] == 0.0


def test_search_anomaly_order_and_inclusive_threshold(spark):
    out = anomaly.search_anomaly(edge(spark), "gold", 10, "pid").collect()
    assert [(r["pid"], r["hit_count"], r["sum_gold"], r["mean_gold"]) for r in out] == [
        (3, 1, 1000.0, 1000.0), (1, 2, 40.0, 20.0), (2, 1, 20.0, 20.0)]


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    groups = np.where(rng.random(4000) < 0.34, "hot", rng.choice(["a", "b", "c"], 4000))
    values = np.round(rng.normal(0, 50, 4000))
    pdf = pd.DataFrame({"g": groups, "value": values})
    df = spark.createDataFrame(pdf)
    for parts, batch in ((1, 1), (5, 2), (2, 3), (3, 10), (4, 10_000)):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = ranks.exact_quantiles(df, ["g"], [0.1, 0.5, 0.9]).toPandas().set_index("g")
        for g, sub in pdf.groupby("g"):
            want = np.quantile(sub["value"], [0.1, 0.5, 0.9])
            assert got.loc[g, ["q_0", "q_1", "q_2"]].tolist() == pytest.approx(want.tolist())
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_overview_counts_nan_and_signed_zero_rows_as_duplicates(spark):
    from featurelab.operators.profile import profile_overview
    nan = float("nan")
    df = spark.createDataFrame([(1, nan, "a"), (1, nan, "a"), (2, 0.0, None), (2, -0.0, None), (3, 1.0, "b")],
                               "k long, x double, s string")
    row = profile_overview(df).collect()[0]
    assert (row["n_rows"], row["missing_cells"], row["duplicate_rows"]) == (5, 4, 2)
