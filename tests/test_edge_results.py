"""Edges of the statistics, the plans and the stream tables."""

import math

import pytest
from pyspark.sql import functions as F

from featurelab.functions.stats import t_two_sided_p
from featurelab.operators.distribution import box_stats, expressed, summary_stats
from featurelab.operators.expansion import merge_base
from featurelab.operators.profile import profile_numeric
from featurelab.plans.picks import classify_name
from featurelab.streaming.batches import batch_path, read_batches, write_once


def test_features_without_values_keep_their_row(spark):
    long = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("none", None), ("zero", 0.0)], "feature string, value double")
    boxes = {r.feature: r for r in box_stats(expressed(long), features=["a", "none", "zero"]).collect()}
    assert {k: (r.n, r.median, r.outliers) for k, r in boxes.items()} == {"a": (2, 2.0, 0), "none": (0, None, None), "zero": (0, None, None)}
    assert {r.feature: r.median for r in summary_stats(long).collect()} == {"a": 2.0, "none": None, "zero": 0.0}


def test_profile_of_null_and_constant_columns(spark):
    table = spark.createDataFrame([(None, 4.0, 1.0)] * 4 + [(None, 4.0, 9.0)], "nothing double, same double, some double")
    rows = {r.feature: r for r in profile_numeric(table).collect()}
    assert rows["nothing"]["mean"] is None and rows["nothing"].zeros == 0
    assert rows["same"].skew is None and rows["same"].p50 == 4.0
    assert rows["some"].skew == pytest.approx(math.sqrt(5))


def test_two_unnamed_reducers_keep_apart(spark):
    table = spark.createDataFrame([(1.0, 5.0)], "x double, y double")
    _, _, high = merge_base(table, "high", ["x", "y"], reducer=lambda c: F.greatest(*c))
    _, _, low = merge_base(table, "low", ["x", "y"], reducer=lambda c: F.least(*c))
    assert tuple(high.merged(low).apply(table, [], ["high", "low"]).collect()[0]) == (5.0, 1.0)


def test_saved_plans_know_two_functions():
    assert classify_name("np.log1p(x)", ["x"])[0] == "transform"
    assert classify_name("np.log(x)", ["x"])[0] == "unknown"


def test_p_value_of_very_many_rows():
    assert t_two_sided_p(1.96, 1e13) == pytest.approx(math.erfc(1.96 / math.sqrt(2)))
    assert t_two_sided_p(1.96, 9.9e8) == pytest.approx(t_two_sided_p(1.96, 1.1e9), rel=1e-6)


def test_what_a_crash_leaves_is_not_read(spark, tmp_path):
    root, rows = str(tmp_path), spark.range(5)
    assert read_batches(spark, root, "id long").count() == 0
    rows.write.parquet(f"{batch_path(root, 0)}/write=wleft")
    (tmp_path / "batch_id=0" / "write=wleft" / "_SUCCESS").unlink()
    assert write_once(rows, batch_path(root, 0)) and not write_once(rows, batch_path(root, 0))
    assert read_batches(spark, root, "id long").count() == 5
