import math

import pytest
from pyspark.sql import functions as F

from featurelab.jobs import rollups
from featurelab.operators import profile
from featurelab.sources.lines import distinct_lines_where

NAN, INF = float("nan"), float("inf")


def test_columns_and_warnings_by_hand(spark):
    rows = [(i, None if i < 3 else -0.0 if i % 2 else 0.0, NAN if i == 5 else INF, "x" * 40 + str(i % 60), None) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, zero double, top double, note string, empty string")
    columns = profile.profile_columns(df)
    assert [tuple(r) for r in columns.orderBy("ordinal").select("feature", "distinct", "missing", "infinite", "class").collect()] == [
        ("id", 100, 0, 0, "unique"), ("zero", 1, 3, 0, "constant"), ("top", 1, 1, 99, "constant"), ("note", 60, 0, 0, "categorical"),
        ("empty", 0, 100, 0, "unsupported")]
    found = profile.profile_warnings(columns, profile.numeric_moments(df), ["note", "empty"]).collect()
    assert sorted(map(tuple, found)) == [("empty", "missing", 1.0), ("note", "high_cardinality", 60.0), ("top", "constant", 1.0),
                                         ("zero", "constant", 1.0), ("zero", "zeros", 0.97)]


def test_a_threshold_reaches_the_scan(spark, tmp_path, capsys):
    rows = [(1, 1, 5.0), (1, 1, 5.0), (2, 1, 70000.0), (3, 1, NAN), (4, 1, None), (5, 1, INF)]
    spark.createDataFrame(rows, "logid long, logdetailid long, gold double").write.parquet(str(tmp_path / "lines"))
    lines, hit = spark.read.parquet(str(tmp_path / "lines")), F.col("gold") >= 50000
    assert [r["logid"] for r in distinct_lines_where(lines, ["gold"], hit, stored=hit).collect()] == [2]
    lines.where(hit).explain("formatted")
    assert "GreaterThanOrEqual(gold,50000.0)" in capsys.readouterr().out


def test_infinite_medal_slots_count_their_day(spark, tmp_path):
    slots = ", ".join(f"CAST({'\"Infinity\"' if i == 1 else 2} AS DOUBLE) AS medal_{i}_level" for i in range(1, 7))
    weapons = ", ".join(f"CAST(1 AS DOUBLE) AS weapon_{i}" for i in range(1, 5))
    row = f"SELECT 1L AS pid, DATE'2026-06-01' AS snapshot_date, TIMESTAMP_NTZ'2026-06-02' AS dumped_at, 3 AS char_level, {slots}, {weapons}"
    spark.sql(row).write.parquet(str(tmp_path / "player_snapshots.parquet"))
    assert tuple(rollups.medal_slot_rollup(spark, str(tmp_path)).first()) == (1, 10.0, 10.0, 10.0, 1)
