"""The number of tasks follows the number of lines."""

from featurelab.operators.activity import ACTIVITY_COLUMNS, daily_player_activity
from featurelab.sources import lines


def test_tasks_follow_the_number_of_lines(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    logs = spark.read.parquet(f"{small_dir}/play_logs.parquet")
    tasks = lines.enough_tasks(logs)
    assert tasks == logs.count() // 100 > 10
    each = lines.distinct_lines(logs, ACTIVITY_COLUMNS, cluster_by="logid", tasks=tasks)
    assert each.rdd.getNumPartitions() == tasks
    assert daily_player_activity(each, tasks).rdd.getNumPartitions() == tasks


def test_tasks_hold_no_more_lines_when_the_session_has_many_partitions(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    logs = spark.read.parquet(f"{small_dir}/play_logs.parquet")
    own = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert lines.enough_tasks(logs) == logs.count() // 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", own)


def test_first_arrivals_hold_no_table_of_rows(spark):
    # made up: line 1 came twice at the same time and once later
    rows = [(1, 0, 5, "a"), (1, 0, 5, "a"), (1, 0, 9, "b"), (2, 0, 7, "c")]
    first = lines.first_arrivals(spark.createDataFrame(rows, "logid long, logdetailid long, ingest_time long, text string"))
    assert "Aggregate" not in first._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, first.collect())) == [(1, 0, 5, "a"), (2, 0, 7, "c")]
