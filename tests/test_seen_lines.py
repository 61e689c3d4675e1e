"""The memory of lines seen.  The keys and times here are made up for the test."""

import datetime as dt
import os

from featurelab.streaming.batches import SeenLines


def test_seen_lines_of_many_hours_take_few_files(spark, tmp_path):
    rows = [(i, 0, dt.datetime(2024, 6, 1) + dt.timedelta(hours=i)) for i in range(60)]
    new = spark.createDataFrame(rows, "logid long, logdetailid long, ingest_time timestamp_ntz").coalesce(2)
    seen = SeenLines(str(tmp_path / "seen"))
    seen.remember(new, 0)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(tmp_path) for f in files) <= 2
    again = new.where("logid >= 58").union(spark.createDataFrame([(60, 0, dt.datetime(2024, 6, 3, 12))], new.schema))
    assert [r.logid for r in seen.new_lines(again, 1).collect()] == [60]
