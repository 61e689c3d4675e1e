import datetime as dt
import os

import pytest

from featurelab.plans.feature_plan import resolve_names
from featurelab.session import run_folder
from featurelab.sources import ingest, snapshots
from featurelab.sources.lines import distinct_lines
from featurelab.sources.tables import PLAY_LOGS_SCHEMA
from featurelab.streaming import batches, jobs

T0 = dt.datetime(2026, 6, 1, 10, 0, 0)


def _line(logid, detail, pid, ingest_min, playtime=10.0, getgold=1.0, server=" S01 "):
    """A made-up log line for the tests."""
    values = {f.name: None for f in PLAY_LOGS_SCHEMA.fields}
    values.update(logid=logid, logdetailid=detail, pid=pid, server_id=server, log_type="battle",
                  event_time=T0, ingest_time=T0 + dt.timedelta(minutes=ingest_min),
                  playtime=playtime, getgold=getgold)
    return tuple(values[f.name] for f in PLAY_LOGS_SCHEMA.fields)


def _lines(spark, rows):
    return spark.createDataFrame(rows, PLAY_LOGS_SCHEMA)


def test_first_arrival_wins_and_bad_lines_are_quarantined(spark):
    rows = [_line(1, 1, 7, 0, getgold=5.0), _line(1, 1, 7, 90, getgold=6.0), _line(1, 1, 7, 0, getgold=5.0),
            _line(2, 1, None, 1), _line(3, 1, 8, 2, playtime=-3.0), _line(4, 1, 9, 3, playtime=float("nan"))]
    clean, quarantine = ingest.split_lines(_lines(spark, rows))
    got = {(r["logid"], r["logdetailid"]): r for r in clean.collect()}
    assert set(got) == {(1, 1), (4, 1)}
    assert got[(1, 1)]["getgold"] == 5.0 and got[(1, 1)]["server_id"] == "s01"
    assert got[(4, 1)]["playtime"] is None
    reasons = {r["logid"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "null_pid", 3: "negative_playtime"}
    lines = distinct_lines(_lines(spark, rows), ["getgold"])
    assert {r["logid"]: r["getgold"] for r in lines.collect()}[1] == 5.0


def test_snapshot_merge_is_order_and_batch_independent(spark):
    schema = snapshots.PLAYER_SNAPSHOTS_SCHEMA
    day = dt.date(2026, 6, 1)

    def snap(pid, dumped_h, level):
        vals = [pid, day, dt.datetime(2026, 6, 2, dumped_h), 10, level] + [None] * 9
        return tuple(vals)

    rows = [snap(1, 1, 5.0), snap(1, 3, 7.0), snap(1, 2, 6.0), snap(2, 1, float("nan"))]
    whole = snapshots.current_snapshots(spark.createDataFrame(rows, schema))
    want = {r["pid"]: r["medal_1_level"] for r in whole.collect()}
    assert want == {1: 7.0, 2: None}
    table = f"{run_folder(spark, 'snapshot_test')}/current"
    for batch in ([rows[1]], [rows[0], rows[3]], [rows[2]], [rows[1]]):
        snapshots.upsert(spark, table, spark.createDataFrame(batch, schema))
    got = {r["pid"]: r["medal_1_level"] for r in snapshots.read_current(spark, table).collect()}
    assert got == want


def test_streamed_ingest_survives_a_restart_without_doubles(spark):
    root = run_folder(spark, "stream_test")
    source, out = f"{root}/source", f"{root}/out"
    first = [_line(1, 1, 7, 0), _line(2, 1, 7, 5), _line(2, 1, 7, 5)]
    second = [_line(2, 1, 7, 100), _line(3, 1, 8, 110), _line(4, 1, None, 120)]
    third = [_line(1, 1, 7, 200), _line(5, 1, 9, 900)]
    for rows in (first, second):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
    q = jobs.ingest_stream(batches.read_log_stream(spark, source), out)
    q.awaitTermination()
    _lines(spark, third).coalesce(1).write.mode("append").parquet(source)
    q = jobs.ingest_stream(batches.read_log_stream(spark, source), out)
    q.awaitTermination()
    clean = jobs.read_clean(spark, out).collect()
    keys = sorted((r["logid"], r["logdetailid"]) for r in clean)
    assert keys == [(1, 1), (2, 1), (3, 1), (5, 1)]
    arrival = {r["logid"]: r["ingest_time"] for r in clean}
    assert arrival[2] == T0 + dt.timedelta(minutes=5)
    assert os.path.isdir(f"{out}/quarantine")


def test_streamed_lines_are_written_once_and_remembered_by_their_own_table(spark):
    root = run_folder(spark, "replay_test")
    source, names = f"{root}/source", ["getgold"]
    plan = resolve_names(names, PLAY_LOGS_SCHEMA.fieldNames())
    starts = {"ingest": jobs.ingest_stream, "replay": lambda s, out: jobs.replay_stream(s, plan, names, out)}
    for rows in ([_line(1, 1, 7, 0, getgold=2.0), _line(2, 1, None, 5)], [_line(1, 1, 7, 100), _line(2, 1, None, 110), _line(3, 1, 7, 120)]):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
        for name, start in starts.items():
            start(batches.read_log_stream(spark, source), f"{root}/{name}").awaitTermination()
            assert not os.path.exists(f"{root}/{name}/_seen")
    assert sorted(r.logid for r in jobs.read_clean(spark, f"{root}/ingest").collect()) == [1, 3]
    assert [r.logid for r in batches.read_batches(spark, f"{root}/ingest/quarantine").collect()] == [2]
    features = jobs.read_features(spark, f"{root}/replay", ["logid", "getgold"]).collect()
    assert sorted((r.logid, r.getgold) for r in features) == [(1, 2.0), (2, 1.0), (3, 1.0)]


def test_streamed_ingest_skips_lines_beyond_the_horizon_by_file_statistics(spark):
    root = run_folder(spark, "horizon_test")
    _lines(spark, [_line(1, 1, 7, 0), _line(2, 1, 7, 5)]).coalesce(1).write.parquet(f"{root}/source")
    jobs.ingest_stream(batches.read_log_stream(spark, f"{root}/source"), f"{root}/out").awaitTermination()
    seen = batches.SeenLines(f"{root}/out/lines", whole_lines=True)
    for minutes, taken in ((10, {1, 2}), (24 * 60, set())):
        again = seen.new_lines(_lines(spark, [_line(n, 1, 7, minutes) for n in (1, 2, 3)]), 1)
        assert {r.logid for r in again.collect()} == {1, 2, 3} - taken
        pushed = again._jdf.queryExecution().toString().split("PushedFilters:")[1].split("ReadSchema")[0]
        assert "GreaterThanOrEqual(ingest_hour" in pushed


@pytest.mark.parametrize("threshold", [1.0])
def test_streamed_screen_equals_the_batch_screen(spark, threshold):
    root = run_folder(spark, "screen_test")
    source, out = f"{root}/source", f"{root}/out"
    rows = [_line(1, 1, 7, 0, getgold=2.0), _line(1, 1, 7, 30, getgold=2.0), _line(2, 1, 8, 40, getgold=5.0),
            _line(3, 1, 7, 50, getgold=0.5), _line(4, 1, 7, 60, getgold=4.0)]
    for part in (rows[:2], rows[2:]):
        _lines(spark, part).coalesce(1).write.mode("append").parquet(source)
        q = jobs.screen_stream(batches.read_log_stream(spark, source), out, "getgold", threshold)
        q.awaitTermination()
    got = [tuple(r) for r in jobs.read_screen(spark, out, "getgold").collect()]
    assert got == [(8, 1, 5.0, 5.0), (7, 2, 6.0, 3.0)]


def test_streamed_daily_activity_drops_lines_later_than_six_days(spark):
    root = run_folder(spark, "activity_test")
    source, out = f"{root}/source", f"{root}/out"
    on_time = [_line(1, 1, 7, 10, playtime=5.0), _line(1, 2, 7, 10, playtime=1.0), _line(2, 1, 7, 20, playtime=2.0)]
    copy = [_line(2, 1, 7, 200, playtime=2.0)]
    too_late = [_line(3, 1, 7, 7 * 24 * 60, playtime=100.0)]
    for rows in (on_time, copy, too_late):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(source)
        q = jobs.activity_stream(batches.read_log_stream(spark, source), out)
        q.awaitTermination()
    rows = jobs.read_activity(spark, out).collect()
    assert len(rows) == 1
    day = rows[0]
    assert (day["pid"], day["dt"], day["lines"], day["actions"], day["playtime"]) == (7, T0.date(), 3, 2, 8.0)


def test_streamed_daily_activity_reads_a_batch_for_its_times_and_its_lines_only(spark):
    root = run_folder(spark, "reads_test")
    for rows in ([_line(1, 1, 7, 10), _line(1, 1, 7, 20)], [_line(1, 1, 7, 30), _line(2, 1, None, 40), _line(3, 1, 7, 50)]):
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/source")
        q = jobs.activity_stream(batches.read_log_stream(spark, f"{root}/source"), f"{root}/out")
        q.awaitTermination()
        assert sum(p["numInputRows"] for p in q.recentProgress) == 2 * len(rows)
    assert [(r.pid, r.lines) for r in jobs.read_activity(spark, f"{root}/out").collect()] == [(7, 2)]


def test_snapshots_keep_infinities_and_lose_nan(spark):
    day = dt.date(2026, 6, 1)
    rows = [(1, day, T0, float("inf"), 2.0), (2, day, T0, float("nan"), None)]
    dumps = spark.createDataFrame(rows, "pid long, snapshot_date date, dumped_at timestamp_ntz, weapon_1 double, weapon_2 double")
    found = {r.pid: (r.weapon_1, r.weapon_2) for r in snapshots.current_snapshots(dumps).collect()}
    assert found == {1: (float("inf"), 2.0), 2: (None, None)}
