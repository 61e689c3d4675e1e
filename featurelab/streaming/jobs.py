"""Streaming jobs over play_logs read as a stream in arrival order.

Each function starts a query on a streaming DataFrame of raw log lines and
keeps its tables under ``out``; a matching ``read_*`` function returns the
current result.  All of them survive stops and restarts: progress is in
``out/_checkpoint`` and every write is per batch and idempotent (see
:mod:`featurelab.streaming.batches`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from featurelab.operators.activity import ACTIVITY_COLUMNS, daily_player_activity
from featurelab.plans.feature_plan import FeaturePlan
from featurelab.sources.ingest import CLEAN_COLUMNS, bad_reason, normalize_lines
from featurelab.sources.lines import clean_doubles
from featurelab.sources.sampling import exclude_whitelist
from featurelab.sources.tables import LINE_KEY, PLAY_LOGS_SCHEMA
from featurelab.streaming.batches import (SeenLines, arrival_hour, batch_path, committed_batches, read_batches,
                                          run_batches, write_once)

KEY = list(LINE_KEY)


def _schema(columns: Sequence[str], day: str) -> T.StructType:
    """Declared types of log columns and of the day that files are laid out by."""
    return T.StructType([*[PLAY_LOGS_SCHEMA[c] for c in columns if c != day], T.StructField(day, T.DateType())])


JUDGED_SCHEMA = _schema(CLEAN_COLUMNS, "event_date").add("reason", T.StringType())
PROGRESS_SCHEMA = "latest_arrival timestamp_ntz"
PENDING_SCHEMA = _schema([*KEY, "ingest_time", *[c for c in ACTIVITY_COLUMNS if c != "logid"]], "dt")


def _checkpoint(out: str) -> str:
    return f"{out}/_checkpoint"


# -- ingest -----------------------------------------------------------------
def ingest_stream(stream: DataFrame, out: str, horizon_hours: float = 6.0) -> StreamingQuery:
    """Validate, de-duplicate and normalise lines; append them to ``out/lines`` by
    the reason to quarantine them (null for clean ones) and event_date, and the bad
    ones to ``out/quarantine``.

    New lines are worked out and written once; the quarantine and the memory of
    seen lines are read from what was written."""
    seen = SeenLines(f"{out}/lines", horizon_hours, whole_lines=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_lines(normalize_lines(batch), batch_id).withColumn("reason", bad_reason())
        write_once(new.select("*", arrival_hour()), batch_path(f"{out}/lines", batch_id), ["reason", "event_date"])
        written = read_batches(batch.sparkSession, f"{out}/lines", JUDGED_SCHEMA, [batch_id])
        write_once(written.where(F.col("reason").isNotNull()), batch_path(f"{out}/quarantine", batch_id))

    return run_batches(stream, handle, _checkpoint(out))


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    lines = read_batches(spark, f"{out}/lines", JUDGED_SCHEMA)
    return lines.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


# -- whitelist filter -------------------------------------------------------------
def whitelist_stream(stream: DataFrame, whitelist: DataFrame, out: str, horizon_hours: float = 6.0
                     ) -> StreamingQuery:
    """Append each new line of a non-whitelisted player (key and pid)."""
    seen = SeenLines(f"{out}/_seen", horizon_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_lines(batch.select(*KEY, "pid", "ingest_time"), batch_id).persist()
        write_once(exclude_whitelist(new, whitelist).select(*KEY, "pid"), batch_path(f"{out}/kept", batch_id))
        seen.remember(new, batch_id)
        new.unpersist()

    return run_batches(stream, handle, _checkpoint(out))


def read_kept(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/kept").select(*KEY, "pid")


# -- replay -----------------------------------------------------------------
def replay_stream(stream: DataFrame, plan: FeaturePlan, names: Sequence[str], out: str,
                  horizon_hours: float = 6.0) -> StreamingQuery:
    """Append the plan's features (plain names) for each new line, with its
    ``ingest_time``, by which the table is the memory of seen lines too."""
    seen = SeenLines(f"{out}/features", horizon_hours, whole_lines=True)
    sources = plan.sources()

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = seen.new_lines(batch.select(*KEY, "ingest_time", *sources), batch_id)
        write_once(plan.apply(new, [*KEY, "ingest_time"], list(names), plain=True), batch_path(f"{out}/features", batch_id))

    return run_batches(stream, handle, _checkpoint(out))


def read_features(spark: SparkSession, out: str, columns: Sequence[str]) -> DataFrame:
    return read_batches(spark, f"{out}/features").select(*columns)


# -- threshold screen ---------------------------------------------------------------
def screen_stream(stream: DataFrame, out: str, feature: str, threshold: float, key: str = "pid",
                  horizon_hours: float = 6.0) -> StreamingQuery:
    """Keep per-entity hit counts and sums current: after batch n the table
    ``out/screen/batch_id=n`` holds the screen over all lines so far.

    Only hit lines are remembered for de-duplication (a copy of a hit is a
    hit), and each version is the previous one plus the batch's partial
    aggregate — one small merge per batch, never a rescan of the history."""
    seen = SeenLines(f"{out}/_seen", horizon_hours)
    root = f"{out}/screen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = clean_doubles(batch.select(*KEY, key, "ingest_time", feature))
        hits = lines.where((F.col(feature) >= F.lit(float(threshold))) & F.col(key).isNotNull())
        new = seen.new_lines(hits, batch_id).persist()
        part = new.groupBy(key).agg(F.count(F.lit(1)).alias("hit_count"), F.sum(feature).alias("hit_sum"))
        earlier = [b for b in committed_batches(spark, root) if b < batch_id]
        if earlier:
            prev = read_batches(spark, root, only=earlier[-1:]).select(key, "hit_count", "hit_sum")
            part = prev.unionByName(part).groupBy(key).agg(F.sum("hit_count").alias("hit_count"),
                                                           F.sum("hit_sum").alias("hit_sum"))
        write_once(part, batch_path(root, batch_id))
        seen.remember(new, batch_id)
        new.unpersist()

    return run_batches(stream, handle, _checkpoint(out))


def read_screen(spark: SparkSession, out: str, feature: str, key: str = "pid") -> DataFrame:
    """The latest screen: key, hit_count, sum and mean, ranked."""
    root = f"{out}/screen"
    batches = committed_batches(spark, root)
    if not batches:
        raise FileNotFoundError(f"no committed screen under {root!r}")
    t = read_batches(spark, root, only=batches[-1:])
    ranked = t.select(key, "hit_count", F.col("hit_sum").alias(f"sum_{feature}"),
                      (F.col("hit_sum") / F.col("hit_count")).alias(f"mean_{feature}"))
    return ranked.orderBy(F.desc(f"mean_{feature}"), F.desc(f"sum_{feature}"), F.asc(key))


# -- daily activity -------------------------------------------------------------------
def activity_stream(stream: DataFrame, out: str, lateness_days: int = 6, horizon_hours: float = 6.0
                    ) -> StreamingQuery:
    """Keep the per-player daily activity table current.

    A line counts when it arrives at most ``lateness_days`` after it
    happened.  Counted lines are kept by day in ``out/pending``; once the
    latest arrival is far enough ahead that no counted line can reach a day,
    that day's rows are computed once and appended to ``out/activity``.
    The pending lines are the memory of seen lines too."""
    seen = SeenLines(f"{out}/pending", horizon_hours, whole_lines=True)
    on_time = F.col("ingest_time") <= F.col("event_time") + F.make_dt_interval(F.lit(lateness_days))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earliest, latest = batch.agg(F.min(F.when(on_time, F.col("ingest_time"))), F.max("ingest_time")).collect()[0]
        # The session's own number of tasks, as Spark would merge them by size and each then sorts more lines.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        counted = clean_doubles(batch).where(on_time).repartition(tasks, *KEY)
        new = seen.new_lines(counted, batch_id, earliest)
        write_once(new.select("*", arrival_hour(), F.to_date("event_time").alias("dt")),
                   batch_path(f"{out}/pending", batch_id), ["dt"])
        if latest is not None:
            write_once(spark.createDataFrame([(latest,)], PROGRESS_SCHEMA),
                       batch_path(f"{out}/progress", batch_id))
        done = _final_day(spark, out, batch_id, lateness_days)
        before = _final_day(spark, out, batch_id - 1, lateness_days)
        if done is not None and (before is None or done > before):
            pending = read_batches(spark, f"{out}/pending", PENDING_SCHEMA)
            days = pending.where((F.col("dt") <= F.lit(done)) & ((F.lit(before).isNull()) | (F.col("dt") > F.lit(before))))
            write_once(daily_player_activity(days.drop("dt")), batch_path(f"{out}/activity", batch_id), ["dt"])

    # Selected before the batches are cut, as a batch is always read with all of its columns.
    needed = stream.select(*KEY, "ingest_time", *[c for c in ACTIVITY_COLUMNS if c != "logid"])
    return run_batches(needed, handle, _checkpoint(out))


def _final_day(spark: SparkSession, out: str, upto_batch: int, lateness_days: int) -> dt.date | None:
    """The last day no counted line can reach, given arrivals up to batch
    ``upto_batch``: the date of (latest arrival - lateness - 1 day)."""
    batches = [b for b in committed_batches(spark, f"{out}/progress") if b <= upto_batch]
    if not batches:
        return None
    latest = read_batches(spark, f"{out}/progress", PROGRESS_SCHEMA, batches[-1:]).collect()[0][0]
    return (latest - dt.timedelta(days=lateness_days + 1)).date()


def read_activity(spark: SparkSession, out: str, lateness_days: int = 6) -> DataFrame:
    """Finalised days plus, for the days still open, rows computed from the
    lines counted so far."""
    cols = ["pid", "dt", "lines", "actions", "playtime", "kills", "deaths", "getexp", "getgold", "usegold",
            "getgem", "usegem", "mygold", "shop_lines"]
    batches = committed_batches(spark, f"{out}/progress")
    done = _final_day(spark, out, batches[-1], lateness_days) if batches else None
    pending = read_batches(spark, f"{out}/pending", PENDING_SCHEMA)
    open_days = pending if done is None else pending.where(F.col("dt") > F.lit(done))
    provisional = daily_player_activity(open_days.drop("dt")).select(*cols)
    if not committed_batches(spark, f"{out}/activity"):
        return provisional
    final = read_batches(spark, f"{out}/activity", provisional.schema).select(*cols)
    return final.unionByName(provisional)
