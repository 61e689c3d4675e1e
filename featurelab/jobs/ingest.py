"""Ingest and snapshot-merge jobs that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.jobs.common import play_logs
from featurelab.operators import selection
from featurelab.session import run_folder
from featurelab.sources import ingest, snapshots
from featurelab.sources.tables import PLAY_LOGS_SCHEMA, read_table


def ingest_play_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read play_logs with its declared schema, quarantine bad lines, keep
    each line's first arrival, report unknown items and return the clean lines.

    All lines are written once, by quarantine reason (null for clean ones) and
    event_date; a day's lines are brought together first, so the number of files
    follows their size.  Each run writes a fresh folder, so a rerun never
    appends twice."""
    out = run_folder(spark, "ingest_play_logs")
    lines = ingest.judged_lines(play_logs(spark, data_dir))
    lines.hint("rebalance", "reason", "event_date").write.partitionBy("reason", "event_date").parquet(f"{out}/lines")
    written = spark.read.schema(lines.schema).parquet(f"{out}/lines").where("reason IS NULL")
    ingest.unknown_items(written, read_table(spark, data_dir, "item_catalog")).write.parquet(f"{out}/unknown_items")
    return written.select(*ingest.CLEAN_COLUMNS)


def _norm_sql() -> str:
    cols = []
    for f in PLAY_LOGS_SCHEMA.fields:
        if f.name == "server_id":
            cols.append("lower(trim(server_id)) AS server_id")
        elif f.dataType.simpleString() == "double":
            cols.append(f"CASE WHEN NOT isnan({f.name}) THEN {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return ", ".join(cols)


INGEST_PLAY_LOGS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (logid, logdetailid) * FROM play_logs ORDER BY logid, logdetailid, ingest_time)
SELECT {_norm_sql()}, CAST(event_time AS DATE) AS event_date FROM f
WHERE pid IS NOT NULL AND NOT coalesce(playtime < 0 AND NOT isnan(playtime), false)
"""


def upsert_player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot dumps into a keyed current table (latest dump per
    player and day) and return that table."""
    table = f"{run_folder(spark, 'upsert_player_snapshots')}/current"
    snapshots.upsert(spark, table, read_table(spark, data_dir, "player_snapshots"))
    return snapshots.read_current(spark, table).select(*snapshots.SNAPSHOT_COLUMNS)


_SNAP_COLS = ", ".join(
    f"CASE WHEN NOT isnan({f.name}) THEN {f.name} END AS {f.name}" if f.dataType.simpleString() == "double"
    else f.name
    for f in snapshots.PLAYER_SNAPSHOTS_SCHEMA.fields)
UPSERT_PLAYER_SNAPSHOTS_SQL = f"""
SELECT {_SNAP_COLS} FROM (SELECT DISTINCT ON (pid, snapshot_date) * FROM player_snapshots
                          ORDER BY pid, snapshot_date, dumped_at DESC)
"""

SLOT_TEMPLATES = ["medal_n_level", "weapon_n"]


def select_slot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot templates medal_n_level and weapon_n expanded to slots 1..4
    (slot first, then template) and selected from the current snapshots."""
    cur = snapshots.current_snapshots(read_table(spark, data_dir, "player_snapshots"))
    return cur.select("pid", "snapshot_date", *selection.slot_columns(SLOT_TEMPLATES, 4))


SELECT_SLOT_COLUMNS_SQL = f"""
SELECT pid, snapshot_date, {", ".join(
    f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in
    [t.replace("_n", f"_{k}", 1) if t == "weapon_n" else f"medal_{k}_level" for k in range(1, 5) for t in SLOT_TEMPLATES])}
FROM (SELECT DISTINCT ON (pid, snapshot_date) * FROM player_snapshots ORDER BY pid, snapshot_date, dumped_at DESC)
"""
