"""Shared inputs of the jobs: distinct log lines and the activity table.

Also the DuckDB text of the same inputs, used by the SQL statements that
state what each job returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from featurelab.functions.columns import col
from featurelab.functions.numeric import as_double
from featurelab.operators.activity import ACTIVITY_COLUMNS, daily_player_activity
from featurelab.session import checkpointed
from featurelab.sources.lines import distinct_lines, distinct_lines_where, enough_tasks
from featurelab.sources.tables import LINE_MEASURES, read_table


def play_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_logs")


def lines(spark: SparkSession, data_dir: str, columns: Sequence[str], cluster_by: str | None = None) -> DataFrame:
    """Distinct lines with ``columns`` (plus the line key), NaN as NULL."""
    logs = play_logs(spark, data_dir)
    return distinct_lines(logs, columns, cluster_by=cluster_by, tasks=enough_tasks(logs))


def screened_lines(spark: SparkSession, data_dir: str, columns: Sequence[str], where) -> DataFrame:
    """Distinct lines with ``columns`` that satisfy ``where``, a selective screen of
    lower bounds, reading the full table but shuffling only candidate lines.  NaN
    passes any lower bound in Spark, so the stored values are screened by it too."""
    return distinct_lines_where(play_logs(spark, data_dir), columns, where, stored=where)


def measure_lines(spark: SparkSession, data_dir: str, measures: Sequence[str] = LINE_MEASURES,
                  keys: Sequence[str] = ("logid", "logdetailid")) -> DataFrame:
    """Distinct lines with ``keys`` and the measures bound as double."""
    df = lines(spark, data_dir, list(keys) + list(measures))
    return df.select(*[col(k) for k in keys], *[as_double(col(m)).alias(m) for m in measures])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where a job makes several passes over the same de-duplicated lines
    (quantiles, then fences or fits): the scan and the de-duplication
    shuffle run once, and a lost executor is recovered from the written
    table instead of from the raw scan."""
    return checkpointed(df)


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-player, per-day activity table."""
    return daily_player_activity(lines(spark, data_dir, ACTIVITY_COLUMNS, cluster_by="logid"), enough_tasks(play_logs(spark, data_dir)))


def _clean(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"


# DuckDB: play_logs with each (logid, logdetailid) once and NaN/inf as NULL
# (the first arrival of each line is kept).
LINES_SQL = (
    "lines AS (SELECT logid, logdetailid, pid, server_id, log_type, event_time, itemid, "
    + ", ".join(_clean(c) if c not in ("kills", "deaths") else c for c in LINE_MEASURES)
    + " FROM (SELECT DISTINCT ON (logid, logdetailid) * FROM play_logs"
    " ORDER BY logid, logdetailid, ingest_time))"
)

# DuckDB: the per-player, per-day activity table over LINES_SQL.
ACTIVITY_SQL = (
    "activity AS (SELECT pid, CAST(event_time AS DATE) AS dt, count(*) AS lines, "
    "count(DISTINCT logid) AS actions, "
    + ", ".join(f"CAST(sum({c}) AS DOUBLE) AS {c}" for c in
                ("playtime", "kills", "deaths", "getexp", "getgold", "usegold", "getgem", "usegem"))
    + ", max(mygold) AS mygold, count(*) FILTER (WHERE log_type = 'shop') AS shop_lines "
    "FROM lines WHERE pid IS NOT NULL GROUP BY 1, 2)"
)


# DuckDB spellings of the feature null rules.
def sql_ratio(a: str, b: str) -> str:
    return f"(CASE WHEN {b} <> -1 THEN {a} / ({b} + 1) END)"


def sql_log1p(x: str) -> str:
    return f"(CASE WHEN {x} > -1 THEN ln(1 + {x}) END)"


def sql_sqrt(x: str) -> str:
    return f"(CASE WHEN {x} >= 0 THEN sqrt({x}) END)"


def sql_draw(text: str) -> str:
    """DuckDB form of featurelab.functions.draws.uniform_draw."""
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0)"
