"""Profile jobs: the data-profiling report of the log and player tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.jobs.common import play_logs
from featurelab.operators import correlation, profile
from featurelab.session import checkpointed
from featurelab.sources.tables import PLAY_LOGS_SCHEMA, read_table

_STRINGS = [f.name for f in PLAY_LOGS_SCHEMA.fields if f.dataType.simpleString() == "string"]
_NUMERIC = [f.name for f in PLAY_LOGS_SCHEMA.fields if f.dataType.simpleString() in ("bigint", "double")]


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, share of missing cells and duplicate rows of play_logs."""
    return profile.profile_overview(play_logs(spark, data_dir))


PROFILE_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows, CAST({len(PLAY_LOGS_SCHEMA.fields)} AS INTEGER) AS n_columns,
  CAST({" + ".join(
      f"count(*) FILTER (WHERE {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''})"
      for f in PLAY_LOGS_SCHEMA.fields)} AS BIGINT) AS missing_cells,
  ({" + ".join(
      f"count(*) FILTER (WHERE {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.simpleString() == 'double' else ''})"
      for f in PLAY_LOGS_SCHEMA.fields)}) / (count(*) * {len(PLAY_LOGS_SCHEMA.fields)}) AS missing_share,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM play_logs)) AS duplicate_rows
FROM play_logs
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing and infinite counts and a class per play_logs column."""
    return profile.profile_columns(play_logs(spark, data_dir)).select(
        "feature", "distinct", "missing", "infinite", "class")


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments, percentiles, spread and zeros of the 18 numeric columns."""
    return profile.profile_numeric(play_logs(spark, data_dir)).drop("ordinal")


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of pid, server_id, log_type (play_logs)
    and country, nickname (players)."""
    logs = profile.value_counts_text(play_logs(spark, data_dir), ["pid", "server_id", "log_type"], "play_logs.")
    players = profile.value_counts_text(read_table(spark, data_dir, "players"), ["country", "nickname"], "players.")
    return profile.top_values(logs.unionByName(players), 10)


PROFILE_FREQUENCIES_SQL = """
WITH v AS (
  SELECT 'play_logs.pid' AS feature, CAST(pid AS VARCHAR) AS value FROM play_logs
  UNION ALL SELECT 'play_logs.server_id', server_id FROM play_logs
  UNION ALL SELECT 'play_logs.log_type', log_type FROM play_logs
  UNION ALL SELECT 'players.country', country FROM players
  UNION ALL SELECT 'players.nickname', nickname FROM players),
c AS (SELECT feature, value, count(*) AS count FROM v WHERE value IS NOT NULL GROUP BY feature, value),
r AS (SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY count DESC, value COLLATE "binary")
      AS INTEGER) AS rank, value, count FROM c)
SELECT feature, rank, value, count FROM r WHERE rank <= 10
"""

EXTREME_COLUMNS = ["playtime", "getgold", "usegold"]


def profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five smallest and largest distinct values of playtime, getgold,
    usegold with their counts."""
    return profile.extremes(play_logs(spark, data_dir), EXTREME_COLUMNS, 5)


PROFILE_EXTREMES_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM play_logs" for c in EXTREME_COLUMNS)}),
c AS (SELECT feature, value, count(*) AS count FROM v WHERE isfinite(value) GROUP BY feature, value),
r AS (SELECT feature, 'min' AS "end", CAST(row_number() OVER (PARTITION BY feature ORDER BY value) AS INTEGER) AS rank,
             value, count FROM c
      UNION ALL
      SELECT feature, 'max', CAST(row_number() OVER (PARTITION BY feature ORDER BY value DESC) AS INTEGER),
             value, count FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and span of event_time, ingest_time and created_at."""
    logs = profile.date_ranges(play_logs(spark, data_dir), ["event_time", "ingest_time"], "play_logs.")
    players = profile.date_ranges(read_table(spark, data_dir, "players"), ["created_at"], "players.")
    return logs.unionByName(players)


PROFILE_DATES_SQL = """
SELECT 'play_logs.event_time' AS feature, min(event_time) AS min, max(event_time) AS max,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS span_seconds FROM play_logs
UNION ALL
SELECT 'play_logs.ingest_time', min(ingest_time), max(ingest_time),
       (epoch_us(max(ingest_time)) - epoch_us(min(ingest_time))) / 1e6 FROM play_logs
UNION ALL
SELECT 'players.created_at', min(created_at), max(created_at),
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 FROM players
"""


def profile_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant, high-cardinality, often missing, often zero and highly skewed
    columns of play_logs."""
    logs = play_logs(spark, data_dir)
    # One row per column each, read by several warnings.
    columns, moments = checkpointed(profile.profile_columns(logs)), checkpointed(profile.numeric_moments(logs))
    return profile.profile_warnings(columns, moments, _STRINGS)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) of every play_logs column."""
    return profile.profile_columns(play_logs(spark, data_dir), approx=True).select(
        "feature", "distinct").withColumnRenamed("distinct", "approx_distinct")


SPEARMAN_COLUMNS = ["playtime", "kills", "getexp", "getgold", "usegold"]


def profile_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of every pair of five measures, over all
    stored rows, ties given average ranks."""
    return correlation.spearman(play_logs(spark, data_dir).select(*SPEARMAN_COLUMNS), SPEARMAN_COLUMNS)


_SP_PAIRS = [(a, b) for i, a in enumerate(SPEARMAN_COLUMNS) for b in SPEARMAN_COLUMNS[i + 1:]]
PROFILE_SPEARMAN_SQL = " UNION ALL ".join(f"""
(WITH p AS (SELECT CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM play_logs
            WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})),
 r AS (SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS ra,
              rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS rb FROM p)
 SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
        CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho FROM r)
""" for a, b in _SP_PAIRS)
