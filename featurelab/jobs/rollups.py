"""Per-player roll-up jobs over log lines and daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import col
from featurelab.functions.numeric import as_double, null_skipping_sum
from featurelab.jobs.common import LINES_SQL, lines, materialize, screened_lines
from featurelab.operators import anomaly, rollup, scaling, selection
from featurelab.session import run_folder
from featurelab.sources import sampling, snapshots
from featurelab.sources.tables import read_table

ROLLUP_BASES = ["playtime", "getgold", "usegold"]


def _player_lines(spark: SparkSession, data_dir: str, measures: list[str], extra: list[str] = (),
                  passes: int = 1) -> DataFrame:
    """Distinct lines with pid and measures as double; written once when the
    job reads them in several passes (medians)."""
    df = lines(spark, data_dir, ["pid", *extra, *measures])
    df = df.select("pid", *extra, *[F.col(m).cast("double").alias(m) for m in measures])
    return materialize(df) if passes > 1 else df


def entity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, max, median, min, mean, std, skew and count of playtime, getgold
    and usegold per player."""
    return rollup.entity_rollup(_player_lines(spark, data_dir, ROLLUP_BASES, passes=3), "pid", ROLLUP_BASES)


def _rollup_sql(b: str) -> str:
    return (f"coalesce(sum({b}), 0) AS sum_{b}, max({b}) AS max_{b}, quantile_cont({b}, 0.5) AS median_{b}, "
            f"min({b}) AS min_{b}, avg({b}) AS mean_{b}, stddev_samp({b}) AS std_{b}, "
            f"CASE WHEN count({b}) < 3 THEN NULL WHEN var_pop({b}) = 0 THEN 0 ELSE skewness({b}) END AS skew_{b}, "
            f"count({b}) AS count_{b}")


ENTITY_ROLLUP_SQL = f"""
WITH {LINES_SQL}
SELECT pid, {", ".join(_rollup_sql(b) for b in ROLLUP_BASES)} FROM lines WHERE pid IS NOT NULL GROUP BY pid
"""

def _subset(spark: SparkSession, data_dir: str, aggregates: list[str]) -> DataFrame:
    passes = 3 if "median" in aggregates else 1
    return rollup.entity_rollup(_player_lines(spark, data_dir, ROLLUP_BASES, passes=passes), "pid", ROLLUP_BASES,
                                aggregates)


def entity_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: sum (0 when no values) and non-NULL count of each base."""
    return _subset(spark, data_dir, ["sum", "count"])


def entity_min_max_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: minimum, maximum and mean of each base."""
    return _subset(spark, data_dir, ["min", "max", "mean"])


def entity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: exact interpolated median of each base."""
    return _subset(spark, data_dir, ["median"])


def entity_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: sample standard deviation of each base."""
    return _subset(spark, data_dir, ["std"])


def entity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: bias-adjusted skewness of each base."""
    return _subset(spark, data_dir, ["skew"])


_AGG_SQL = {
    "sum": "coalesce(sum({b}), 0) AS sum_{b}", "count": "count({b}) AS count_{b}", "min": "min({b}) AS min_{b}",
    "max": "max({b}) AS max_{b}", "mean": "avg({b}) AS mean_{b}",
    "median": "quantile_cont({b}, 0.5) AS median_{b}", "std": "stddev_samp({b}) AS std_{b}",
    "skew": "CASE WHEN count({b}) < 3 THEN NULL WHEN var_pop({b}) = 0 THEN 0 ELSE skewness({b}) END AS skew_{b}",
}


def _subset_sql(aggregates: list[str]) -> str:
    cols = ", ".join(_AGG_SQL[a].format(b=b) for b in ROLLUP_BASES for a in aggregates)
    return f"WITH {LINES_SQL} SELECT pid, {cols} FROM lines WHERE pid IS NOT NULL GROUP BY pid"


ENTITY_SUM_COUNT_SQL = _subset_sql(["sum", "count"])
ENTITY_MIN_MAX_MEAN_SQL = _subset_sql(["min", "max", "mean"])
ENTITY_MEDIAN_SQL = _subset_sql(["median"])
ENTITY_STD_SQL = _subset_sql(["std"])
ENTITY_SKEW_SQL = _subset_sql(["skew"])

NAMED_AGGREGATES = ["var", "nunique", "sem", "size", "first", "last"]


def entity_named_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """var, nunique, sem, size, first and last of getgold per player; first
    and last by event_time, then logid, then logdetailid."""
    df = _player_lines(spark, data_dir, ["getgold"], ["event_time", "logid", "logdetailid"])
    return rollup.entity_rollup(df, "pid", ["getgold"], NAMED_AGGREGATES,
                                order=["event_time", "logid", "logdetailid"])


ENTITY_NAMED_AGGS_SQL = f"""
WITH {LINES_SQL}
SELECT pid, var_samp(getgold) AS var_getgold, count(DISTINCT getgold) AS nunique_getgold,
       stddev_samp(getgold) / sqrt(count(getgold)) AS sem_getgold, count(*) AS size_getgold,
       arg_min(getgold, (event_time, logid, logdetailid)) FILTER (WHERE getgold IS NOT NULL) AS first_getgold,
       arg_max(getgold, (event_time, logid, logdetailid)) FILTER (WHERE getgold IS NOT NULL) AS last_getgold
FROM lines WHERE pid IS NOT NULL GROUP BY pid
"""


def value_range(x):
    """The caller's 'range' aggregate: largest minus smallest non-NULL value."""
    return F.max(x) - F.min(x)


def udaf_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-supplied aggregate 'range' of getgold per player, beside count."""
    return rollup.entity_rollup(_player_lines(spark, data_dir, ["getgold"]), "pid", ["getgold"],
                                [("range", value_range), "count"])


UDAF_ENTITY_SQL = f"""
WITH {LINES_SQL}
SELECT pid, max(getgold) - min(getgold) AS range_getgold, count(getgold) AS count_getgold
FROM lines WHERE pid IS NOT NULL GROUP BY pid
"""


def rollup_scale_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll getgold and playtime up per player, write the player table,
    robust-scale it over players and write that, then rank the players whose
    scaled sum_getgold is at least 3."""
    out = run_folder(spark, "rollup_scale_screen")
    rolled = rollup.entity_rollup(_player_lines(spark, data_dir, ["getgold", "playtime"], passes=3), "pid",
                                  ["getgold", "playtime"])
    rolled.write.parquet(f"{out}/players")
    players = spark.read.parquet(f"{out}/players")
    features = [c for c in players.columns if c != "pid"]
    scaled = scaling.fit_robust(players, features).transform(players, features, ["pid"])
    scaled.write.parquet(f"{out}/players_scaled")
    return anomaly.search_anomaly(spark.read.parquet(f"{out}/players_scaled"), "sum_getgold", 3, "pid")


MEDAL_SLOTS = 6


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.current_snapshots(read_table(spark, data_dir, "player_snapshots"))


def medal_slot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """medal_n_level expanded to six slots, merged into medal_total (NULLs
    skipped) and rolled up per player over the current snapshots."""
    slots = selection.slot_columns(["medal_n_level"], MEDAL_SLOTS)
    cur = _current(spark, data_dir)
    merged = cur.select("pid", null_skipping_sum([as_double(col(s)) for s in slots]).alias("medal_total"))
    return rollup.entity_rollup(merged, "pid", ["medal_total"], ["max", "mean", "median", "count"])


_CURRENT_SQL = """
cur AS (SELECT DISTINCT ON (pid, snapshot_date) * FROM player_snapshots
        ORDER BY pid, snapshot_date, dumped_at DESC)
"""
_MEDAL_TOTAL = " + ".join(f"coalesce(CASE WHEN isfinite(medal_{k}_level) THEN medal_{k}_level END, 0)"
                          for k in range(1, MEDAL_SLOTS + 1))
MEDAL_SLOT_ROLLUP_SQL = f"""
WITH {_CURRENT_SQL}, m AS (SELECT pid, {_MEDAL_TOTAL} AS t FROM cur)
SELECT pid, max(t) AS max_medal_total, avg(t) AS mean_medal_total, quantile_cont(t, 0.5) AS median_medal_total,
       count(t) AS count_medal_total FROM m GROUP BY pid
"""

WEAPON_SLOTS = 4


def snapshot_weapon_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max and mean of each weapon slot per player over the current snapshots."""
    slots = selection.slot_columns(["weapon_n"], WEAPON_SLOTS)
    rolled = rollup.entity_rollup(_current(spark, data_dir), "pid", slots, ["max", "mean"])
    return rolled.select("pid", *[f"{a}_{s}" for s in slots for a in ("max", "mean")])


SNAPSHOT_WEAPON_ROLLUP_SQL = f"""
WITH {_CURRENT_SQL}
SELECT pid, {", ".join(f"max(CASE WHEN isfinite(weapon_{k}) THEN weapon_{k} END) AS max_weapon_{k}, "
                       f"avg(CASE WHEN isfinite(weapon_{k}) THEN weapon_{k} END) AS mean_weapon_{k}"
                       for k in range(1, WEAPON_SLOTS + 1))}
FROM cur GROUP BY pid
"""


def approx_entity_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player median of getgold by approximate quantile (rank error
    within 0.01 n), for players with at least one value."""
    df = _player_lines(spark, data_dir, ["getgold"]).where(F.col("getgold").isNotNull())
    return rollup.entity_rollup(df, "pid", ["getgold"], ["median"], median_accuracy=1000)


def whitelist_screened_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players (whitelist removed) ranked by their lines with playtime >= 3600."""
    long_line = (F.col("playtime") >= 3600) & F.col("pid").isNotNull()
    df = screened_lines(spark, data_dir, ["pid", "playtime"], long_line)
    kept = sampling.exclude_whitelist(df, read_table(spark, data_dir, "whitelist"))
    return anomaly.search_anomaly(kept, "playtime", 3600, "pid")


WHITELIST_SCREENED_ROLLUP_SQL = f"""
WITH {LINES_SQL}
SELECT pid, count(*) AS hit_count, sum(playtime) AS sum_playtime, avg(playtime) AS mean_playtime
FROM lines WHERE pid IS NOT NULL AND playtime >= 3600
  AND pid NOT IN (SELECT pid FROM whitelist WHERE pid IS NOT NULL)
GROUP BY pid ORDER BY mean_playtime DESC, sum_playtime DESC, pid
"""
