"""Screening jobs: who crosses a threshold, on lines or on player days.

Each job reads the tables from a folder and returns the ranked screen.
The ``*_SQL`` constants state the same results in DuckDB over the tables
registered as views, as a check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import col
from featurelab.functions.numeric import ratio
from featurelab.functions.transforms import BUILTIN_TRANSFORMS
from featurelab.jobs.common import (ACTIVITY_SQL, LINES_SQL, activity, measure_lines, screened_lines, sql_draw,
                                    sql_log1p, sql_ratio, sql_sqrt)
from featurelab.operators import anomaly
from featurelab.session import run_folder


def search_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with lines of ``getgold >= 50000``: hits, their sum and mean."""
    hit = (F.col("getgold") >= 50000) & F.col("pid").isNotNull()
    df = screened_lines(spark, data_dir, ["pid", "getgold"], hit)
    return anomaly.search_anomaly(df, "getgold", 50000, "pid")


SEARCH_ANOMALY_SQL = f"""
WITH {LINES_SQL}
SELECT pid, count(*) AS hit_count, sum(getgold) AS sum_getgold, avg(getgold) AS mean_getgold
FROM lines WHERE pid IS NOT NULL AND getgold >= 50000
GROUP BY pid ORDER BY mean_getgold DESC, sum_getgold DESC, pid
"""


def search_anomaly_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The getgold >= 20000 screen grouped by the server level of a
    (server, pid) key; server ids are trimmed and lower-cased."""
    hit = (F.col("getgold") >= 20000) & F.col("server_id").isNotNull()
    df = (screened_lines(spark, data_dir, ["pid", "server_id", "getgold"], hit)
          .withColumn("server", F.lower(F.trim("server_id"))))
    return anomaly.search_anomaly(df, "getgold", 20000, ["server", "pid"], level=0)


SEARCH_ANOMALY_LEVEL_SQL = f"""
WITH {LINES_SQL}
SELECT lower(trim(server_id)) AS server, count(*) AS hit_count, sum(getgold) AS sum_getgold,
       avg(getgold) AS mean_getgold
FROM lines WHERE server_id IS NOT NULL AND getgold >= 20000
GROUP BY 1 ORDER BY mean_getgold DESC, sum_getgold DESC, server
"""


def daily_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-player daily activity table, write it partitioned by day
    and return the written table."""
    out = f"{run_folder(spark, 'daily_player_activity')}/activity"
    activity(spark, data_dir).write.partitionBy("dt").parquet(out)
    written = spark.read.parquet(out)
    return written.select("pid", "dt", "lines", "actions", "playtime", "kills", "deaths", "getexp",
                          "getgold", "usegold", "getgem", "usegem", "mygold", "shop_lines")


DAILY_PLAYER_ACTIVITY_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL}
SELECT pid, dt, lines, actions, playtime, kills, deaths, getexp, getgold, usegold, getgem, usegem,
       mygold, shop_lines FROM activity
"""


def daily_ratio_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with days of high gold spent per shop line:
    ln(1 + usegold / (shop_lines + 1)) >= 9."""
    feature = "log1p_usegold_per_shop_lines"
    days = activity(spark, data_dir).select(
        "pid", BUILTIN_TRANSFORMS["log1p"](ratio(col("usegold"), col("shop_lines"))).alias(feature))
    return anomaly.search_anomaly(days, feature, 9, "pid")


DAILY_RATIO_ANOMALY_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL},
f AS (SELECT pid, CASE WHEN usegold / (shop_lines + 1) > -1 THEN ln(1 + usegold / (shop_lines + 1)) END AS v
       FROM activity)
SELECT pid, count(*) AS hit_count, sum(v) AS sum_log1p_usegold_per_shop_lines,
       avg(v) AS mean_log1p_usegold_per_shop_lines
FROM f WHERE v >= 9 GROUP BY pid
ORDER BY mean_log1p_usegold_per_shop_lines DESC, sum_log1p_usegold_per_shop_lines DESC, pid
"""


def daily_level_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player days with playtime >= 28800, grouped by the day level of the
    (pid, dt) key."""
    return anomaly.search_anomaly(activity(spark, data_dir), "playtime", 28800, ["pid", "dt"], level=1)


DAILY_LEVEL_ANOMALY_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL}
SELECT dt, count(*) AS hit_count, sum(playtime) AS sum_playtime, avg(playtime) AS mean_playtime
FROM activity WHERE playtime >= 28800 GROUP BY dt
ORDER BY mean_playtime DESC, sum_playtime DESC, dt
"""


SYNTHETIC_PARTNERS = {"getgold": ["kills", "playtime"], "usegold": ["playtime"]}


def synthesize_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 seeded synthetic anomaly rows per base (getgold with partners
    kills and playtime, usegold with playtime), expanded into ratios and
    log1p/sqrt transforms, in long form."""
    cols = sorted({c for b, ps in SYNTHETIC_PARTNERS.items() for c in [b, *ps]})
    return anomaly.synthesize_anomalies(spark, measure_lines(spark, data_dir, cols), SYNTHETIC_PARTNERS,
                                        n=100, weight_range=(1.0, 2.0), seed=7)


def _synth_sql() -> str:
    parts = []
    for b, ps in SYNTHETIC_PARTNERS.items():
        u_w = sql_draw(f"'7:{b}:' || k || ':w'")
        u_q = sql_draw(f"'7:{b}:' || k || ':q'")
        vals = [f"(SELECT max({b}) FROM lines) * (1 + {u_w}) AS {b}"]
        vals += [f"(SELECT avg({p}) FROM lines) * (0.5 + 0.5 * {u_q}) AS {p}" for p in ps]
        members = [(b, b)] + [(f"{b}/{p}", sql_ratio(b, p)) for p in ps]
        feats = [(p, p) for p in ps] + members
        feats += [(f"np.log1p({n})", sql_log1p(e)) for n, e in members]
        feats += [(f"np.sqrt({n})", sql_sqrt(e)) for n, e in members]
        unions = " UNION ALL ".join(f"SELECT '{b}' AS base, sample_id, '{n}' AS feature, {e} AS value FROM s_{b}"
                                    for n, e in feats)
        parts.append((f"s_{b} AS (SELECT CAST(k AS INTEGER) AS sample_id, {', '.join(vals)} FROM range(100) t(k))",
                      unions))
    ctes = ", ".join(p[0] for p in parts)
    return f"WITH {LINES_SQL}, {ctes} " + " UNION ALL ".join(p[1] for p in parts)


SYNTHESIZE_ANOMALIES_SQL = _synth_sql()

RECALL_FEATURE = "np.log1p(getgold/kills)"


def synthetic_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the 100 synthetic getgold rows, and how many real lines,
    reach 8 on ln(1 + getgold / (kills + 1))."""
    synth = synthesize_anomalies(spark, data_dir).where(
        (F.col("base") == "getgold") & (F.col("feature") == RECALL_FEATURE))
    real = measure_lines(spark, data_dir, ["getgold", "kills"]).select(
        BUILTIN_TRANSFORMS["log1p"](ratio(col("getgold"), col("kills"))).alias("value"))
    both = (synth.select(F.lit(True).alias("synthetic"), "value")
            .unionByName(real.select(F.lit(False).alias("synthetic"), "value")))
    hit, syn, val = F.col("value") >= F.lit(8.0), F.col("synthetic"), F.col("value").isNotNull()
    return both.agg(F.count_if(syn).alias("synthetic_rows"), F.count_if(syn & hit).alias("synthetic_hits"),
                    F.count_if(~syn & val).alias("real_rows"), F.count_if(~syn & hit).alias("real_hits"))


SYNTHETIC_ANOMALY_RECALL_SQL = f"""
WITH syn AS ({SYNTHESIZE_ANOMALIES_SQL}),
s AS (SELECT count(*) AS synthetic_rows, count(*) FILTER (WHERE value >= 8) AS synthetic_hits FROM syn
      WHERE base = 'getgold' AND feature = '{RECALL_FEATURE}'),
{LINES_SQL.replace("lines AS", "lines2 AS")},
r AS (SELECT count(v) AS real_rows, count(*) FILTER (WHERE v >= 8) AS real_hits
      FROM (SELECT {sql_log1p(sql_ratio("getgold", "kills"))} AS v FROM lines2))
SELECT * FROM s, r
"""
