"""Jobs that look for accounts and servers that stand out, and what is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.jobs.common import ACTIVITY_SQL, LINES_SQL, activity, lines, materialize
from featurelab.operators import anomaly, ranks, rollup
from featurelab.session import run_folder
from featurelab.sources.snapshots import current_snapshots
from featurelab.sources.tables import read_table

SERVER_BASES = ["playtime", "getgold", "usegold"]


def _server():
    return F.lower(F.trim("server_id")).alias("server")


def farming_account_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with days of an hour or more in long battles on a server, longest
    first.  Readings of a day or more come from a stuck clock and do not count."""
    long_battle = (F.col("log_type") == "battle") & (F.col("playtime") >= 1800) & (F.col("playtime") < 86400) & F.col("pid").isNotNull()
    battles = lines(spark, data_dir, ["pid", "server_id", "log_type", "event_time", "playtime"]).where(long_battle)
    days = battles.groupBy(_server(), "pid", F.to_date("event_time").alias("dt")).agg(F.sum("playtime").alias("long_playtime"))
    return anomaly.search_anomaly(days, "long_playtime", 3600, ["server", "pid"])


FARMING_ACCOUNT_SCREEN_SQL = f"""
WITH {LINES_SQL},
days AS (SELECT lower(trim(server_id)) AS server, pid, CAST(event_time AS DATE) AS dt, sum(playtime) AS s FROM lines
         WHERE log_type = 'battle' AND playtime >= 1800 AND playtime < 86400 AND pid IS NOT NULL AND server_id IS NOT NULL GROUP BY ALL)
SELECT server, pid, count(*) AS hit_count, sum(s) AS sum_long_playtime, avg(s) AS mean_long_playtime
FROM days WHERE s >= 3600 GROUP BY server, pid ORDER BY mean_long_playtime DESC, sum_long_playtime DESC, server, pid
"""


def server_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default aggregates of playtime, getgold and usegold per server and day."""
    df = lines(spark, data_dir, ["server_id", "event_time", *SERVER_BASES])
    df = materialize(df.select(_server(), F.to_date("event_time").alias("dt"), *SERVER_BASES))
    return rollup.entity_rollup(df, ["server", "dt"], SERVER_BASES)


def _default_aggregates_sql(b: str) -> str:
    return (f"coalesce(sum({b}), 0) AS sum_{b}, max({b}) AS max_{b}, quantile_cont({b}, 0.5) AS median_{b}, min({b}) AS min_{b}, "
            f"avg({b}) AS mean_{b}, stddev_samp({b}) AS std_{b}, CASE WHEN count({b}) < 3 THEN NULL WHEN var_pop({b}) = 0 THEN 0 "
            f"ELSE skewness({b}) END AS skew_{b}, count({b}) AS count_{b}")


SERVER_DAY_ROLLUP_SQL = f"""
WITH {LINES_SQL}
SELECT lower(trim(server_id)) AS server, CAST(event_time AS DATE) AS dt, {", ".join(map(_default_aggregates_sql, SERVER_BASES))}
FROM lines WHERE server_id IS NOT NULL GROUP BY 1, 2
"""


def item_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, items, gold and gems spent per category and currency of the item
    catalogue; items that it lacks make one row without either.

    Lines are summed up per item before they meet the catalogue."""
    df = lines(spark, data_dir, ["pid", "itemid", "playtime", "usegold", "usegem"])
    clean = df.where(F.col("pid").isNotNull() & F.col("itemid").isNotNull() & ~F.coalesce(F.col("playtime") < 0, F.lit(False)))
    items = clean.groupBy("itemid").agg(F.count("*").alias("n"), F.sum("usegold").alias("gold"), F.sum("usegem").alias("gem"))
    catalogue = read_table(spark, data_dir, "item_catalog").select("itemid", "category", "goods", F.lit(True).alias("known"))
    return items.join(catalogue, "itemid", "left").groupBy("category", "goods", "known").agg(
        F.sum("n").alias("lines"), F.count("*").alias("items"), F.coalesce(F.sum("gold"), F.lit(0.0)).alias("gold_spent"),
        F.coalesce(F.sum("gem"), F.lit(0.0)).alias("gem_spent")).drop("known")


ITEM_SPEND_REPORT_SQL = f"""
WITH {LINES_SQL}
SELECT category, goods, count(*) AS lines, count(DISTINCT lines.itemid) AS items, coalesce(sum(usegold), 0) AS gold_spent,
       coalesce(sum(usegem), 0) AS gem_spent
FROM lines LEFT JOIN item_catalog USING (itemid)
WHERE pid IS NOT NULL AND lines.itemid IS NOT NULL AND coalesce(playtime, 0) >= 0 GROUP BY category, goods
"""

BREAK = "INTERVAL '30' MINUTE"


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's lines joined into sessions, which end when 30 minutes pass after
    all earlier lines have ended; written and returned.

    Lines are ordered within a player's day only.  What a day needs from earlier ones,
    their latest end and the start of the running session, comes from a table of one
    row per player and day, so no task holds all lines of a player."""
    df = lines(spark, data_dir, ["pid", "event_time", "playtime", "getgold"]).where("pid is not null")
    lasts = F.expr("CASE WHEN playtime >= 0 AND playtime < 86400 THEN CAST(playtime AS DECIMAL(18, 6)) ELSE 0 END")
    ends = df.withColumns({"day": F.to_date("event_time"), "end": F.col("event_time") + F.make_dt_interval(secs=lasts)})
    ends = materialize(ends.select("pid", "day", "logid", "event_time", "end", "getgold"))
    by_day = Window.partitionBy("pid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("pid", "day").orderBy("event_time", "end")

    before = ends.groupBy("pid", "day").agg(F.max("end").alias("latest")).select("pid", "day", F.max("latest").over(by_day).alias("before"))
    reached = F.greatest("before", F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opened = ends.join(before, ["pid", "day"]).withColumn("reached", reached)
    opened = opened.withColumn("opens", F.expr(f"CASE WHEN reached IS NULL OR event_time > reached + {BREAK} THEN event_time END"))
    running = opened.groupBy("pid", "day").agg(F.max("opens").alias("last")).select("pid", "day", F.max("last").over(by_day).alias("running"))
    # Lines of one moment share a session, whichever of them is taken as the first.
    moments = Window.partitionBy("pid", "day").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(F.max("opens").over(moments), "running")
    sessions = opened.join(running, ["pid", "day"]).withColumn("session_start", start).groupBy("pid", "session_start").agg(
        F.max("end").alias("session_end"), F.count("*").alias("lines"), F.count_distinct("logid").alias("actions"),
        F.coalesce(F.sum("getgold"), F.lit(0.0)).alias("getgold"))
    folder = run_folder(spark, "play_sessions")
    sessions.write.parquet(f"{folder}/sessions")
    return spark.read.parquet(f"{folder}/sessions")


PLAY_SESSIONS_SQL = f"""
WITH {LINES_SQL},
e AS (SELECT pid, logid, event_time, getgold, event_time + to_microseconds(CASE WHEN playtime >= 0 AND playtime < 86400
             THEN CAST(round(playtime * 1e6) AS BIGINT) ELSE 0 END) AS "end" FROM lines WHERE pid IS NOT NULL),
r AS (SELECT *, max("end") OVER (PARTITION BY pid ORDER BY event_time, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM e),
s AS (SELECT *, max(CASE WHEN reached IS NULL OR event_time > reached + {BREAK} THEN event_time END)
             OVER (PARTITION BY pid ORDER BY event_time, "end" ROWS UNBOUNDED PRECEDING) AS session_start FROM r)
SELECT pid, session_start, max("end") AS session_end, count(*) AS lines, count(DISTINCT logid) AS actions, coalesce(sum(getgold), 0) AS getgold
FROM s GROUP BY pid, session_start
"""


def level_peer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose days bring far more gold than days of players at a similar level:
    getgold robust-scaled within bands of ten character levels, hits from 3 on.

    A day's level is that of the latest snapshot up to it: snapshots and days are
    sorted together, per player, and the last level is carried on."""
    days = activity(spark, data_dir).select("pid", "dt", "getgold", F.lit(1).alias("is_day"), F.lit(None).cast("struct<char_level:int>").alias("level"))
    levels = current_snapshots(read_table(spark, data_dir, "player_snapshots")).select(
        "pid", F.col("snapshot_date").alias("dt"), F.lit(None).cast("double").alias("getgold"), F.lit(0).alias("is_day"), F.struct("char_level").alias("level"))
    latest = F.last("level", ignorenulls=True).over(Window.partitionBy("pid").orderBy("dt", "is_day"))
    banded = days.unionByName(levels).withColumn("band", F.floor(latest["char_level"] / 10)).where("is_day = 1")
    banded = materialize(banded.select("pid", "getgold", F.coalesce("band", F.lit(-1)).alias("band")))
    bands = ranks.exact_quantiles(banded.withColumnRenamed("getgold", "value"), ["band"], [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    spread = F.coalesce(F.nullif(F.col("q3") - F.col("q1"), F.lit(0.0)), F.lit(1.0))
    scaled = banded.join(bands, "band").select("pid", ((F.col("getgold") - F.col("q2")) / spread).alias("scaled_getgold"))
    return anomaly.search_anomaly(scaled, "scaled_getgold", 3, "pid")


LEVEL_PEER_SCREEN_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL},
cur AS (SELECT DISTINCT ON (pid, snapshot_date) pid, snapshot_date, char_level FROM player_snapshots ORDER BY pid, snapshot_date, dumped_at DESC),
d AS (SELECT a.pid, a.getgold, floor(c.char_level / 10.0) AS band FROM activity a ASOF LEFT JOIN cur c ON a.pid = c.pid AND a.dt >= c.snapshot_date),
q AS (SELECT band, quantile_cont(getgold, 0.5) AS m, quantile_cont(getgold, 0.75) - quantile_cont(getgold, 0.25) AS s FROM d GROUP BY band),
z AS (SELECT pid, (getgold - m) / coalesce(nullif(s, 0), 1) AS x FROM d JOIN q ON d.band IS NOT DISTINCT FROM q.band)
SELECT pid, count(*) AS hit_count, sum(x) AS sum_scaled_getgold, avg(x) AS mean_scaled_getgold
FROM z WHERE x >= 3 GROUP BY pid ORDER BY mean_scaled_getgold DESC, sum_scaled_getgold DESC, pid
"""
