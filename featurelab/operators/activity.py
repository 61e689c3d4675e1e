"""The per-player, per-day activity table built from log lines.

Lines are first rolled up per action (``logid``), whose lines share player
and time, and then per player and day.  Both steps aggregate partially on
the map side; when the lines come clustered by ``logid`` (see
``distinct_lines(cluster_by="logid")``) the action step needs no shuffle of
its own, so the whole roll-up shuffles the lines once plus one small
per-action exchange.  A player with a huge share of lines does not make one
task hot: the first shuffle is keyed by action, and the day step receives
one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Day sums of line measures, in the order of the activity table.
DAY_SUMS = ("playtime", "kills", "deaths", "getexp", "getgold", "usegold", "getgem", "usegem")
ACTIVITY_COLUMNS = ("logid", "pid", "log_type", "event_time", "mygold") + DAY_SUMS


def daily_player_activity(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (pid, dt) with line and action counts, day sums, the day's
    largest ``mygold`` and the number of shop lines.

    ``lines`` holds each line once with NaN already NULL.  Lines with a NULL
    pid are left out; sums skip NULLs and are NULL when every value is.
    ``tasks`` sets how many share the days of a large table, so that none holds
    more of them as the table grows.
    """
    day = (lines.where(F.col("pid").isNotNull())
           .withColumn("dt", F.to_date("event_time")))
    per_action = (day.groupBy("pid", "dt", "logid")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_if(F.col("log_type") == "shop").alias("shop_lines"),
                       F.max("mygold").alias("mygold"),
                       *[F.sum(F.col(c).cast("double")).alias(c) for c in DAY_SUMS]))
    if tasks:
        per_action = per_action.repartition(tasks, "pid", "dt")
    return (per_action.groupBy("pid", "dt")
            .agg(F.sum("lines").alias("lines"),
                 F.count(F.lit(1)).alias("actions"),
                 *[F.sum(c).alias(c) for c in DAY_SUMS],
                 F.max("mygold").alias("mygold"),
                 F.sum("shop_lines").alias("shop_lines")))
