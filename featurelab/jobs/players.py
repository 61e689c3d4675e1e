"""Jobs that compare players with each other by their rolled-up activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.numeric import ratio
from featurelab.jobs.common import ACTIVITY_SQL, LINES_SQL, activity, lines, materialize, sql_log1p, sql_ratio, sql_sqrt
from featurelab.operators import anomaly, clusters, expansion, rollup, scaling
from featurelab.session import run_folder
from featurelab.sources.sampling import exclude_whitelist
from featurelab.sources.tables import read_table

CLUSTER_BASES = ["playtime", "getgold", "usegold"]


def player_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of players by the robust-scaled logarithms of their summed
    playtime, gold gained and gold spent."""
    sums = rollup.entity_rollup(lines(spark, data_dir, ["pid", *CLUSTER_BASES]), "pid", CLUSTER_BASES, ["sum"])
    columns = [f"sum_{b}" for b in CLUSTER_BASES]
    players = materialize(sums.select("pid", *[F.log1p(F.greatest(c, F.lit(0.0))).alias(c) for c in columns]))
    scaled = scaling.fit_robust(players, columns).transform(players, columns, ["pid"])
    return clusters.cluster(scaled, ["pid"], columns, 4)


def gold_growth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: the product, the largest and the number of day-to-day growth
    factors of the gold held."""
    days = activity(spark, data_dir).where(F.col("mygold").isNotNull())
    before = F.lag("mygold").over(Window.partitionBy("pid").orderBy("dt"))
    return rollup.entity_rollup(days.select("pid", ratio(F.col("mygold"), before).alias("growth")), "pid", ["growth"], ["prod", "max", "count"])


GOLD_GROWTH_ROLLUP_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL},
days AS (SELECT pid, mygold, lag(mygold) OVER (PARTITION BY pid ORDER BY dt) AS before FROM activity WHERE mygold IS NOT NULL),
g AS (SELECT pid, {sql_ratio("mygold", "before")} AS growth FROM days),
p AS (SELECT pid, coalesce(product(growth), 1) AS prod, max(growth) AS max_growth, count(growth) AS count_growth FROM g GROUP BY pid)
SELECT pid, CASE WHEN isfinite(prod) THEN prod END AS prod_growth, max_growth, count_growth FROM p
"""

RANKED_BASES = ["getgold", "getexp", "usegold"]


def outlier_player_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players by the number of features, of 18, in which days of theirs lie above
    the box-plot fence; the fences are written beside the run."""
    days = exclude_whitelist(activity(spark, data_dir), read_table(spark, data_dir, "whitelist"))
    wide, _ = expansion.engineer_features(days, RANKED_BASES, {b: ["playtime"] for b in RANKED_BASES}, keys=["pid", "dt"])
    wide = materialize(wide)
    fences = anomaly.upper_fences(wide, wide.columns[2:])
    folder = run_folder(spark, "outlier_player_ranking")
    spark.createDataFrame(list(fences.items()), "feature string, upper_fence double").write.parquet(f"{folder}/fences")
    hits = anomaly.fence_hits(wide, "pid", "dt", fences)
    return hits.withColumnRenamed("groups_hit", "days_hit").orderBy(F.desc("features_hit"), F.desc("hit_count"), "pid")


def _ranked_sql() -> str:
    members = [x for b in RANKED_BASES for x in (b, sql_ratio(b, "playtime"))]
    columns = [x for m in members for x in (m, sql_log1p(m), sql_sqrt(m))]
    return ", ".join(f"{x} AS f{i}" for i, x in enumerate(columns))


OUTLIER_PLAYER_RANKING_SQL = f"""
WITH {LINES_SQL}, {ACTIVITY_SQL},
days AS (SELECT pid, dt, {_ranked_sql()} FROM activity
         WHERE pid NOT IN (SELECT pid FROM whitelist WHERE pid IS NOT NULL)),
long AS (FROM (UNPIVOT days ON COLUMNS('^f[0-9]+$') INTO NAME feature VALUE value) WHERE value <> 0),
fence AS (SELECT feature, quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS top
          FROM long GROUP BY feature)
SELECT pid, count(DISTINCT feature) AS features_hit, count(DISTINCT dt) AS days_hit, count(*) AS hit_count
FROM long JOIN fence USING (feature) WHERE value > top
GROUP BY pid ORDER BY features_hit DESC, hit_count DESC, pid
"""
