"""Distribution reports on the log lines: sparsity, summaries, box plots,
histograms and family reports, raw and robust-scaled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.jobs.common import LINES_SQL, materialize, measure_lines
from featurelab.operators import distribution, expansion, scaling, selection
from featurelab.sources.tables import LINE_KEY

KEY = list(LINE_KEY)
BOX_FEATURES = ["playtime", "getgold", "usegold"]
FAMILY_MAP = {"getgold": ["kills", "playtime"]}


def _long(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    return selection.unpivot_features(materialize(measure_lines(spark, data_dir, features)), KEY, features)


def _unpivot_sql(features: list[str]) -> str:
    return (f"u AS (UNPIVOT (SELECT logid, logdetailid, {', '.join(features)} FROM lines) "
            f"ON {', '.join(features)} INTO NAME feature VALUE value)")


def _long_sql(features: list[str]) -> str:
    """DuckDB long table keeping NULL values (UNPIVOT drops them)."""
    parts = " UNION ALL ".join(f"SELECT logid, logdetailid, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM lines"
                               for f in features)
    return f"u AS ({parts})"


SPARSITY_FEATURES = ["playtime", "kills", "getgold", "usegold", "mygem", "fire_essence"]


def sparsity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, zero and expressed counts and shares per feature."""
    return distribution.sparsity_profile(_long(spark, data_dir, SPARSITY_FEATURES))


SPARSITY_PROFILE_SQL = f"""
WITH {LINES_SQL}, {_long_sql(SPARSITY_FEATURES)},
c AS (SELECT feature, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS null_count,
             count(*) FILTER (WHERE value = 0) AS zero_count,
             count(*) FILTER (WHERE value IS NOT NULL AND value <> 0) AS expressed_count FROM u GROUP BY feature)
SELECT feature, total, null_count, zero_count, expressed_count, round_even(total / total, 2) AS total_ratio,
       round_even(null_count / total, 2) AS null_ratio, round_even(zero_count / total, 2) AS zero_ratio,
       round_even(expressed_count / total, 2) AS expressed_ratio FROM c
"""

SUMMARY_FEATURES = ["playtime", "getgold", "usegold"]


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, median, max and mean of playtime, getgold, usegold (4 places)."""
    return distribution.summary_stats(_long(spark, data_dir, SUMMARY_FEATURES))


SUMMARY_STATS_SQL = f"""
WITH {LINES_SQL}, {_long_sql(SUMMARY_FEATURES)}
SELECT feature, round_even(min(value), 4) AS min, round_even(quantile_cont(value, 0.5), 4) AS median,
       round_even(max(value), 4) AS max, round_even(avg(value), 4) AS mean FROM u GROUP BY feature
"""

_BOX_SQL_BODY = """
q AS (SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.feature, f.n, q1, median, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS lower_whisker,
       max(value) FILTER (WHERE value <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS outliers
FROM f JOIN v USING (feature)
GROUP BY f.feature, f.n, q1, median, q3, iqr, lower_fence, upper_fence
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of expressed playtime, getgold and usegold."""
    return distribution.box_stats(distribution.expressed(_long(spark, data_dir, BOX_FEATURES)), features=BOX_FEATURES)


BOX_STATS_SQL = f"""
WITH {LINES_SQL}, {_unpivot_sql(BOX_FEATURES)}, v AS (SELECT * FROM u WHERE value <> 0),
{_BOX_SQL_BODY}
"""


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics from approximate quartiles (rank error <= 0.001 n)."""
    return distribution.box_stats(distribution.expressed(_long(spark, data_dir, BOX_FEATURES)), 10000, BOX_FEATURES)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose expressed value lies beyond its feature's fences."""
    return distribution.box_outliers(distribution.expressed(_long(spark, data_dir, BOX_FEATURES)), KEY)


BOX_OUTLIERS_SQL = f"""
WITH {LINES_SQL}, {_unpivot_sql(BOX_FEATURES)}, v AS (SELECT * FROM u WHERE value <> 0),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature)
SELECT logid, logdetailid, feature, value,
       CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM v JOIN q USING (feature)
WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
"""


def _hist_sql(source: str, groups: str) -> str:
    return f"""
r AS (SELECT {groups}, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM {source} GROUP BY {groups}),
b AS (SELECT {groups}, CAST(least(floor((value - lo) * 30 / (hi - lo)), 29) AS INTEGER) AS bin
      FROM {source} JOIN r USING ({groups})),
c AS (SELECT {groups}, bin, count(*) AS count FROM b GROUP BY {groups}, bin),
g AS (SELECT r.*, CAST(k AS INTEGER) AS bin FROM r, range(30) t(k))
SELECT {groups}, bin, lo + bin * (hi - lo) / 30 AS bin_lo, lo + (bin + 1) * (hi - lo) / 30 AS bin_hi,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING ({groups}, bin)
"""


def split_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of expressed playtime on each side of 3600."""
    long = distribution.expressed(_long(spark, data_dir, ["playtime"]))
    return distribution.split_histogram(long, 3600).select("side", "bin", "bin_lo", "bin_hi", "count")


SPLIT_HISTOGRAM_SQL = f"""
WITH {LINES_SQL}, s AS (SELECT CASE WHEN playtime <= 3600 THEN 'data' ELSE 'data_outlier' END AS side,
                               playtime AS value FROM lines WHERE playtime <> 0),
{_hist_sql("s", "side")}
"""


def _family_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The getgold family (itself, ratios to kills and playtime, log1p and
    sqrt of each) in long form."""
    df = materialize(measure_lines(spark, data_dir, ["getgold", "kills", "playtime"]))
    wide, plan = expansion.engineer_features(df, ["getgold"], FAMILY_MAP, keys=KEY)
    return selection.unpivot_features(wide, KEY, plan.family("getgold"))


def family_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of the expressed values of every getgold family member."""
    return distribution.histogram(distribution.expressed(_family_long(spark, data_dir)), ["feature"])


def family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity, summary, box whiskers and the split at 10 for every member
    of the getgold family."""
    return distribution.family_report(_family_long(spark, data_dir), 10)


def _family_sql() -> str:
    from featurelab.jobs.common import sql_log1p, sql_ratio, sql_sqrt
    members = [("getgold", "getgold")] + [(f"getgold/{p}", sql_ratio("getgold", p)) for p in FAMILY_MAP["getgold"]]
    feats = members + [(f"np.log1p({n})", sql_log1p(e)) for n, e in members] + \
        [(f"np.sqrt({n})", sql_sqrt(e)) for n, e in members]
    return " UNION ALL ".join(f"SELECT '{n}' AS feature, CAST({e} AS DOUBLE) AS value FROM lines" for n, e in feats)


FAMILY_REPORT_SQL = f"""
WITH {LINES_SQL}, u AS ({_family_sql()}),
v AS (SELECT * FROM u WHERE value IS NOT NULL AND value <> 0),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature),
w AS (SELECT feature, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM v JOIN q USING (feature) GROUP BY feature),
s AS (SELECT feature, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS null_count,
             count(*) FILTER (WHERE value = 0) AS zero_count,
             count(*) FILTER (WHERE value IS NOT NULL AND value <> 0) AS expressed_count,
             min(value) AS min, quantile_cont(value, 0.5) AS median, max(value) AS max, avg(value) AS mean,
             count(*) FILTER (WHERE value IS NOT NULL AND value <> 0 AND value <= 10) AS data_count,
             count(*) FILTER (WHERE value IS NOT NULL AND value <> 0 AND value > 10) AS outlier_count
      FROM u GROUP BY feature)
SELECT s.feature, total, null_count, zero_count, expressed_count, min, median, max, mean, q1, q3,
       lower_whisker, upper_whisker, data_count, outlier_count
FROM s LEFT JOIN q USING (feature) LEFT JOIN w USING (feature)
"""

FAMILY_HISTOGRAMS_SQL = f"""
WITH {LINES_SQL}, u AS ({_family_sql()}), e AS (SELECT * FROM u WHERE value IS NOT NULL AND value <> 0),
{_hist_sql("e", "feature")}
"""


def goods_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity and unrounded summary of the gold goods columns."""
    names = selection.goods_columns(["gold"])
    long = _long(spark, data_dir, names)
    sp = distribution.sparsity_profile(long).select("feature", "total", "null_count", "zero_count",
                                                    "expressed_count")
    return sp.join(distribution.summary_stats(long, None), "feature", "left")


_GOODS = ["mygold", "getgold", "usegold"]
GOODS_FAMILY_REPORT_SQL = f"""
WITH {LINES_SQL}, {_long_sql(_GOODS)}
SELECT feature, count(*) AS total, count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE value = 0) AS zero_count,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> 0) AS expressed_count,
       min(value) AS min, quantile_cont(value, 0.5) AS median, max(value) AS max, avg(value) AS mean
FROM u GROUP BY feature
"""


def _scaled_long(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    df = materialize(measure_lines(spark, data_dir, features))
    scaled = scaling.fit_robust(df, features).transform(df, features, KEY)
    return selection.unpivot_features(scaled, KEY, features)


def scaled_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of robust-scaled playtime, getgold, usegold, zeros kept."""
    return distribution.box_stats(_scaled_long(spark, data_dir, BOX_FEATURES), features=BOX_FEATURES)


def _robust_sql(features: list[str]) -> str:
    fits = ", ".join(
        f"quantile_cont({f}, 0.5) AS m_{f}, "
        f"CASE WHEN quantile_cont({f}, 0.75) = quantile_cont({f}, 0.25) THEN 1 "
        f"ELSE quantile_cont({f}, 0.75) - quantile_cont({f}, 0.25) END AS s_{f}" for f in features)
    cols = ", ".join(f"({f} - m_{f}) / s_{f} AS {f}" for f in features)
    return f"fit AS (SELECT {fits} FROM lines), scaled AS (SELECT logid, logdetailid, {cols} FROM lines, fit)"


SCALED_BOX_STATS_SQL = f"""
WITH {LINES_SQL}, {_robust_sql(BOX_FEATURES)},
v AS (UNPIVOT scaled ON {", ".join(BOX_FEATURES)} INTO NAME feature VALUE value),
{_BOX_SQL_BODY}
"""


def scaled_split_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split histogram of robust-scaled playtime at 3, zeros kept."""
    return distribution.split_histogram(_scaled_long(spark, data_dir, ["playtime"]), 3).select(
        "side", "bin", "bin_lo", "bin_hi", "count")


SCALED_SPLIT_HISTOGRAM_SQL = f"""
WITH {LINES_SQL}, {_robust_sql(["playtime"])},
s AS (SELECT CASE WHEN playtime <= 3 THEN 'data' ELSE 'data_outlier' END AS side, playtime AS value
      FROM scaled WHERE playtime IS NOT NULL),
{_hist_sql("s", "side")}
"""


def scaled_family_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of every robust-scaled member of the getgold family, zeros kept."""
    df = materialize(measure_lines(spark, data_dir, ["getgold", "kills", "playtime"]))
    wide, plan = expansion.engineer_features(df, ["getgold"], FAMILY_MAP, keys=KEY)
    names = plan.family("getgold")
    scaled = scaling.fit_robust(wide, names).transform(wide, names, KEY)
    return distribution.histogram(selection.unpivot_features(scaled, KEY, names), ["feature"])
