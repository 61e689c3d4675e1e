"""Feature-construction jobs on the log lines.

Every job here is a projection of the distinct lines: binding, merged
bases, products, ratios, transforms, selections and replays of saved plans.
Each runs as one scan, one shuffle to drop re-sent copies and one narrow
projection.  The ``*_SQL`` constants state the same results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import check_columns, col, plain_name
from featurelab.jobs.common import (LINES_SQL, lines, measure_lines, play_logs, sql_draw, sql_log1p,
                                    materialize, sql_ratio, sql_sqrt)
from featurelab.operators import drift, expansion, selection
from featurelab.operators.distribution import expressed
from featurelab.operators.selection import unpivot_features
from featurelab.plans.feature_plan import resolve_names
from featurelab.plans.picks import classify_picks, plan_from_picks, write_plans
from featurelab.session import run_folder
from featurelab.sources import lines as line_source
from featurelab.sources import sampling
from featurelab.sources.tables import ESSENCES, LINE_KEY, LINE_MEASURES, read_table

KEY = list(LINE_KEY)
KEY_SQL = "logid, logdetailid"


def _columns_of(partner_map: dict[str, list[str]]) -> list[str]:
    """Bases and partners of a map, in first-use order: the columns to read."""
    return list(dict.fromkeys(c for b, ps in partner_map.items() for c in [b, *ps]))


def bind_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys logid, logdetailid, pid plus the 14 measures as double, NaN and
    infinities NULL; names and types are checked before any job runs."""
    raw = play_logs(spark, data_dir)
    check_columns(raw, list(LINE_MEASURES), numeric=True)
    return line_source.bind_table(lines(spark, data_dir, ["pid", *LINE_MEASURES]),
                                  [*KEY, "pid"], LINE_MEASURES)


BIND_TABLE_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, pid, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in LINE_MEASURES)} FROM lines
"""


def merge_base_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """essence_total = the sum of the four essences, NULL if any is NULL."""
    df = measure_lines(spark, data_dir, ESSENCES)
    out, _, _ = expansion.merge_base(df, "essence_total", ESSENCES, ESSENCES, "sum")
    return out


MERGE_BASE_SUM_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(ESSENCES)}, {" + ".join(ESSENCES)} AS essence_total FROM lines
"""


def merge_base_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The essences merged by max, min, mean and a NULL-skipping sum."""
    df = measure_lines(spark, data_dir, ESSENCES)
    out = df
    for name, reducer in [("essence_max", "max"), ("essence_min", "min"),
                          ("essence_mean", "mean"), ("essence_nansum", "nansum")]:
        out, _, _ = expansion.merge_base(out, name, ESSENCES, ESSENCES, reducer)
    return out.select(*KEY, "essence_max", "essence_min", "essence_mean", "essence_nansum")


MERGE_BASE_REDUCE_SQL = f"""
WITH {LINES_SQL}, u AS (SELECT {KEY_SQL}, unnest([{", ".join(ESSENCES)}]) AS v FROM lines)
SELECT {KEY_SQL}, max(v) AS essence_max, min(v) AS essence_min, avg(v) AS essence_mean,
       coalesce(sum(v), 0) AS essence_nansum
FROM u GROUP BY {KEY_SQL}
"""


def udf_row_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """essence_spread from a caller-supplied row reducer: the largest minus
    the smallest non-NULL essence."""
    def spread(columns):
        return F.greatest(*columns) - F.least(*columns)

    df = measure_lines(spark, data_dir, ESSENCES)
    out, _, _ = expansion.merge_base(df, "essence_spread", ESSENCES, ESSENCES, spread)
    return out.select(*KEY, "essence_spread")


UDF_ROW_REDUCER_SQL = f"""
WITH {LINES_SQL}, u AS (SELECT {KEY_SQL}, unnest([{", ".join(ESSENCES)}]) AS v FROM lines)
SELECT {KEY_SQL}, max(v) - min(v) AS essence_spread FROM u GROUP BY {KEY_SQL}
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of bases getgold, getexp, playtime with playtime and kills."""
    df = measure_lines(spark, data_dir, ["getgold", "getexp", "playtime", "kills"])
    out, plan = expansion.interaction_features(df, ["getgold", "getexp", "playtime"],
                                               ["playtime", "kills"], plain=True)
    return out.select(*KEY, *[plain_name(n) for n in plan.names])


INTERACTION_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, getgold * playtime AS getgold_x_playtime, getgold * kills AS getgold_x_kills,
       getexp * playtime AS getexp_x_playtime, getexp * kills AS getexp_x_kills,
       playtime * playtime AS playtime_x_playtime, playtime * kills AS playtime_x_kills
FROM lines
"""

RATIO_MAP = {"getgold": ["kills", "playtime"], "usegold": ["playtime", "mygold"], "getexp": ["playtime"]}


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """base / (partner + 1) for each partner of each base."""
    df = measure_lines(spark, data_dir, _columns_of(RATIO_MAP))
    out, plan = expansion.ratio_features(df, RATIO_MAP, plain=True)
    return out.select(*KEY, *[plain_name(n) for n in plan.names])


RATIO_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(f"{sql_ratio(b, p)} AS {b}_per_{p}" for b, ps in RATIO_MAP.items() for p in ps)}
FROM lines
"""


def _expanded_sql(base: str, partners: list[str]) -> list[str]:
    members = [(base, base)] + [(f"{base}_per_{p}", sql_ratio(base, p)) for p in partners]
    out = [f"{e} AS {n}" for n, e in members]
    for n, e in members:
        out.append(f"{sql_log1p(e)} AS log1p_{n}")
        out.append(f"{sql_sqrt(e)} AS sqrt_{n}")
    return out


ENGINEER_MAP = {"getgold": ["kills", "playtime"], "usegold": ["playtime"]}


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bases getgold (partners kills, playtime) and usegold (partner
    playtime) expanded with log1p and sqrt; all other columns dropped."""
    df = measure_lines(spark, data_dir, _columns_of(ENGINEER_MAP))
    out, _ = expansion.engineer_features(df, list(ENGINEER_MAP), ENGINEER_MAP, keys=KEY, plain=True)
    return out


ENGINEER_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(x for b, ps in ENGINEER_MAP.items() for x in _expanded_sql(b, ps))}
FROM lines
"""


def transform_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p_c = ln(1 + c) of getgold, usegold and playtime."""
    df = measure_lines(spark, data_dir, ["getgold", "usegold", "playtime"])
    out, plan = expansion.add_transforms(df, ["getgold", "usegold", "playtime"], ["log1p"], plain=True)
    return out.select(*KEY, *[plain_name(n) for n in plan.names])


TRANSFORM_LOG1P_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(f"{sql_log1p(c)} AS log1p_{c}" for c in ("getgold", "usegold", "playtime"))}
FROM lines
"""


def transform_sqrt(spark: SparkSession, data_dir: str) -> DataFrame:
    """sqrt_c = the square root of getgold, usegold and playtime."""
    df = measure_lines(spark, data_dir, ["getgold", "usegold", "playtime"])
    out, plan = expansion.add_transforms(df, ["getgold", "usegold", "playtime"], ["sqrt"], plain=True)
    return out.select(*KEY, *[plain_name(n) for n in plan.names])


TRANSFORM_SQRT_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(f"{sql_sqrt(c)} AS sqrt_{c}" for c in ("getgold", "usegold", "playtime"))}
FROM lines
"""


def transform_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """getexp and getexp/playtime expanded with log10, cbrt and tanh in place
    of the default transforms."""
    df = measure_lines(spark, data_dir, ["getexp", "playtime"])
    out, _ = expansion.engineer_features(df, ["getexp"], {"getexp": ["playtime"]},
                                         functions=["log10", "cbrt", "tanh"], keys=KEY, plain=True)
    return out


_GX = sql_ratio("getexp", "playtime")
TRANSFORM_NAMED_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, getexp, {_GX} AS getexp_per_playtime,
  CASE WHEN getexp > 0 THEN log10(getexp) END AS log10_getexp, cbrt(getexp) AS cbrt_getexp,
  tanh(getexp) AS tanh_getexp,
  CASE WHEN {_GX} > 0 THEN log10({_GX}) END AS log10_getexp_per_playtime,
  cbrt({_GX}) AS cbrt_getexp_per_playtime, tanh({_GX}) AS tanh_getexp_per_playtime
FROM lines
"""


def udf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """getgold and getgold/kills expanded with a caller-supplied 'square'."""
    df = measure_lines(spark, data_dir, ["getgold", "kills"])
    out, _ = expansion.engineer_features(df, ["getgold"], {"getgold": ["kills"]},
                                         functions=[("square", lambda c: c * c)], keys=KEY, plain=True)
    return out


_GK = sql_ratio("getgold", "kills")
UDF_TRANSFORM_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, getgold, {_GK} AS getgold_per_kills, getgold * getgold AS square_getgold,
       {_GK} * {_GK} AS square_getgold_per_kills
FROM lines
"""


def essence_merge_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """essence_total merged from the four essences, then expanded with its
    domain partner playtime and the default transforms."""
    df = measure_lines(spark, data_dir, [*ESSENCES, "playtime"])
    _, bases, merge_plan = expansion.merge_base(df, "essence_total", ESSENCES, list(ESSENCES), "sum")
    out, _ = expansion.engineer_features(df, ["essence_total"], {"essence_total": ["playtime"]},
                                         keys=KEY, plain=True, base_plan=merge_plan)
    return out


_ET = "(" + " + ".join(ESSENCES) + ")"
ESSENCE_MERGE_EXPAND_SQL = f"""
WITH {LINES_SQL}, m AS (SELECT {KEY_SQL}, {_ET} AS essence_total, playtime FROM lines)
SELECT {KEY_SQL}, {", ".join(_expanded_sql("essence_total", ["playtime"]))} FROM m
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen columns usegold, playtime, getgold kept in table order."""
    df = measure_lines(spark, data_dir, ["playtime", "getgold", "usegold"])
    out, _ = selection.select_features(df, ["usegold", "playtime", "getgold"], keys=KEY)
    return out


SELECT_FEATURES_SQL = f"WITH {LINES_SQL} SELECT {KEY_SQL}, playtime, getgold, usegold FROM lines"


def select_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The getgold family of a working table that also holds other features:
    chosen by recorded lineage, not by name."""
    df = measure_lines(spark, data_dir, ["getgold", "kills", "playtime", "usegold"])
    _, plan = expansion.engineer_features(df, ["getgold"], {"getgold": ["kills", "playtime"]}, keys=KEY)
    _, extra = expansion.ratio_features(df, {"usegold": ["playtime"]})
    plan = plan.merged(extra)
    working = df.select("*", *[plan.column(n, bound=True).alias(n) for n in plan.names
                               if n not in df.columns])
    family = plan.family("getgold")
    return working.select(*KEY, *[col(n).alias(plain_name(n)) for n in family])


SELECT_FAMILY_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {", ".join(_expanded_sql("getgold", ["kills", "playtime"]))} FROM lines
"""

GOODS = ["gold", "gem"]


def select_goods_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods gold and gem with prefixes my, get, use."""
    names = selection.goods_columns(GOODS)
    return measure_lines(spark, data_dir, names)


SELECT_GOODS_COLUMNS_SQL = f"WITH {LINES_SQL} SELECT {KEY_SQL}, mygold, getgold, usegold, mygem, getgem, usegem FROM lines"


def filter_expressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line, feature, value) for expressed playtime, getgold, usegold."""
    df = measure_lines(spark, data_dir, ["playtime", "getgold", "usegold"])
    return selection.filter_expressed(df, KEY, ["playtime", "getgold", "usegold"])


FILTER_EXPRESSED_SQL = f"""
WITH {LINES_SQL},
u AS (UNPIVOT (SELECT {KEY_SQL}, playtime, getgold, usegold FROM lines)
      ON playtime, getgold, usegold INTO NAME feature VALUE value)
SELECT {KEY_SQL}, feature, value FROM u WHERE value IS NOT NULL AND value <> 0
"""


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL playtime labelled data (<= 3600) or data_outlier (> 3600)."""
    df = measure_lines(spark, data_dir, ["playtime"])
    return (df.where(F.col("playtime").isNotNull())
            .select(*KEY, "playtime", selection.threshold_split(F.col("playtime"), 3600).alias("side")))


THRESHOLD_SPLIT_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, playtime, CASE WHEN playtime <= 3600 THEN 'data' ELSE 'data_outlier' END AS side
FROM lines WHERE playtime IS NOT NULL
"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of lines (seed 7) with each line's draw u."""
    df = lines(spark, data_dir, ["pid"])
    return sampling.sample_rows(df, KEY, 0.1, seed=7, table="play_logs").select(*KEY, "pid", "u")


_DRAW = sql_draw("'7:play_logs:' || logid || '.' || logdetailid")
SAMPLE_ROWS_SQL = f"""
WITH {LINES_SQL}, d AS (SELECT {KEY_SQL}, pid, {_DRAW} AS u FROM lines)
SELECT {KEY_SQL}, pid, u FROM d WHERE u < 0.1
"""


def exclude_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of players not on the whitelist (NULL pids kept)."""
    df = lines(spark, data_dir, ["pid"])
    return sampling.exclude_whitelist(df, read_table(spark, data_dir, "whitelist")).select(*KEY, "pid")


EXCLUDE_WHITELIST_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, pid FROM lines
WHERE pid IS NULL OR pid NOT IN (SELECT pid FROM whitelist WHERE pid IS NOT NULL)
"""

REPLAY_NAMES = ["getgold/kills", "np.log1p(getgold/kills)", "(getgold*playtime)",
                "np.sqrt(usegold/playtime)", "getexp"]


def replay_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute a chosen list of derived features on all lines, in list
    order, named plainly."""
    raw = play_logs(spark, data_dir)
    plan = resolve_names(REPLAY_NAMES, raw.columns)
    df = lines(spark, data_dir, plan.sources())
    return plan.apply(df, KEY, REPLAY_NAMES, plain=True)


REPLAY_SELECTED_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {_GK} AS getgold_per_kills, {sql_log1p(_GK)} AS log1p_getgold_per_kills,
       getgold * playtime AS getgold_x_playtime,
       {sql_sqrt(sql_ratio("usegold", "playtime"))} AS sqrt_usegold_per_playtime, getexp
FROM lines
"""


def save_feature_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved pick into kind, inputs and function, write each
    plan as a JSON document and the unknown names as a report."""
    raw = play_logs(spark, data_dir)
    picks = read_table(spark, data_dir, "feature_picks")
    out = run_folder(spark, "save_feature_plan")
    classified = classify_picks(picks, raw.columns)
    classified.write.parquet(f"{out}/classified")
    written = spark.read.parquet(f"{out}/classified")
    write_plans(written, f"{out}/plans")
    written.where(F.col("kind") == "unknown").write.parquet(f"{out}/unknown_names")
    return written


def replay_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved plan 'farm_speed' from its bare names on all lines."""
    raw = play_logs(spark, data_dir)
    plan, names = plan_from_picks(read_table(spark, data_dir, "feature_picks"), "farm_speed", raw.columns)
    df = lines(spark, data_dir, plan.sources())
    return plan.apply(df, KEY, names, plain=True)


_GP = sql_ratio("getgold", "playtime")
REPLAY_FROM_NAMES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, getgold, {_GK} AS getgold_per_kills, {sql_log1p(_GK)} AS log1p_getgold_per_kills,
       {sql_sqrt(_GP)} AS sqrt_getgold_per_playtime, getgold * playtime AS getgold_x_playtime,
       {sql_ratio("getexp", "playtime")} AS getexp_per_playtime
FROM lines
"""


DRIFT_WEEKS = 4


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of the saved plan 'farm_speed' have moved in each later
    week of the month from the first: the population stability index of their
    expressed values."""
    raw = play_logs(spark, data_dir)
    plan, names = plan_from_picks(read_table(spark, data_dir, "feature_picks"), "farm_speed", raw.columns)
    week = F.floor(F.datediff(F.to_date("event_time"), F.lit("2026-06-01").cast("date")) / 7).cast("int")
    df = lines(spark, data_dir, [*plan.sources(), "event_time"]).withColumn("week", week).where(week.between(0, DRIFT_WEEKS - 1))
    wide = materialize(plan.apply(df, ["week"], names, plain=True))
    features = [c for c in wide.columns if c != "week"]
    long = expressed(unpivot_features(wide, ["week"], features)).withColumnRenamed("week", "period")
    return drift.stability_index(long, features, range(1, DRIFT_WEEKS)).withColumnRenamed("period", "week")


_DRIFT_FEATURES = ["getgold", "getgold_per_kills", "log1p_getgold_per_kills", "sqrt_getgold_per_playtime", "getgold_x_playtime", "getexp_per_playtime"]
WEEKLY_FEATURE_DRIFT_SQL = f"""
WITH r AS ({REPLAY_FROM_NAMES_SQL.strip()}),
w AS (SELECT CAST(floor(date_diff('day', DATE '2026-06-01', CAST(event_time AS DATE)) / 7.0) AS INTEGER) AS week, r.*
      FROM r JOIN (SELECT DISTINCT ON (logid, logdetailid) logid, logdetailid, event_time FROM play_logs
                   ORDER BY logid, logdetailid, ingest_time) USING (logid, logdetailid)),
v AS (SELECT week, feature, value FROM (UNPIVOT w ON {", ".join(_DRIFT_FEATURES)} INTO NAME feature VALUE value)
      WHERE value <> 0 AND week BETWEEN 0 AND 3),
e AS (SELECT feature, list_distinct(quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
      FROM v WHERE week = 0 GROUP BY feature),
c AS (SELECT feature, week, len(list_filter(edges, lambda x: x < value)) AS bin, count(*) AS n FROM v JOIN e USING (feature) GROUP BY ALL),
t AS (SELECT feature, week, sum(n) AS n FROM c GROUP BY ALL),
bins AS (SELECT feature, CAST(week AS INTEGER) AS week, unnest(range(len(edges) + 1)) AS bin FROM e, range(1, 4) AS weeks(week)),
s AS (SELECT b.feature, b.week, t.n, greatest(coalesce(c.n, 0) / t.n, 0.0001) AS p, greatest(coalesce(c0.n, 0) / t0.n, 0.0001) AS q
      FROM bins b JOIN t USING (feature, week) JOIN t t0 ON t0.feature = b.feature AND t0.week = 0
      LEFT JOIN c ON (c.feature, c.week, c.bin) = (b.feature, b.week, b.bin)
      LEFT JOIN c c0 ON (c0.feature, c0.week, c0.bin) = (b.feature, 0, b.bin))
SELECT feature, week, CAST(any_value(n) AS BIGINT) AS n, sum((p - q) * ln(p / q)) AS psi FROM s GROUP BY feature, week
"""


def replay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved plan 'spend_shape' (bare names, trimmed, first
    position of a repeat kept) on every line, columns named plainly."""
    raw = play_logs(spark, data_dir)
    plan, names = plan_from_picks(read_table(spark, data_dir, "feature_picks"), "spend_shape", raw.columns)
    df = lines(spark, data_dir, plan.sources())
    return plan.apply(df, KEY, names, plain=True)


_UP = sql_ratio("usegold", "playtime")
_UM = sql_ratio("usegem", "mygem")
REPLAY_FEATURES_SQL = f"""
WITH {LINES_SQL}
SELECT {KEY_SQL}, {_UP} AS usegold_per_playtime, {sql_log1p("usegold")} AS log1p_usegold, usegold, mygold,
       {_UM} AS usegem_per_mygem, {sql_log1p(_UM)} AS log1p_usegem_per_mygem
FROM lines
"""
