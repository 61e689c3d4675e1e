"""Chosen feature names as tables: classify them into plans and save them.

A table of picks holds (plan_id, position, feature_name).  Names are
trimmed, and within a plan a repeated name keeps its first position.  Each
name is classified against the source table's columns into the kinds of
:mod:`featurelab.plans.feature_plan` (``unknown`` when it resolves to
nothing).  Classification is a small per-name helper run as a pandas UDF;
everything else is DataFrame work, so a picks table of any size stays
distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from featurelab.functions.transforms import BUILTIN_TRANSFORMS, DEFAULT_TRANSFORMS
from featurelab.plans.feature_plan import FeaturePlan, resolve_name, resolve_names
from featurelab.session import ship_library

CLASS_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("inputs", T.ArrayType(T.StringType())),
    T.StructField("function", T.StringType()),
])

# The functions that a name in a saved plan may use.
SAVED_TRANSFORMS = {BUILTIN_TRANSFORMS[t].label: BUILTIN_TRANSFORMS[t] for t in DEFAULT_TRANSFORMS}

_FUNCTION_OF_KIND = {"ratio": "divide", "product": "multiply"}


def classify_name(name: str, columns: Sequence[str]) -> tuple[str, list[str], str | None]:
    """(kind, direct inputs, function) of a bare feature name."""
    specs = resolve_name(name, columns, labels=SAVED_TRANSFORMS)
    if specs is None:
        return "unknown", [], None
    spec = specs[-1]
    if spec.kind == "column":
        return "column", [name], None
    function = _FUNCTION_OF_KIND.get(spec.kind, spec.function)
    return spec.kind, list(spec.inputs), function


def distinct_picks(picks: DataFrame) -> DataFrame:
    """Picks with names trimmed; a name repeated in a plan keeps its first
    position."""
    trimmed = picks.select("plan_id", "position", F.trim("feature_name").alias("name"))
    first = Window.partitionBy("plan_id", "name")
    return (trimmed.withColumn("first_position", F.min("position").over(first))
            .where(F.col("position") == F.col("first_position")).drop("first_position")
            .dropDuplicates(["plan_id", "position"]))


def classify_picks(picks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(plan_id, position, name, kind, inputs, function) per distinct pick."""
    cols = list(columns)
    ship_library(picks.sparkSession)

    @pandas_udf(CLASS_TYPE)
    def classify(names: pd.Series) -> pd.DataFrame:
        rows = [classify_name(n, cols) for n in names]
        return pd.DataFrame(rows, columns=["kind", "inputs", "function"])

    return (distinct_picks(picks)
            .withColumn("c", classify(F.col("name")))
            .select("plan_id", "position", "name", "c.kind", "c.inputs", "c.function"))


def write_plans(classified: DataFrame, path: str) -> None:
    """One JSON document per plan: ``{"plan_id", "features": [...]}`` with
    features in position order, written partitioned by plan_id."""
    feature = F.struct("position", "name", "kind", "inputs", "function")
    (classified.groupBy("plan_id")
     .agg(F.array_sort(F.collect_list(feature)).alias("features"))
     .write.partitionBy("plan_id").json(path))


def plan_names(picks: DataFrame, plan_id: str) -> list[str]:
    """The names of one plan in position order.  A plan is a short list of
    chosen features, so it is collected to build the projection."""
    rows = (distinct_picks(picks).where(F.col("plan_id") == plan_id)
            .orderBy("position").select("name").collect())
    return [r["name"] for r in rows]


def plan_from_picks(picks: DataFrame, plan_id: str, columns: Sequence[str], offset: float = 1.0
                    ) -> tuple[FeaturePlan, list[str]]:
    """The feature plan of one saved plan and its names in order; a name that
    resolves to nothing fails, naming it."""
    names = plan_names(picks, plan_id)
    return resolve_names(names, columns, offset, SAVED_TRANSFORMS), names
