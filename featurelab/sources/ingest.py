"""Ingest of raw log lines: validate, drop re-sent copies, quarantine.

A line is *bad* when it has no player or a negative play time; bad lines go
to a quarantine table with a reason.  Of the copies of a (logid,
logdetailid), the first to arrive (smallest ``ingest_time``) is kept; copies
agree in every other column.  Server ids are trimmed and lower-cased, NaN
becomes NULL in double columns and every line gets its ``event_date``.

The copy rule is :func:`featurelab.sources.lines.first_arrivals`: one
shuffle keyed by line, so no player or server skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.columns import col
from featurelab.sources.lines import first_arrivals
from featurelab.sources.tables import LINE_KEY, PLAY_LOGS_SCHEMA

CLEAN_COLUMNS = [f.name for f in PLAY_LOGS_SCHEMA.fields] + ["event_date"]


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Server ids trimmed and lower-cased, NaN as NULL, event_date added."""
    exprs = []
    for f in raw.schema.fields:
        c = col(f.name)
        if f.name == "server_id":
            c = F.lower(F.trim(c))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(f.name))
    return raw.select(*exprs, F.to_date("event_time").alias("event_date"))


def bad_reason():
    """Why a line is quarantined, or NULL for a good line."""
    return (F.when(F.col("pid").isNull(), F.lit("null_pid"))
            .when(F.col("playtime") < 0, F.lit("negative_playtime")))


def judged_lines(raw: DataFrame) -> DataFrame:
    """Distinct first arrivals with a ``reason``, null for a clean line."""
    return first_arrivals(normalize_lines(raw)).withColumn("reason", bad_reason())


def split_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct first arrivals, split by validity.
    Quarantined rows carry a ``reason`` column."""
    lines = judged_lines(raw)
    clean = lines.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = lines.where(F.col("reason").isNotNull())
    return clean, quarantine


def unknown_items(clean: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Clean lines whose itemid is set but missing from the item catalog."""
    return (clean.where(F.col("itemid").isNotNull())
            .join(item_catalog.select("itemid"), "itemid", "left_anti")
            .select(*LINE_KEY, "pid", "itemid", "log_type", "event_date"))
