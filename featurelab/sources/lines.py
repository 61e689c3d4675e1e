"""Log lines: one row per (logid, logdetailid), measures bound as doubles.

A line may arrive more than once; copies agree in every column except
``ingest_time``.  :func:`distinct_lines` keeps each line once and turns NaN
and infinities into NULL.  :func:`bind_table` is the checked projection that
every feature operator starts from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.columns import check_columns, col, unique_in_order
from featurelab.functions.numeric import as_double, finite_or_null
from featurelab.session import checkpointed
from featurelab.sources.tables import LINE_KEY

LINES_PER_TASK = 250_000


def clean_doubles(df: DataFrame) -> DataFrame:
    """NaN and infinities to NULL in every float or double column."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(finite_or_null(col(f.name)).alias(f.name))
        else:
            exprs.append(col(f.name))
    return df.select(*exprs)


def enough_tasks(stored: DataFrame) -> int | None:
    """How many tasks to deal a stored table to so that each holds about
    ``LINES_PER_TASK`` lines; None if the session's own number is enough, of which
    Spark may merge all but one a core.  The files know their number of rows, so no
    column is read."""
    spark = stored.sparkSession
    tasks = stored.count() // LINES_PER_TASK
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return tasks if tasks > min(own, spark.sparkContext.defaultParallelism) else None


def first_arrivals(lines: DataFrame, key: Sequence[str] = LINE_KEY, cluster_by: str | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Each key once: the row with the smallest ``ingest_time``.

    One shuffle by the key (or by ``cluster_by``, one of its columns, so a
    later grouping by that column reuses the partitioning); within it the
    rows of a key are sorted by arrival and the one with none before it stays,
    so no row is held but the sorted ones.  There is no map-side sort and no
    second shuffle, and a key's copies are a handful of rows, so no task is
    hot whatever the player or server.  ``tasks`` sets how many share the lines,
    so that none holds more as a table grows (see :func:`enough_tasks`).
    """
    keys = [col(k) for k in key]
    rows = _dealt(lines, [cluster_by] if cluster_by else key, tasks) if cluster_by or tasks else lines
    arrivals = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("ingest_time"))
    first = rows.withColumn("_earlier", F.lag(F.lit(True)).over(arrivals)).where(F.col("_earlier").isNull())
    return first.select(*[col(c) for c in lines.columns])


def _dealt(lines: DataFrame, by: Sequence[str], tasks: int | None) -> DataFrame:
    return lines.repartition(*([tasks] if tasks else []), *[col(c) for c in by])


def distinct_lines(play_logs: DataFrame, columns: Sequence[str] | None = None,
                   key: Sequence[str] = LINE_KEY, cluster_by: str | None = None,
                   tasks: int | None = None) -> DataFrame:
    """Each line once, with ``key`` plus ``columns`` (all columns by default).

    The first arrival (smallest ``ingest_time``) of a line is kept, so the
    result does not depend on the order copies are read in even when a
    re-sent copy differs.  Only the needed columns are read.  ``cluster_by``
    hash-partitions the lines by one key column (``logid``), so a later
    grouping by that column and more reuses the partitioning instead of
    shuffling again.
    """
    names = [f.name for f in play_logs.schema.fields] if columns is None else list(columns)
    names = unique_in_order(list(key) + [n for n in names if n not in key])
    check_columns(play_logs, names)
    has_arrival = "ingest_time" in play_logs.columns
    read = names + (["ingest_time"] if has_arrival and "ingest_time" not in names else [])
    df = clean_doubles(play_logs.select(*[col(n) for n in read]))
    if not has_arrival:
        df = _dealt(df, [cluster_by] if cluster_by else key, tasks) if cluster_by or tasks else df
        return df.dropDuplicates(list(key))
    return first_arrivals(df, key, cluster_by, tasks).select(*[col(n) for n in names])


def distinct_lines_where(play_logs: DataFrame, columns: Sequence[str], where: Column,
                         key: Sequence[str] = LINE_KEY, stored: Column | None = None) -> DataFrame:
    """The lines of :func:`distinct_lines` that satisfy ``where``, without
    shuffling the lines that cannot.

    A line's first arrival can satisfy ``where`` only if some copy does, so
    the keys with a matching copy are found first (one filtered scan and a
    partially aggregated distinct) and written to the checkpoint folder.
    A semi join with them leaves only candidate lines for the shuffle that
    picks first arrivals.
    ``where`` is applied again to the first arrival.  It is judged on values with NaN
    and infinities as NULL, which no file statistics know; ``stored``, a condition on
    the values as stored that no wanted line fails, reaches the scan.
    """
    names = unique_in_order(list(key) + [n for n in columns if n not in key])
    check_columns(play_logs, names)
    read = names + (["ingest_time"] if "ingest_time" in play_logs.columns and "ingest_time" not in names else [])
    scanned = play_logs if stored is None else play_logs.where(stored)
    cleaned = clean_doubles(scanned.select(*[col(n) for n in read]))
    candidates = checkpointed(cleaned.where(where).select(*[col(k) for k in key]).distinct())
    narrowed = play_logs.join(candidates, list(key), "left_semi")
    return distinct_lines(narrowed, names, key).where(where)


def bind_table(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Keys unchanged plus features as double with NaN and infinities NULL.

    The schema is checked before any job runs: a feature that is absent, not
    numeric, or differs from another only in case raises ``ValueError``
    naming it.  Binding a bound table gives the same table.
    """
    check_columns(df, keys)
    check_columns(df, list(keys) + list(features))
    check_columns(df, features, numeric=True)
    return df.select(*[col(k) for k in keys], *[as_double(col(f)).alias(f) for f in features])
