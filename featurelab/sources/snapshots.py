"""Daily player snapshots: the current row per (pid, snapshot_date).

A day may be dumped more than once; the dump with the greatest
``dumped_at`` wins, and rows tied on it are equal copies.  The merge is a
``groupBy`` with ``max_by`` — partially aggregated, so it is independent of
row order and of how the input was split into batches, and applying a
batch twice changes nothing.

:func:`upsert` keeps a current table on storage as immutable versions: each
merge reads the latest version, merges the batch and writes the next
version beside it, so an interrupted merge never damages the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.sources.files import list_dirs, path_exists
from featurelab.sources.tables import PLAYER_SNAPSHOTS_SCHEMA

SNAPSHOT_KEY = ("pid", "snapshot_date")
SNAPSHOT_COLUMNS = tuple(f.name for f in PLAYER_SNAPSHOTS_SCHEMA.fields)


def current_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (pid, snapshot_date), taken whole from its latest dump,
    with NaN as NULL; infinities stay."""
    doubles = [f.name for f in snapshots.schema.fields if f.dataType.typeName() in ("double", "float")]
    numbers = snapshots.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})
    others = [c for c in snapshots.columns if c not in SNAPSHOT_KEY]
    latest = (numbers
              .groupBy(*SNAPSHOT_KEY)
              .agg(F.max_by(F.struct(*others), "dumped_at").alias("row")))
    return latest.select(*SNAPSHOT_KEY, *[F.col(f"row.{c}").alias(c) for c in others]).select(*snapshots.columns)


def merge_snapshots(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current table after merging ``batch``: a dump never replaces a
    stored row with a later ``dumped_at``."""
    rows = batch if current is None else current.unionByName(batch)
    return current_snapshots(rows)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [d for d in list_dirs(spark, path)
            if d.startswith("v") and path_exists(spark, f"{path}/{d}/_SUCCESS")]


def upsert(spark: SparkSession, path: str, batch: DataFrame) -> str:
    """Merge ``batch`` into the keyed table at ``path`` (a folder of
    versions ``v00001``, ``v00002``...) and return the new version's path."""
    versions = _versions(spark, path)
    current = spark.read.parquet(f"{path}/{versions[-1]}") if versions else None
    merged = merge_snapshots(current, batch.select(*[c for c in SNAPSHOT_COLUMNS]))
    started = [int(d[1:]) for d in list_dirs(spark, path) if d.startswith("v") and d[1:].isdigit()]
    nxt = f"{path}/v{max(started, default=0) + 1:05d}"   # an interrupted version is skipped, not reused
    merged.write.parquet(nxt)
    return nxt


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a keyed table written by :func:`upsert`."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no version of a keyed table under {path!r}")
    return spark.read.parquet(f"{path}/{versions[-1]}")
