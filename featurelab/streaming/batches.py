"""Micro-batch building blocks shared by the streaming jobs.

Log lines arrive as a stream in ``ingest_time`` order and a line may be
re-sent up to a few hours after its first arrival.  Each job runs
``foreachBatch`` with three guarantees:

* **Copies count once.**  Within a batch the first arrival of each
  (logid, logdetailid) is kept; across batches the keys taken before are
  anti-joined.  They are read from the job's own table if that keeps every new
  line with its arrival, else from a *seen-keys* table written beside it —
  only the hours inside the re-send horizon are joined, so the memory of seen
  lines is bounded by the horizon, not by the history.
* **Writes are idempotent.**  Every output of batch ``n`` goes to its own
  ``batch_id=n`` folder and is skipped when that folder already holds a
  complete write (``_SUCCESS``), so a batch replayed after a crash never
  writes a row twice.  Readers see all committed batches as one table.
* **Progress survives stops.**  Offsets live in the query's checkpoint
  folder; a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelab.sources.files import list_dirs, path_exists
from featurelab.sources.lines import first_arrivals
from featurelab.sources.tables import LINE_KEY, PLAY_LOGS_SCHEMA

BATCH = "batch_id"
WRITE = "write"
# The seen-keys table: line key and hour of arrival.  Few files a batch; their
# statistics tell which hold recent hours.
SEEN_SCHEMA = "logid bigint, logdetailid bigint, ingest_hour bigint"
# What is read of a table that keeps whole lines.  File statistics tell which hold
# recent hours, but are not used for times without a zone.
ARRIVAL_SCHEMA = "logid bigint, logdetailid bigint, ingest_time timestamp_ntz, ingest_hour bigint"


def arrival_hour() -> Column:
    """The hour of a line's arrival as a number, such as 2024060113."""
    return F.date_format("ingest_time", "yyyyMMddHH").cast("long").alias("ingest_hour")


def read_log_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """play_logs files arriving in ``source_dir`` as a stream (declared schema)."""
    return (spark.readStream.schema(PLAY_LOGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def committed(spark: SparkSession, path: str) -> bool:
    return bool(attempts(spark, path))


def attempts(spark: SparkSession, path: str) -> list[str]:
    """The complete write of a batch: one folder, or none yet."""
    whole = [d for d in list_dirs(spark, path) if path_exists(spark, f"{path}/{d}/_SUCCESS")]
    return [f"{path}/{d}" for d in whole[:1]]


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``path`` unless a committed write is already there.
    Rows of one partition value are brought together first, so there are few files.
    Each try has a folder of its own, so what a crash leaves behind is neither
    read nor removed.  Returns whether it wrote."""
    spark = df.sparkSession
    if committed(spark, path):
        return False
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.parquet(f"{path}/{WRITE}=w{uuid.uuid4().hex[:12]}")
    return True


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, root: str, schema=None, only: Sequence[int] | None = None) -> DataFrame:
    """The committed batches under ``root`` (all, or ``only`` these) as one table
    without batch_id.  With a ``schema``, batches without rows can be read too."""
    chosen = committed_batches(spark, root) if only is None else only
    paths = [p for b in chosen for p in attempts(spark, batch_path(root, b))]
    reader = spark.read.option("basePath", root)
    reader = reader.schema(schema) if schema else reader
    df = reader.parquet(*paths) if paths or not schema else spark.createDataFrame([], schema)
    return df.drop(BATCH, WRITE)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed batches under ``root``, ascending."""
    out = []
    for d in list_dirs(spark, root):
        if d.startswith(f"{BATCH}=") and committed(spark, f"{root}/{d}"):
            out.append(int(d.split("=", 1)[1]))
    return sorted(out)


class SeenLines:
    """The keys of lines already taken, used only
    within ``horizon_hours`` of the batch's earliest arrival.

    ``root`` is a table of keys that :meth:`remember` adds to.  With
    ``whole_lines`` it is a table of the job itself, which keeps the key and
    ``ingest_time`` of every new line, so there is nothing else to write.  If
    it keeps their :func:`arrival_hour` too, old lines are not read again."""

    def __init__(self, root: str, horizon_hours: float = 6.0, whole_lines: bool = False):
        self.root = root
        self.horizon_hours = horizon_hours
        self.whole_lines = whole_lines

    def new_lines(self, batch: DataFrame, batch_id: int, earliest: dt.datetime | None = None) -> DataFrame:
        """First arrivals of the batch not taken by an earlier batch.  The batch is
        read for its ``earliest`` arrival unless that is given."""
        spark = batch.sparkSession
        first = first_arrivals(batch)
        earlier = [b for b in committed_batches(spark, self.root) if b != batch_id]
        if earlier and earliest is None:
            earliest = batch.agg(F.min("ingest_time")).collect()[0][0]
        if not earlier or earliest is None:
            return first
        since = (earliest - dt.timedelta(hours=self.horizon_hours)).replace(minute=0, second=0, microsecond=0)
        recent = F.col("ingest_hour") >= int(since.strftime("%Y%m%d%H"))
        if self.whole_lines:
            seen = (read_batches(spark, self.root, ARRIVAL_SCHEMA, earlier)
                    .where((recent | F.col("ingest_hour").isNull()) & (F.col("ingest_time") >= F.lit(since))))
        else:
            seen = read_batches(spark, self.root, SEEN_SCHEMA, earlier).where(recent)
        return first.join(seen.select(*LINE_KEY), list(LINE_KEY), "left_anti")

    def remember(self, new: DataFrame, batch_id: int) -> None:
        write_once(new.select(*LINE_KEY, arrival_hour()), batch_path(self.root, batch_id))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``.  With
    ``available_now`` the query processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
