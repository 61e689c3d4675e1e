"""Exact deduplication as a stream with keyed state on disk.

The state holds, for every digest ever seen and without expiry, the smallest
document id, the file its content lies in and the number of copies.  Texts with
one digest are compared in full before they count as equal.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.session import run_folder

#: State in RocksDB: without preallocated files, as there may be many small stores,
#: and with one memory limit for all stores of an executor.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}
SEEN = "doc_id long, digest string, file string"


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = {k: spark.conf.get(k, None) for k in STATE}
    for k, v in STATE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plain_text(text: str = "text") -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_seen(spark: SparkSession, arrivals: str, checkpoint: str, found: str) -> None:
    """Take the rows (``SEEN``) new in folder ``arrivals`` into the state kept at
    ``checkpoint`` and write the digests they change to ``found``, a folder a
    batch.  A run after a stop or a crash goes on from the state; a batch taken
    again then writes equal rows again."""
    rows = spark.readStream.schema(SEEN).parquet(arrivals)
    state = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.min_by("file", "doc_id").alias("keep_file"), F.count("*").alias("group_size"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(f"{found}/batch={number}")

    with _state_on_disk(spark):
        state.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def exact_duplicates(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` with an equal text), ``group_size``, ``kept``, ``text_sha256`` and
    ``keep_file`` (the file the kept text was read from).

    Texts are equal when :func:`plain_text` is; null and empty texts are equal.
    Rows that repeat a ``doc_id`` and its text count in the group and stay or go
    together.  Other columns are ignored.  A weak ``digest`` only costs time:
    texts that share one and differ are told apart by their full bytes."""
    spark = documents.sparkSession
    folder = run_folder(spark, "exact-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), plain_text().alias("plain"), F.input_file_name().alias("file"))
    texts.select("doc_id", digest(F.col("plain")).cast("string").alias("digest"), "file", sha256(F.col("plain")).alias("text_sha256")).write.parquet(f"{folder}/arrivals")
    update_seen(spark, f"{folder}/arrivals", f"{folder}/state", f"{folder}/found")
    rows = spark.read.parquet(f"{folder}/arrivals").drop("file")
    found = spark.read.schema("digest string, keep_id long, keep_file string, group_size long").parquet(f"{folder}/found/*")

    hits = rows.join(found.where("group_size > 1"), "digest").select("doc_id", "digest", "keep_id").distinct()
    texts.select("doc_id", "plain").join(hits, "doc_id").where(digest(F.col("plain")).cast("string") == F.col("digest")).write.parquet(f"{folder}/hits")
    copies = spark.read.parquet(f"{folder}/hits")
    kept = copies.where("doc_id = keep_id").select("keep_id", "digest", F.col("plain").alias("kept_plain")).dropDuplicates(["keep_id", "digest"])
    clashes = copies.where("doc_id <> keep_id").join(kept, ["keep_id", "digest"]).where("plain <> kept_plain").select("digest").distinct()

    out = rows.join(found, "digest")
    if not clashes.isEmpty():
        exact = copies.join(clashes, "digest").groupBy("digest", "plain").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        exact = exact.select("digest", sha256(F.col("plain")).alias("text_sha256"), F.col("keep_id").alias("own_id"), F.col("group_size").alias("own_size"))
        out = out.join(exact, ["digest", "text_sha256"], "left").withColumns({"keep_id": F.coalesce("own_id", "keep_id"), "group_size": F.coalesce("own_size", "group_size"),
                                                                               "keep_file": F.when(F.col("own_id").isNull() | (F.col("own_id") == F.col("keep_id")), F.col("keep_file"))})
    return out.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256", "keep_file")
