"""Passages that documents repeat word for word, by a sparse suffix array.

Only suffixes that begin at a minimiser are kept: the smallest run hash among
the neighbouring positions, which equal passages choose alike.  Around those
that documents share, every run as long as a passage is sorted by its hash, so
that all documents that hold it stand together, however common its parts are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.passages import SEED, compare, runs
from featurelab.llm.words import words
from featurelab.session import checkpointed, run_folder, ship_library


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose value is the smallest of some ``window`` in a row."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def suffixes(documents: DataFrame, words_least: int) -> DataFrame:
    """``start`` (hash of the suffix's first words), its place ``at`` and ``doc_id``."""
    half = words_least // 2

    def run(batches):
        for batch in batches:
            ids, out = batch["doc_id"].to_pylist(), []
            for block in words(batch["text"]):
                for i, (a, b) in enumerate(zip(block.offsets[:-1], block.offsets[1:], strict=True)):
                    if b - a >= words_least:
                        own = block.hashes[a:b]
                        beginnings = runs(own, half)
                        at = minimisers(runs(own, SEED), words_least - half - SEED + 2)
                        at = at[at < len(beginnings)]
                        out.append((beginnings[at].view(np.int64), at, np.full(len(at), ids[block.first + i])))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["start", "at", "doc_id"])

    ship_library(documents.sparkSession)
    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "start long, at long, doc_id long")


def shared_starts(starts: DataFrame) -> DataFrame:
    """The rows whose ``start`` stands in several documents."""
    return starts.join(starts.groupBy("start").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("start"), "start")


def keys_around(documents: DataFrame, places: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``start`` and ``doc_id`` for each of the ``keys`` that a text's word
    hashes give around the places ``at`` of the document."""

    def run(batches):
        for batch in batches:
            ids, places = batch["doc_id"].to_numpy(), batch["places"]
            for block in words(batch["text"]):
                bounds = zip(block.offsets[:-1], block.offsets[1:], strict=True)
                found = [np.unique(keys(block.hashes[a:b], np.sort(places[block.first + i].values.to_numpy()))) for i, (a, b) in enumerate(bounds)]
                owners = np.repeat(ids[block.first:block.first + len(block)], [len(f) for f in found])
                yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64)), pa.array(owners)], ["start", "doc_id"])

    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(places.groupBy("doc_id").agg(F.collect_set("at").alias("places")), "doc_id").select("doc_id", "text", "places").mapInArrow(run, "start long, doc_id long")


def _neighbours(batches):
    """Pairs of rows next to each other with one start; last, under the number
    of the partition, its first row and its last."""
    part, first, last = TaskContext.get().partitionId(), None, None
    names = ["a", "b", "part", "first_start", "last_start"]
    kinds = [pa.int64()] * 5
    for batch in batches:
        if batch.num_rows:
            start, doc_id = batch["start"].to_numpy(), batch["doc_id"].to_numpy()
            first = first or (int(start[0]), int(doc_id[0]))
            if last:
                start, doc_id = np.append(last[0], start), np.append(last[1], doc_id)
            last = int(start[-1]), int(doc_id[-1])
            near = (start[1:] == start[:-1]) & (doc_id[1:] != doc_id[:-1])
            yield pa.record_batch([pa.array(doc_id[:-1][near]), pa.array(doc_id[1:][near]), *[pa.nulls(int(near.sum()), pa.int64())] * 3], names)
    if first:
        yield pa.record_batch([pa.array([v], k) for v, k in zip((first[1], last[1], part, first[0], last[0]), kinds, strict=True)], names)


def neighbours(keys: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents next to each other under one ``start``.
    ``keys`` is read twice."""
    ordered = keys.repartitionByRange("start", "doc_id").sortWithinPartitions("start", "doc_id")
    found = checkpointed(ordered.mapInArrow(_neighbours, "a long, b long, part long, first_start long, last_start long").distinct())
    before = Window.orderBy("part")
    borders = found.where("part is not null").select(F.lag("b").over(before).alias("a"), F.col("a").alias("b"), (F.lag("last_start").over(before) == F.col("first_start")).alias("same"))
    near = found.where("part is null").select("a", "b").union(borders.where("same and a <> b").select("a", "b"))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def exact_passages(documents: DataFrame, words_least: int = 50) -> DataFrame:
    """Passages of at least ``words_least`` words that stand word for word in
    other documents too, a row for each document and neighbour (``PASSAGES``).

    In a passage that many share each document meets those with the next ids
    only.  Null, empty and short texts share nothing; other columns are
    ignored; rows that repeat a ``doc_id`` count as one document."""
    spark = documents.sparkSession
    folder = run_folder(spark, "exact-passages")
    half = words_least // 2

    def whole(hashes, at):
        """All runs of ``words_least`` words that hold the first half of a suffix."""
        every = runs(hashes, words_least)
        place = np.arange(len(every))
        return every[np.searchsorted(at, place + words_least - half, "right") > np.searchsorted(at, place)]

    suffixes(documents, words_least).write.parquet(f"{folder}/suffixes")
    keys_around(documents, shared_starts(spark.read.parquet(f"{folder}/suffixes")), whole).write.parquet(f"{folder}/runs")
    return compare(documents, checkpointed(neighbours(spark.read.parquet(f"{folder}/runs"))), folder, words_least, 1.0)
