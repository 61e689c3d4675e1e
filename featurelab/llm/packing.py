"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the sum
of squared lengths).  Pieces go, longest first, where they fit in every respect
and leave the smallest weighted norm of what remains.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.tokens import ByteTokenizer
from featurelab.session import run_folder, ship_library

GROUP = 8192
WEIGHTS = (1.0, 1e-3, 1e-3)
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, room: tuple[float, float, float], weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.  ``room``: tokens, documents and attention
    cost a bin holds; a piece must fit into an empty bin."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, name = np.zeros((3, len(lengths) + 1)), np.zeros(len(lengths) + 1, np.int64)
    scale = np.array(weights) / np.array(room) ** 2
    open_, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths.min(initial=0)
    for k, i in enumerate(order):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        after = left[:, :open_] - need[:, None]
        norm = np.where((after >= 0).all(0), scale @ after ** 2, np.inf)
        at = int(norm.argmin()) if open_ else 0
        if not open_ or norm[at] == np.inf:
            at, left[:, open_], name[open_] = open_, room, made
            open_, made = open_ + 1, made + 1
        bins[i], offsets[i] = name[at], room[0] - left[0, at]
        left[:, at] -= need
        if k % 64 == 0:
            useful = (left[0, :open_] >= shortest) & (left[1, :open_] >= 1)
            n = int(useful.sum())
            left[:, :n], name[:n] = left[:, :open_][:, useful], name[:open_][useful]
            open_ = n
    return bins, offsets


def pieces(documents: DataFrame, tokenizer_dir: str, room: int) -> DataFrame:
    """The token pieces (``PIECES``) of every document, each ended by id 0.  Only
    documents longer than ``room`` are cut; then the first piece may be short."""

    def run(batches):
        tokenizer = ByteTokenizer(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.encode(text.as_py()) + bytes(4)
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % room + 1, n + 1, room)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    ship_library(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def pack(documents: DataFrame, tokenizer_dir: str, room: int = 2048, most_documents: int | None = None, most_attention: int | None = None) -> DataFrame:
    """One row per piece: ``PIECES``, ``sequence_id`` and ``offset`` in it.

    Null and empty texts are one piece, the closing id.  Pieces are dealt by a
    hash into groups of about ``GROUP``; each group is packed by itself and
    leaves at most a few sequences less than full.  The limits on documents and
    attention cost a sequence default to ones that never bind."""
    spark = documents.sparkSession
    folder = run_folder(spark, "packing")
    pieces(documents, tokenizer_dir, room).write.parquet(f"{folder}/pieces")
    rows = spark.read.parquet(f"{folder}/pieces")
    full = rows.where(F.col("length") == room).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    short = rows.where(F.col("length") < room)
    groups = max(1, -(-short.count() // GROUP))
    limits = (float(room), float(most_documents or room), float(most_attention or room ** 2))

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table["length"].to_numpy(), limits)
        first = table["group"][0].as_py() << 32
        return table.drop_columns("group").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    dealt = short.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, f"{PIECES}, sequence_id long, offset long").union(full)
