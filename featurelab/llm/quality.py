"""A factorisation machine that scores the quality of texts.

Inputs are the shares of hashed words, statistics of the text's structure and
numeric metadata.  Every pair of inputs interacts through short factor vectors;
half the difference of the squared sum and the sum of squares gives all pairs
in linear time.  Training takes a bounded sample; scoring reads whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import BLOCK_BYTES, blocks, text_bytes, words
from featurelab.session import ship_library

BUCKETS = 1 << 14
FACTORS = 8
TRAINING_ROWS = 8000
STATISTICS = 11
#: How much words weigh against the statistics; more learns rare words by heart.
WORD_SHARE = 0.3


@dataclass
class Features:
    """Inputs of consecutive texts in coordinate form."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    statistics: np.ndarray


def features(texts: pa.Array, metadata: np.ndarray):
    """Blocks of :class:`Features` of a text column; ``metadata`` has a row per text."""
    data, offsets = text_bytes(texts)
    kinds = np.zeros(256, np.int64)
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?.,;:'\"-()", b"\n", bytes(range(128, 256)), b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
        kinds[list(members)] = kind
    for (a, b), block in zip(blocks(offsets, BLOCK_BYTES), words(texts), strict=True):
        n, at, counts = b - a, offsets[a:b + 1] - offsets[a], np.diff(block.offsets)
        owner = np.repeat(np.arange(n), np.diff(at))
        shares = np.bincount(owner * 7 + kinds[data[offsets[a]:offsets[b]]], minlength=7 * n).reshape(n, 7) / np.maximum(np.diff(at), 1)[:, None]
        of_word = block.text_of_word()
        cell, times = np.unique(of_word * BUCKETS + (block.hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
        row = cell // BUCKETS
        value = times / counts[row]
        length = np.bincount(of_word, block.ends - block.starts, n) / np.maximum(counts, 1)
        extra = [np.log1p(counts), length, np.bincount(row, minlength=n) / np.maximum(counts, 1), np.bincount(row, value ** 2, n)]
        yield Features(n, row, cell % BUCKETS, WORD_SHARE * np.sqrt(value), np.column_stack([shares, *extra, metadata[a:b]]))


@dataclass
class Machine:
    """Weights of the words' buckets, then those of the statistics."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def inputs(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dense = np.clip((f.statistics - self.centre) / self.scale, -4, 4)
        width = dense.shape[1]
        return (np.concatenate([f.row, np.repeat(np.arange(f.rows), width)]), np.concatenate([f.feature, BUCKETS + np.tile(np.arange(width), f.rows)]),
                np.concatenate([f.value, dense.ravel()]))

    def margins(self, rows: int, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the factors' sums."""
        terms = self.factors[feature] * value[:, None]
        sums = np.column_stack([np.bincount(row, t, rows) for t in terms.T])
        squares = np.bincount(row, (terms ** 2).sum(1), rows)
        return self.bias + np.bincount(row, self.weights[feature] * value, rows) + ((sums ** 2).sum(1) - squares) / 2, sums

    def scores(self, f: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(f.rows, *self.inputs(f))[0], -30, 30)))


def fit(parts: list[Features], labels: np.ndarray, steps: int = 600, rate: float = 0.02, batch: int = 256) -> Machine:
    """Fit by Adam on the logistic loss.  Labels of one kind only give a machine
    that scores every text by their smoothed mean; without labels, by a half."""
    statistics = np.concatenate([f.statistics for f in parts]) if parts else np.zeros((1, STATISTICS))
    width = BUCKETS + statistics.shape[1]
    draw = np.random.default_rng(7)
    mean = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(mean / (1 - mean))), np.zeros(width), np.zeros((width, FACTORS)), statistics.mean(0), statistics.std(0) + 1e-6)
    if len(set(labels.tolist())) < 2:
        return machine
    machine.factors = draw.normal(0, 0.02, (width, FACTORS))
    first = np.cumsum([0, *[f.rows for f in parts]])
    row, feature, value = (np.concatenate(x) for x in zip(*[(r + s, i, v) for s, f in zip(first, parts, strict=False) for r, i, v in [machine.inputs(f)]], strict=True))
    order = np.argsort(row, kind="stable")
    row, feature, value = row[order], feature[order], value[order]
    starts = np.searchsorted(row, np.arange(len(labels) + 1))
    moments = [np.zeros((width, FACTORS + 1)) for _ in range(2)]
    step = 0
    while step < steps:
        shuffled = draw.permutation(len(labels))
        for k in range(0, len(labels), batch):
            rows, step = shuffled[k:k + batch], step + 1
            sizes = starts[rows + 1] - starts[rows]
            r = np.repeat(np.arange(len(rows)), sizes)
            at = np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            i, x = feature[at], value[at]
            margins, sums = machine.margins(len(rows), r, i, x)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[rows]) / len(rows)
            slope = error[r] * x
            own = slope[:, None] * (sums[r] - machine.factors[i] * x[:, None])
            gradient = np.column_stack([np.bincount(i, g, width) for g in (slope, *own.T)])
            gradient += 1e-4 * np.column_stack([machine.weights, machine.factors])
            for moment, decay, g in zip(moments, (0.9, 0.99), (gradient, gradient ** 2), strict=True):
                moment += (1 - decay) * (g - moment)
            change = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
            machine.weights -= change[:, 0]
            machine.factors -= change[:, 1:]
            machine.bias -= rate * error.sum()
    return machine


def _metadata(batch: pa.RecordBatch, first: int) -> np.ndarray:
    values = [pc.fill_null(c.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False) for c in batch.columns[first:]]
    return np.log1p(np.maximum(np.nan_to_num(np.array(values, float).reshape(len(values), batch.num_rows).T), 0))


def train(documents: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), rows: int = TRAINING_ROWS) -> Machine:
    """Fit on about ``rows`` documents that ``labels`` (``doc_id``, ``label`` 0 or
    1; nulls are left out) covers, drawn by a hash of the id.  Only this sample
    reaches the driver."""
    labels = labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.join(F.broadcast(drawn), "doc_id").select(F.col("label").cast("double"), F.col("text").cast("string"), *[F.col(c).cast("double") for c in metadata])

    parts, kinds = [], []
    table = texts.toArrow()
    for batch in table.to_batches(max_chunksize=1000):
        parts += features(batch["text"], _metadata(batch, 2))
        kinds.append(batch["label"].to_numpy())
    return fit(parts, np.concatenate([*kinds, np.zeros(0)]))


def score(documents: DataFrame, machine: Machine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; an empty or null text is
    scored as one without words.  Other columns are ignored."""

    def run(batches):
        for batch in batches:
            found = [machine.scores(f) for f in features(batch["text"], _metadata(batch, 2))]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate([*found, np.zeros(0)]))], ["doc_id", "score"])

    ship_library(documents.sparkSession)
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(c).cast("double").alias(f"m{k}") for k, c in enumerate(metadata)]]
    return documents.select(*columns).mapInArrow(run, "doc_id long, score double")


def keep(documents: DataFrame, machine: Machine, metadata: tuple[str, ...] = (), least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text scores ``least`` or more.

    Batches stay in Arrow and are scored in slices, so a task holds few texts twice."""

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                scores = np.concatenate([*(machine.scores(f) for f in features(part["_text"], _metadata(part, width))), np.zeros(0)])
                yield part.select(names).filter(pa.array(scores >= least))

    names = documents.columns
    width = len(names) + 1
    ship_library(documents.sparkSession)
    inputs = [F.col("text").cast("string").alias("_text"), *[F.col(c).cast("double").alias(f"_m{k}") for k, c in enumerate(metadata)]]
    return documents.select("*", *inputs).mapInArrow(run, documents.schema)
