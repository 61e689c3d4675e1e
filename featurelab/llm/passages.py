"""Passages that two documents share, and pairs of documents to look at."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.words import mix, words
from featurelab.session import ship_library

SEED = 5
PASSAGES = "doc_id long, first_word long, n_words long, first_byte long, n_bytes long, other_id long, other_first_word long, similarity double"


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text."""
    n = max(len(hashes) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = (total + hashes[j:j + n]) * np.uint64(0xD1342543DE82EF95)
    return mix(total)


def _first_places(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``x`` whose value stands in ``y`` too, and its first place there."""
    if not len(y):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(y, kind="stable")
    at = order[np.minimum(np.searchsorted(y, x, sorter=order), len(y) - 1)]
    hits = np.flatnonzero(y[at] == x)
    return hits, at[hits]


def _equal_runs(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest runs of equal values as (start in x, end in x, shift to y), found
    from each shared value by extending it left and right.  Values are looked up
    both ways, so a run that either text repeats is found at every place."""
    (i, j), (k, m) = _first_places(x, y), _first_places(y, x)
    found = []
    for shift in np.unique(np.concatenate([j - i, k - m])):
        a, b = max(0, -shift), min(len(x), len(y) - shift)
        same = np.concatenate([[False], x[a:b] == y[a + shift:b + shift], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]) + a
        found += [(s, e, int(shift)) for s, e in edges.reshape(-1, 2).tolist()]
    return sorted(found)


def _chains(found: list[tuple[int, int, int]], gap: int) -> list[list[tuple[int, int, int]]]:
    """Equal runs, each joined to the chain of nearest shift that ends at most
    ``gap`` before it in both texts.  Chains are looked up by their end in y."""
    chains, ending, width = [], defaultdict(list), gap + SEED + 1
    for run in found:
        start, end, shift = run
        fits = []
        for place in {(start + shift - gap) // width, (start + shift + SEED) // width}:
            ending[place] = [c for c in ending[place] if start - c[-1][1] <= gap]
            fits += [(abs(shift - c[-1][2]), -c[-1][1], place, k) for k, c in enumerate(ending[place])
                     if -SEED <= start - c[-1][1] and c[-1][1] < end and -SEED <= start + shift - c[-1][1] - c[-1][2] <= gap and c[-1][1] + c[-1][2] < end + shift]
        if fits:
            _, _, place, k = min(fits)
            chain = ending[place].pop(k)
            chain.append(run)
        else:
            chain = [run]
            chains.append(chain)
        ending[(end + shift) // width].append(chain)
    return chains


def _stretches(chain: list[tuple[int, int, int]], a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """The longest stretches of consecutive runs that are long and alike enough."""
    s, e, t, u = chain[0][0], chain[-1][1], chain[0][0] + chain[0][2], chain[-1][1] + chain[-1][2]
    if min(e - s, u - t) < least:
        return
    if len(chain) == 1:
        yield s, e, t, u, 1.0
        return
    values = np.unique(np.concatenate([a[s:e], b[t:u]]), return_inverse=True)[1]
    runs_of = [(first - s, end - s, first + shift - t, end + shift - t) for first, end, shift in chain]
    n, kinds, places = len(chain), int(values.max()) + 1, np.array(runs_of)
    x, y = values[:e - s], values[e - s:]
    x_run, y_run = (np.searchsorted(places[:, k], np.arange(size), "right") for k, size in ((1, e - s), (3, u - t)))
    reach = 0
    for i, (p, _, q, _) in enumerate(runs_of):
        if min(e - s - p, u - t - q) < least:
            break
        # the run with which each value comes in, on either side and on both
        in_x, in_y = np.full(kinds, n), np.full(kinds, n)
        in_x[x[p:][::-1]], in_y[y[q:][::-1]] = np.maximum(x_run[p:], i)[::-1], np.maximum(y_run[q:], i)[::-1]
        own, other, common = (np.bincount(k, minlength=n + 1)[i:n].cumsum() for k in (in_x, in_y, np.maximum(in_x, in_y)))
        alike = common / (own + other - common)
        fit = np.flatnonzero((alike >= similarity) & (places[i:, 1] - p >= least) & (places[i:, 3] - q >= least))
        if len(fit) and i + fit[-1] >= reach:
            reach = i + int(fit[-1]) + 1
            _, end, _, other_end = runs_of[reach - 1]
            yield s + p, s + end, t + q, t + other_end, float(alike[fit[-1]])
            if reach == n:
                break


def shared_passages(x: np.ndarray, y: np.ndarray, words_least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Passages of at least ``words_least`` words that two texts, given as word
    hashes, share: start and end in each, and their similarity.

    With a similarity of 1 they are equal word for word.  Below it, equal runs
    that follow each other closely in both texts are joined while the Jaccard
    similarity of the passages' five-word shingles allows.  One that lies within
    another in both texts is left out."""
    a, b = runs(x, SEED), runs(y, SEED)
    least = words_least - SEED + 1
    equal = _equal_runs(a, b)
    chains = _chains(equal, 3 * SEED) if similarity < 1 else [[run] for run in equal]
    found = [(s, e + SEED - 1, t, u + SEED - 1, alike) for chain in chains for s, e, t, u, alike in _stretches(chain, a, b, least, similarity)]
    found.sort(key=lambda p: p[0] - p[1])
    s, e, t, u = np.array([p[:4] for p in found], np.int64).reshape(-1, 4).T
    return [p for k, p in enumerate(found) if not ((s[:k] <= p[0]) & (p[1] <= e[:k]) & (t[:k] <= p[2]) & (p[3] <= u[:k])).any()]


def compare(documents: DataFrame, pairs: DataFrame, folder: str, words_least: int, similarity: float) -> DataFrame:
    """The passages (``PASSAGES``) that each pair (``a``, ``b``) of documents
    shares, one row for either document."""
    spark = documents.sparkSession
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")

    def run(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                part, out = batch.slice(k, 64), []
                found = [(w.hashes[s:e], w.starts[s:e], w.ends[s:e]) for w in words(pa.concat_arrays([part["x"], part["y"]])) for s, e in zip(w.offsets[:-1], w.offsets[1:], strict=True)]
                for i, (a, b) in enumerate(zip(part["a"].to_pylist(), part["b"].to_pylist(), strict=True)):
                    x, y = found[i], found[i + part.num_rows]
                    for s, e, t, u, alike in shared_passages(x[0], y[0], words_least, similarity):
                        for one, other, (_, starts, ends), f, g, h in ((a, b, x, s, e, t), (b, a, y, t, u, s)):
                            out.append((one, f, g - f, int(starts[f]), int(ends[g - 1] - starts[f]), other, h, alike))
                columns = list(zip(*out, strict=True)) or [[]] * 8
                yield pa.record_batch([pa.array(c, pa.float64() if j == 7 else pa.int64()) for j, c in enumerate(columns)], [c.split()[0] for c in PASSAGES.split(", ")])

    ship_library(spark)
    return both.select("a", "b", "x", "y").mapInArrow(run, PASSAGES)


def without_repeats(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with each passage cut from all but the document of smallest
    id that holds it.  One that is nothing but such passages goes; the columns
    stay, and ``n_chars``, where there is one, is counted anew."""
    cuts = passages.where("doc_id > other_id").groupBy("doc_id").agg(F.collect_set(F.struct("first_byte", "n_bytes")).alias("_cuts"))
    cuts = cuts.withColumnRenamed("doc_id", "_cut_id")
    touched = documents.join(cuts, documents["doc_id"] == cuts["_cut_id"], "left").drop("_cut_id")

    @F.udf("string")
    def cut(text, spans):
        data, out, at = text.encode(), [], 0
        for first, size in sorted(spans):
            out.append(data[at:max(at, first)])
            at = max(at, first + size)
        return b"".join([*out, data[at:]]).decode(errors="ignore").strip()

    ship_library(documents.sparkSession)
    changed = touched.where("_cuts is not null").withColumn("text", cut("text", "_cuts")).where("length(text) > 0")
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return touched.where("_cuts is null").select(documents.columns).union(changed.select(documents.columns))
