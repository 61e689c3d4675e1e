"""Approximate nearest neighbours on a graph built by NN-descent.

Equal vectors are one vertex.  The graph starts from exact neighbours within
small cells of a few random trees.  Each round then joins every vertex with its
neighbours, both ways, and lets these meet each other: neighbours of neighbours
are likely near.  A query walks the graph greedily from where it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from featurelab.session import checkpointed, run_folder, ship_library

DEGREE = 24
TREES = 5
CELL = 512
ROUNDS = 3
SAMPLE = 4000
BEAM = 96
NEAR = "id long, near array<struct<d: float, v: long>>"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vec`` (doubles) of vectors that are not null or zero and
    hold no null or non-finite component.  Of several lengths the commonest
    takes part, the shortest of equally common ones."""
    vec = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(vec, lambda x: x + F.lit(0.0)).alias("vec"))
    fine = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & fine & F.exists("vec", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(F.size("vec") == (lengths[0].n if lengths else 0))


def _matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float32)


def _nearest(own: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the ``keep`` nearest other rows, and how far they are."""
    squares = (own.astype(np.float64) ** 2).sum(1)
    far = squares[:, None] + squares[None, :] - 2 * (own.astype(np.float64) @ own.T.astype(np.float64))
    np.fill_diagonal(far, np.inf)
    keep = min(keep, len(own) - 1)
    at = np.argpartition(far, keep - 1, 1)[:, :keep]
    return at, np.take_along_axis(far, at, 1)


def _lists(ids: np.ndarray, names: np.ndarray, at: np.ndarray, far: np.ndarray) -> pa.Table:
    pairs = pa.StructArray.from_arrays([pa.array(far.ravel().astype(np.float32)), pa.array(names[at].ravel())], ["d", "v"])
    return pa.table({"id": pa.array(ids), "near": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]), pairs)})


EMPTY = pa.table({"id": pa.array([], pa.int64()), "near": pa.array([], pa.list_(pa.struct([("d", pa.float32()), ("v", pa.int64())])))})


def _meet(table: pa.Table) -> pa.Table:
    """Neighbour lists of the vertices of one group from within the group."""
    ids, own = table["id"].to_numpy(), _matrix(table["vec"])
    return _lists(ids, ids, *_nearest(own, DEGREE)) if len(ids) > 1 else EMPTY


def _merged(lists: DataFrame) -> DataFrame:
    """One list for each vertex: the nearest of all that were found for it."""
    rows = lists.select("id", F.explode("near").alias("n")).groupBy("id", F.col("n.v").alias("v")).agg(F.min("n.d").alias("d")).where("id <> v")
    place = F.row_number().over(Window.partitionBy("id").orderBy("d", "v"))
    return rows.withColumn("place", place).where(F.col("place") <= DEGREE).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("d", "v"))).alias("near"))


def _cells(vertices: DataFrame, count: int) -> DataFrame:
    """The vertices once for each tree, with the cell they fall in.

    Trees cut at medians of random directions, taken from a sample of about
    ``SAMPLE`` vertices.  A cell that is still too large is dealt out by a hash."""
    drawn = vertices.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1, SAMPLE / max(count, 1)) * (1 << 20)))
    sample = _matrix(drawn.select("vec").toArrow()["vec"]) if count else np.zeros((0, 1), np.float32)
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / CELL))))
    draw = np.random.default_rng(11)
    trees = []
    for _ in range(TREES if depth else 1):
        ways = draw.normal(size=(sample.shape[1], depth)).astype(np.float32)
        if len(sample) > 1:
            ends = draw.integers(0, len(sample), (2, depth))
            ways = (sample[ends[0]] - sample[ends[1]]).T + 1e-3 * ways
        trees.append((ways, np.median(sample @ ways, 0) if len(sample) else np.zeros(depth)))

    def run(batches):
        for batch in batches:
            own = _matrix(batch["vec"]) if batch.num_rows else np.zeros((0, sample.shape[1]), np.float32)
            for k, (ways, cuts) in enumerate(trees):
                code = ((own @ ways > cuts) @ (1 << np.arange(depth, dtype=np.int64))).astype(np.int64) if depth else np.zeros(len(own), np.int64)
                yield pa.record_batch([*batch.columns, pa.array(code * TREES + k)], ["id", "vec", "cell"])

    placed = vertices.mapInArrow(run, "id long, vec array<float>, cell long")
    return placed.join(placed.groupBy("cell").agg(F.ceil(F.count("*") / (4 * CELL)).alias("parts")), "cell").withColumn("part", F.pmod(F.xxhash64("id", "cell"), "parts"))


def build_graph(vertices: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``id`` and ``near`` (the nearest found: squared distance ``d`` and id ``v``)
    of every vertex (``id``, ``vec``) that has a neighbour."""
    ship_library(vertices.sparkSession)
    count = vertices.count()
    graph = checkpointed(_merged(_cells(vertices, count).groupBy("cell", "part").applyInArrow(_meet, NEAR)))
    for _ in range(rounds if count > CELL else 0):
        edges = graph.select("id", F.explode("near.v").alias("v"))
        both = edges.union(edges.select("v", "id")).union(graph.select("id", "id")).distinct()
        sizes = both.groupBy("id").agg(F.ceil(F.count("*") / (4 * CELL)).alias("parts"))
        met = both.join(sizes, "id").select(F.col("id").alias("centre"), F.col("v").alias("id"), F.pmod(F.xxhash64("v"), "parts").alias("part"))
        lists = met.join(vertices, "id").groupBy("centre", "part").applyInArrow(_meet, NEAR)
        graph = checkpointed(_merged(lists.union(graph)))
    return graph


def _distance(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y)), F.lit(0.0), lambda s, x: s + x)


def walk(graph: DataFrame, vertices: DataFrame, queries: DataFrame) -> DataFrame:
    """``query`` and the ``v`` nearest to each that a greedy walk finds, with ``d``.

    ``queries`` are ids of vertices.  Each walk keeps its ``BEAM`` best vertices
    and visits the neighbours of those not yet visited, until all are."""
    asked = queries.select(F.col("id").alias("query")).join(vertices.select(F.col("id").alias("query"), F.col("vec").alias("q")), "query")
    found = checkpointed(asked.select("query", F.col("query").alias("v"), F.lit(0.0).alias("d"), F.lit(False).alias("seen")))
    best = Window.partitionBy("query").orderBy("d", "v")
    while True:
        open_ = found.where("not seen")
        if open_.isEmpty():
            return found.select("query", "v", "d")
        steps = open_.select("query", F.col("v").alias("id")).join(graph, "id").select("query", F.explode("near.v").alias("v")).distinct()
        steps = steps.join(found, ["query", "v"], "left_anti").join(asked, "query").join(vertices.select(F.col("id").alias("v"), "vec"), "v")
        new = steps.select("query", "v", _distance("q", "vec").alias("d"), F.lit(False).alias("seen"))
        all_ = found.withColumn("seen", F.lit(True)).union(new)
        found = checkpointed(all_.withColumn("place", F.row_number().over(best)).where(F.col("place") <= BEAM).drop("place"))


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` (``vec_id``, ``embedding``) to those
    that ``queries`` (``vec_id``) names: ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the Euclidean distance in double precision.

    Ties go to the smaller id.  Vectors that :func:`usable` leaves out take no
    part.  Of rows that repeat a ``vec_id`` one counts.  Other columns are ignored."""
    spark = embeddings.sparkSession
    folder = run_folder(spark, "neighbours")
    usable(embeddings).dropDuplicates(["vec_id"]).withColumn("same", F.xxhash64("vec")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    owners = rows.groupBy("same", "vec").agg(F.min("vec_id").alias("id"))
    owners.select("id", "same", F.col("vec").cast("array<float>").alias("vec"), F.col("vec").alias("exact")).write.parquet(f"{folder}/vertices")
    stored = spark.read.parquet(f"{folder}/vertices")
    vertices = stored.select("id", "vec")
    members = rows.join(stored.select("same", "id", F.col("exact")), "same").where("vec = exact").select("id", "vec_id")
    first = F.row_number().over(Window.partitionBy("id").orderBy("vec_id"))
    copies = checkpointed(members.withColumn("place", first).where(F.col("place") <= k + 1).select("id", "vec_id"))
    asked = checkpointed(members.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"))

    found = walk(build_graph(vertices), vertices, asked.select("id").distinct())
    exact = stored.select("id", "exact")
    scored = found.select("query", "v").join(exact.select(F.col("id").alias("query"), F.col("exact").alias("q")), "query").join(exact.withColumnRenamed("id", "v"), "v")
    scored = scored.select("query", "v", F.sqrt(_distance("q", "exact")).alias("score"))
    answers = asked.select(F.col("id").alias("query"), F.col("vec_id").alias("query_id")).join(scored, "query").join(copies.withColumnRenamed("id", "v"), "v").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
