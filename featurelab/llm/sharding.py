"""Shards of nearly equal bytes by a k-d tree over the documents' metadata.

Each node is cut at the weighted median of its widest dimension.  Medians are
found by counting: bytes by value, then, within the value on the border, by a
65,536th of the rows' hashes.  A level of the tree takes two passes over the
metadata, and only its cuts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import run_folder

SLOT_ROWS = 4096
VALUES = 4096


@dataclass
class Node:
    """Shards ``first`` to ``first + shards``.  An inner node's rows go left below
    ``value`` of its dimension, and on it up to the hash ``bin``."""

    first: int
    shards: int
    dimension: str = ""
    value: int = 0
    bin: int = 0
    sides: tuple[Node, ...] = ()

    def look_up(self, leaf: Callable[[Node], Column]) -> Column:
        """What ``leaf`` says of the leaf that a row belongs to."""
        if not self.sides:
            return leaf(self)
        at = F.col(self.dimension)
        left = (at < self.value) | (at == self.value) & (F.col("bin") <= self.bin)
        return F.when(left, self.sides[0].look_up(leaf)).otherwise(self.sides[1].look_up(leaf))

    def place(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        return self.look_up(lambda node: F.lit(node.first))

    def leaves(self) -> list[Node]:
        return [x for s in self.sides for x in s.leaves()] if self.sides else [self]


def _by_node(values: dict[int, float]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("node"))


def _measure(rows: DataFrame, root: Node, dimensions: list[str], shares: dict[int, float]) -> dict[int, tuple]:
    """By node, its widest dimension, the value there at which the bytes reach the
    node's share, and how many of that value's bytes belong to the share."""
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    sums = rows.select(root.place().alias("node"), "size", each.alias("at")).groupBy("node", "at.dimension", "at.value").agg(F.sum("size").alias("size"))
    whole = Window.partitionBy("node", "dimension")
    sums = sums.where(F.col("node").isin(*shares)).withColumns({"upto": F.sum("size").over(whole.orderBy("value")), "wanted": F.sum("size").over(whole) * _by_node(shares)})
    border = F.min(F.when(F.col("upto") >= F.col("wanted"), F.struct("value", (F.col("wanted") - F.col("upto") + F.col("size")).alias("left"))))
    found = sums.groupBy("node", "dimension").agg((F.max("value") - F.min("value")).alias("width"), border.alias("border")).collect()
    widest = {r.node: r for r in sorted(found, key=lambda r: (r.width, r.dimension))}
    return {k: (r.dimension, *r.border) for k, r in widest.items()}


def _bins(rows: DataFrame, root: Node, left: dict[int, float]) -> dict[int, int]:
    """By node, the last hash bin of the border value's rows that goes left."""
    on_border = root.look_up(lambda node: F.when(F.col(node.dimension) == node.value, F.lit(node.first)) if node.first in left and node.shards > 1 else F.lit(None).cast("int"))
    sums = rows.select(on_border.alias("node"), "bin", "size").groupBy("node", "bin").agg(F.sum("size").alias("size")).where("node is not null")
    sums = sums.withColumns({"upto": F.sum("size").over(Window.partitionBy("node").orderBy("bin")), "left": _by_node(left)})
    nearer = F.when(F.col("upto") - F.col("left") <= F.col("size") / 2, F.col("bin")).otherwise(F.col("bin") - 1)
    found = sums.where("upto >= left").groupBy("node").agg(F.min_by(nearer, "bin").alias("bin"))
    return {r.node: r.bin for r in found.collect()}


def tree(rows: DataFrame, dimensions: list[str], shards: int) -> Node:
    """A k-d tree over ``rows`` (``size``, ``bin`` and whole numbers as dimensions)
    with that many leaves."""
    root = Node(0, shards)
    while split := {n.first: n for n in root.leaves() if n.shards > 1}:
        borders = _measure(rows, root, dimensions, {k: n.shards // 2 / n.shards for k, n in split.items()})
        for k, node in split.items():
            node.dimension, node.value, _ = borders.get(k, (dimensions[0], 0, 0))
        bins = _bins(rows, root, {k: b[2] for k, b in borders.items()}) if borders else {}
        for k, node in split.items():
            node.bin, half = bins.get(k, 0), node.shards // 2
            node.sides = Node(node.first, half), Node(node.first + half, node.shards - half)
    return root


def shard(documents: DataFrame, shards: int = 24) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``size`` (bytes of the text and
    8 more), ``text_crc32``, ``shard`` and ``slot`` (its place there, from 0).

    Dimensions are the size, the language and the source.  Shards differ by few
    documents' bytes, however many rows share a value.  A null text counts as
    empty; a null id, language or source is a value like others."""
    spark = documents.sparkSession
    folder = run_folder(spark, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    named = [F.pmod(F.xxhash64(c), F.lit(VALUES)).alias(f"by_{c}") for c in ("lang", "source")]
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *named)
    tie = F.xxhash64("text_crc32", "doc_id")
    rows = rows.withColumns({"by_size": F.floor(F.log("size") * (VALUES / 32)), "tie": tie, "bin": F.shiftright(tie, 48)})
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    placed = rows.withColumn("shard", tree(rows, ["by_size", "by_lang", "by_source"], shards).place())
    parts = rows.count() // (shards * SLOT_ROWS) + 1
    placed = placed.withColumn("part", F.pmod("tie", F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "tie"))
    out = placed.withColumn("place", place).join(counts, ["shard", "part"])
    return out.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
