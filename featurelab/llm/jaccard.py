"""Documents whose sets of word shingles are nearly the same: an exact join.

The shingles' 64-bit hashes are the universe, cut into equal segments.  Two
sets that link differ in few shingles, fewer than there are segments, so they
agree in one segment at least; a segment kept with its one-deletion
neighbourhood may also differ by one.  How many segments a size band has, and
how many carry deletions, is chosen by cost.  Each set leaves out its most
frequent segments, as many as the allocation has to spare.  Sets that share a
key are verified by their whole intersection.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.links import components
from featurelab.llm.words import mix, shingles, words
from featurelab.session import checkpointed, run_folder, ship_library

BAND_GROWTH = 1.5
BLOCK_SHINGLES = 1 << 18
SKETCH_BITS = 256
BLOCK_LONGS = 1 << 16
BAND_BITS = np.uint64(63)
PARCEL_KEYS = 1 << 19
PART_SHINGLES = 1 << 20


@lru_cache(None)
def band_top(band: int) -> int:
    """The largest set of a size band."""
    return int(8 * BAND_GROWTH ** band)


def own_band(n: int) -> int:
    """The size band of a set of ``n``."""
    return next(b for b in range(int(BAND_BITS) - 1) if n <= band_top(b))


@lru_cache(None)
def allocation(band: int, percent: int, sets: int) -> tuple[int, int, int]:
    """Segments, how many of them carry one-deletion keys, and spare ones.

    Linked sets of the band differ in at most ``most`` shingles.  A plain
    segment counts 1 and one with deletions 2; together they must exceed
    ``most`` by the spare ones, which is how many plain ones a set may leave out:
    those that most sets have.  All sets rank equal segments alike, so of those
    that two linked sets share, the rarest stays in both.
    The cheapest split is taken: keys written plus partners met by chance.  Those
    come from empty segments, and from ones that a deletion empties, which no set
    may leave out."""
    most = (100 - percent) * 2 * band_top(band) // (100 + percent)
    if not most:
        return 0, 0, 0

    def cost(split: tuple[int, int]) -> float:
        deleting, spare = split
        segments = most + 1 + spare - deleting
        load = band_top(band) / BAND_GROWTH ** 0.5 / segments
        empty = max(segments - deleting, 1e-9) * exp(-load)
        left = exp((spare + 1) * log(empty) - lgamma(spare + 2))
        return segments + deleting * load + sets * (left + deleting * (1 + load) * exp(-load))

    deleting, spare = min(((d, s) for d in range(0, (most + 1) // 2 + 1, 1 + most // 256) for s in (0, 1 + most // 8)), key=cost)
    return most + 1 + spare - deleting, deleting, spare


def segment_keys(hashes: np.ndarray, percent: int, sets: int) -> np.ndarray:
    """The index keys of one set, given as sorted distinct hashes.  Their last
    bits (``BAND_BITS``) tell the size band, or that the set must keep the key."""
    n, keys = len(hashes), []
    own = own_band(n)
    values = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    for band in (own, own + 1):
        segments, deleting, _ = allocation(band, percent, sets)
        if not segments or band > own and 100 * n < percent * (band_top(own) + 1):
            continue
        place = ((hashes >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(segments + 1, dtype=np.uint64))
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        plain = sums[cuts[1:]] - sums[cuts[:-1]] + salt
        held = slice(0, cuts[deleting])
        fixed = np.concatenate([plain[:deleting], plain[place[held].astype(np.int64)] - values[held]])
        keys += [mix(plain[deleting:]) & ~BAND_BITS | np.uint64(band), mix(fixed) | BAND_BITS]
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of at least as many cells as hashes, a power of two, whether an
    odd number of hashes is there."""
    cells = max(SKETCH_BITS, 1 << (len(hashes) - 1).bit_length()) if len(hashes) else SKETCH_BITS
    odd = np.bincount((hashes % np.uint64(cells)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _set_id(hashes: np.ndarray) -> int:
    return int(mix(hashes).sum(dtype=np.uint64).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def shingle_sets(documents: DataFrame, size: int, whole: bool = False) -> DataFrame:
    """``doc_id``, ``set_id`` (a hash of the set; null when empty), ``n_shingles``
    and either a parity ``sketch`` or, when ``whole``, the sorted set, as ``items``."""

    def run(batches):
        for batch in batches:
            for block in words(batch["text"]):
                hashes, at = shingles(block, size)
                sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                ids = np.array([_set_id(s) for s in sets], np.int64)
                n = np.array([len(s) for s in sets], np.int64)
                items = _lists(sets if whole else [_sketch(s) for s in sets])
                yield pa.record_batch([batch["doc_id"].slice(block.first, len(block)), pa.array(ids, mask=n == 0), pa.array(n), items], ["doc_id", "set_id", "n_shingles", "items"])

    ship_library(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, set_id long, n_shingles long, items array<long>")


def _packed(values: np.ndarray) -> bytes:
    """The values with their bytes of equal weight together, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _parcels(keys: np.ndarray, owners: np.ndarray, parts: int, shift: int) -> pa.RecordBatch:
    """Index entries packed by key range.  Those that share a key here are known
    to meet and travel apart, to any task; one of them stands for the rest."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.append(True, keys[1:] != keys[:-1])
    last = np.append(first[1:], True)
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    rows = []
    for met, chosen in ((False, first), (True, ~(first & last))):
        cuts = np.searchsorted(part[chosen], np.arange(parts + 1, dtype=np.uint64))
        low, ids = keys[chosen].astype(np.uint32), owners[chosen]
        rows += [((k + shift * met) % parts, k, met, _packed(low[a:b]), _packed(ids[a:b])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
                           ["target", "part", "met", "keys", "owners"])


def meetings(documents: DataFrame, size: int, percent: int, sets: int, total: int = 0) -> DataFrame:
    """``key`` and ``doc_id`` of all index entries whose key several documents have.

    Most keys are met once, so they are shuffled a single time, in packed form,
    and never become rows.  Each task writes the keys of equal sets once.  A task
    that reads them holds those of about ``PART_SHINGLES`` of the ``total``
    shingles, however long the documents are; a key that very many share comes
    once from each block of ``PARCEL_KEYS``."""
    parts = 16 + total // PART_SHINGLES

    def write(batches):
        seen, keys, owners, held = set(), [], [], 0
        shift = TaskContext.get().partitionId() + 1
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in words(batch["text"]):
                hashes, at = shingles(block, size)
                for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    own = np.unique(hashes[a:b])
                    if not len(own) or (set_id := _set_id(own)) in seen:
                        continue
                    seen.add(set_id)
                    keys.append(segment_keys(own, percent, sets))
                    owners.append(np.full(len(keys[-1]), ids[block.first + i], np.int64))
                    held += len(keys[-1])
                    if held >= PARCEL_KEYS:
                        yield _parcels(np.concatenate(keys), np.concatenate(owners), parts, shift)
                        keys, owners, held = [], [], 0
        if held:
            yield _parcels(np.concatenate(keys), np.concatenate(owners), parts, shift)

    def read(batches):
        keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for i in range(batch.num_rows):
                part, met = batch["part"][i].as_py(), batch["met"][i].as_py()
                key = _unpacked(batch["keys"][i].as_buffer(), np.uint32).astype(np.int64) + (part << 32)
                ids = _unpacked(batch["owners"][i].as_buffer(), np.int64)
                if met:
                    yield pa.record_batch([pa.array(key), pa.array(ids)], ["key", "doc_id"])
                else:
                    keys.append(key)
                    owners.append(ids)
        key, ids = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        key, ids = key[order], ids[order]
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])[:len(key) + 1]
        often = same[1:] | same[:-1]
        yield pa.record_batch([pa.array(key[often]), pa.array(ids[often])], ["key", "doc_id"])

    ship_library(documents.sparkSession)
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parcels = texts.mapInArrow(write, "target int, part long, met boolean, keys binary, owners binary")
    return parcels.repartition(parts, "target").mapInArrow(read, "key long, doc_id long")


def rarest(keyed: DataFrame, percent: int, sets: int, largest: int) -> DataFrame:
    """``keyed`` (``key``, ``set_id``) without the most frequent keys of each set
    and size band, as many as ``allocation`` has to spare.  No set has more than
    ``largest`` shingles."""
    spare = F.array(*[F.lit(allocation(band, percent, sets)[2]) for band in range(own_band(largest) + 2)])
    band = F.col("key").bitwiseAND(int(BAND_BITS)).cast("int")
    often = keyed.groupBy("key").agg(F.count("*").alias("n"))
    frequent = Window.partitionBy("set_id", band).orderBy(F.desc("n"), "key")
    ranked = keyed.join(often, "key").withColumn("rank", F.row_number().over(frequent))
    return ranked.where(F.col("rank") > F.coalesce(F.get(spare, band), F.lit(0))).select("key", "set_id")


def in_blocks(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """``rows`` with block numbers ``i`` and ``j``: every two rows of a ``group``
    share a block, and a block holds a ``weight`` of about ``2 * most``."""
    parts = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).alias("parts"))
    placed = rows.join(parts, group).withColumn("part", F.pmod(F.xxhash64("set_id"), F.greatest("parts", F.lit(1))))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0L, greatest(parts, 1L) - 1)")))
    return placed.withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")).drop("parts", "part", "other")


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Parity sketches, one a row, as ones of fewer cells."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, width), axis=1)


def with_partner(n: np.ndarray, sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether the parity sketch of each set allows another to be as similar.
    Sets come by size, ``n``, so those with equally long sketches adjoin."""
    found = np.zeros(len(n), bool)
    lengths = np.array([len(s) for s in sketches])
    cuts = [0, *(np.flatnonzero(np.diff(lengths)) + 1), len(n)]
    runs = [(a, b, np.stack(sketches[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    first, last = np.searchsorted(100 * n, percent * n), np.searchsorted(percent * n, 100 * n, "right")
    for i in range(len(n)):
        for a, b, held in runs if not found[i] else ():
            a, b, held = max(a, first[i]), min(b, last[i]), held[max(first[i] - a, 0):max(last[i] - a, 0)]
            if a >= b:
                continue
            width = min(held.shape[1], lengths[i])
            flips = np.bitwise_count(_folded(held, width) ^ _folded(sketches[i][None], width)).sum(1, dtype=np.int64)
            near = (100 + percent) * flips <= (100 - percent) * (n[i] + n[a:b])
            if a <= i < b:
                near[i - a] = False
            found[a:b] |= near
            found[i] |= near.any()
    return found


def partnered(met: DataFrame, percent: int) -> DataFrame:
    """``met_at``, ``set_id`` and ``n_shingles`` of the sets that ``with_partner``
    finds among those of one ``hub``.  A task holds one block at a time."""

    def run(batches):
        rest = None
        for batch in chain(batches, [None]):
            held = [b for b in (rest, batch) if b is not None and b.num_rows]
            if not held:
                continue
            rows = pa.concat_batches(held)
            hub, i, j, ids, n = (rows[c].to_numpy() for c in ("hub", "i", "j", "set_id", "n_shingles"))
            cuts = np.flatnonzero((hub[1:] != hub[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
            cuts = np.concatenate([[0], cuts, [len(hub)] if batch is None else []]).astype(np.int64)
            rest = rows.slice(int(cuts[-1]))
            at, flat = rows["sketch"].offsets.to_numpy(), rows["sketch"].values.to_numpy().view(np.uint64)
            found = np.zeros(len(hub), bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                found[a:b] = with_partner(n[a:b], [flat[at[k]:at[k + 1]] for k in range(a, b)], percent)
            yield pa.record_batch([pa.array(c[found]) for c in (hub, ids, n)], ["met_at", "set_id", "n_shingles"])

    order = ["hub", "i", "j"]
    blocks = in_blocks(met, "hub", F.size("sketch"), BLOCK_LONGS).select(*order, "set_id", "n_shingles", "sketch")
    sorted_blocks = blocks.repartition(*order).sortWithinPartitions(*order, "n_shingles")
    return sorted_blocks.mapInArrow(run, "met_at long, set_id long, n_shingles long").distinct()


def _connected(table: pa.Table, percent: int) -> pa.Table:
    """Links enough to connect what links connect among the sets of a block."""
    ids, lists = table["set_id"].to_numpy(), table["items"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    _, element, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, often = np.repeat(np.arange(len(ids)), sizes), seen > 1
    column = np.cumsum(often) - 1
    owner, column = owner[often[element]], column[element[often[element]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(often.sum()), 2048):
        a, b = np.searchsorted(column, (first, first + 2048))
        held = np.zeros((len(ids), 2048), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    seed = np.full(len(ids), -1)
    for i in range(len(ids)):
        front = np.array([i] if seed[i] < 0 else [], np.int64)
        while len(front):
            seed[front] = i
            front = np.flatnonzero(linked[front].any(0) & (seed < 0))
    apart = ids != ids[seed]
    return pa.table({"a": ids[apart], "b": ids[seed][apart]})


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Two documents link when their sets of ``size``-word shingles have an
    intersection of at least ``percent`` per cent of their union.  A document
    with fewer words is one shingle; an empty or null text links with nothing.
    Other columns are ignored; a repeated ``doc_id`` gives a row each time.

    Equal sets are one set from the start, so copies cost nothing.  The sets
    that share a key form a group.  A set stays in it if its parity sketch allows
    some other there to be as similar; the sketches never differ in more bits
    than the sets do in shingles.  All are compared with the smallest id of the
    group first.  Only groups that this leaves apart are compared
    throughout, in blocks of bounded size that give back what they connect and
    never their pairs."""
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    shingle_sets(documents, size).withColumnRenamed("items", "sketch").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    count, largest, total = rows.agg(F.count("*"), F.coalesce(F.max("n_shingles"), F.lit(0)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    meetings(documents, size, percent, count, total).write.parquet(f"{folder}/meetings")
    keyed = spark.read.parquet(f"{folder}/meetings").join(rows.where("set_id is not null").select("doc_id", "set_id").distinct(), "doc_id").select("key", "set_id")
    keyed = checkpointed(rarest(keyed.distinct(), percent, count, largest))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub <> last").select("key", "hub")
    near = keyed.join(shared, "key").where("set_id <> hub").select("hub", "set_id").distinct()
    sketched = rows.where("set_id is not null").select("set_id", "n_shingles", "sketch").distinct()
    met = checkpointed(near.union(near.select("hub", "hub").distinct()).join(sketched, "set_id"))
    close = checkpointed(partnered(met, percent))
    members = close.join(close.groupBy("met_at").agg(F.min("set_id").alias("hub")), "met_at").select("hub", "set_id", "n_shingles", "met_at")

    owners = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    texts = documents.select("doc_id", "text").join(owners.join(members.select("set_id").distinct(), "set_id", "left_semi").select("doc_id"), "doc_id", "left_semi")
    shingle_sets(texts, size, whole=True).select("set_id", "items").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    both = members.where("set_id <> hub").select("hub", "set_id").distinct().join(sets, "set_id").join(sets.select(F.col("set_id").alias("hub"), F.col("items").alias("hub_items")), "hub")
    common = F.size(F.array_intersect("items", "hub_items"))
    links = checkpointed(both.where(100 * common >= percent * (F.size("items") + F.size("hub_items") - common)).select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    joined = checkpointed(components(links)).withColumnRenamed("id", "set_id")

    placed = members.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    apart = placed.groupBy("met_at").agg(F.count("*").alias("n"), F.min("component").alias("c"), F.max("component").alias("d"))
    apart = placed.join(apart.where("n > 2 and c <> d").select("met_at"), "met_at")
    blocks = in_blocks(apart, "met_at", F.col("n_shingles"), BLOCK_SHINGLES).join(sets, "set_id").select("met_at", "i", "j", "set_id", "items")
    more = checkpointed(blocks.groupBy("met_at", "i", "j").applyInArrow(lambda t: _connected(t, percent), "a long, b long"))
    joined = checkpointed(components(links.union(more))).withColumnRenamed("id", "set_id")

    grouped = rows.select("doc_id", "n_shingles", "set_id").join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.where("set_id is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
