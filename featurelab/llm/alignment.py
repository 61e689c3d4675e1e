"""Groups of tokens in which two tokenizers cut one text at the same places.

Both token sequences cover the same bytes.  Every token points to the token
farthest to the right that overlaps it: the other tokenizer's token that holds
its last byte, or itself when both end there.  Doubling the pointers until they
stay leads every token to the last one of its group, which labels the group.  All
documents of a block are followed at once, in numpy.

How often two ids end together over the whole corpus tells how well they match.
The most frequent pairs, a fixed number of them, are broadcast; all others meet
their counts in a shuffle.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.tokens import ByteTokenizer
from featurelab.session import run_folder, ship_library

#: Pairs of ids that are broadcast, about 20 bytes each.
FREQUENT = 500_000
BLOCK_CHARS = 1 << 19
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, `groups` string, links array<int>"
#: A link is the first vocabulary's id times this and the second's, below 2^31.
SECOND_IDS = 1 << 15


class BytePair:
    """Ids of ``byte_bpe_50k`` and the bytes of each id."""

    def __init__(self, folder: str):
        self.tokenizer = ByteTokenizer(folder)
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        self.bytes = [ranks.get(i, b"") for i in range(max(ranks) + 1)]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, which begins with a space."""
        return self.tokenizer.plain(text)


class Pieces:
    """Ids of ``piece_bpe_32k``, which puts the leading space itself, and their bytes."""

    def __init__(self, folder: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.bytes = [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, which begins with a space.  The model puts a space
        before any text but the empty one, so a letter goes before, one id long."""
        return np.array(self.model.encode("x" + text)[1:], np.int64)


class Encoder:
    """Encodes texts with both vocabularies, each distinct part once.

    No token of either holds a space after a visible character, so texts fall apart
    there; parts begin with a space."""

    PARTS = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
    KEPT_CHARS = 4_000_000
    UNLIKE = np.array([1 << 30], "<i4").tobytes()

    def __init__(self, folder: str):
        self.vocabularies = BytePair(folder), Pieces(folder)
        self.sizes = [np.array([len(token) for token in v.bytes], np.int64) for v in self.vocabularies]
        # The ids of a part: of the first vocabulary as they are, of the second as -1 - id.
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def _learn(self, parts: list[str]) -> None:
        """Encode some parts as one text and cut the ids where parts end.  Where the
        bytes are not given back, halve the parts until the one at fault is found."""
        plain = [part.encode() for part in parts]
        ends, whole, cut = np.cumsum(list(map(len, plain))), b"".join(plain), []
        for vocabulary, size in zip(self.vocabularies, self.sizes):
            ids = vocabulary.encode("".join(parts))
            if b"".join(map(vocabulary.bytes.__getitem__, ids.tolist())) != whole:
                break
            cut.append((ids.astype("<i4"), np.searchsorted(np.cumsum(size[ids]), ends, "right")))
        if len(cut) == 2:
            (a, stops_a), (b, stops_b) = cut
            a, b = a.tobytes(), (-1 - b).astype("<i4").tobytes()
            at = 0, 0
            for part, *to in zip(parts, (stops_a * 4).tolist(), (stops_b * 4).tolist()):
                self.known[part] = a[at[0]:to[0]] + b[at[1]:to[1]]
                at = to
        elif len(parts) == 1:
            self.known[parts[0]] = self.UNLIKE
        else:
            self._learn(parts[:len(parts) // 2])
            self._learn(parts[len(parts) // 2:])

    def encode(self, texts: list[str | None]) -> list[list[np.ndarray]]:
        """For each vocabulary the ids of each text, none where a text is null or
        empty or one of them does not give its bytes back."""
        split = [self.PARTS.findall(" " + text) if text else [] for text in texts]
        if self.chars > self.KEPT_CHARS:
            self.chars = 0
            self.known.clear()
        new = {part for parts in split for part in parts if part not in self.known}
        self.chars += sum(map(len, new))
        closed = [part for part in new if not part[-1].isspace()]
        for i in range(0, len(closed), 1000):
            self._learn(closed[i:i + 1000])
        for part in new.difference(closed):
            self._learn([part])
        first, second = [], []
        for parts in split:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4")
            if len(ids) and ids.max() == 1 << 30:
                ids = ids[:0]
            first.append(ids[ids >= 0])
            second.append(-1 - ids[ids < 0])
        return [first, second]


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of two sequences over the same bytes, given by the byte each
    ends before, the place in the second sequence where the token's group ends."""
    n = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    last = np.flatnonzero(ends_a[over_b] == ends_b)
    over_b[last] = last + n
    farthest = np.concatenate([over_a + n, over_b])
    while True:
        twice = farthest[farthest]
        if np.array_equal(twice, farthest):
            return farthest[:n] - n, farthest[n:] - n
        farthest = twice


class Digits:
    """Joins ids as decimal text with one mark after each, for many at once."""

    def __init__(self, n: int):
        self.table = np.zeros((n, 8), np.uint8)
        rows = np.char.encode(np.arange(n).astype(str), "ascii")
        self.size = np.char.str_len(rows)
        self.table[:, :7] = rows.astype("S7").view(np.uint8).reshape(n, 7)

    def join(self, ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids and marks, and where each mark ends."""
        rows, size = self.table[ids], self.size[ids]
        rows[np.arange(len(ids)), size] = marks
        return rows[rows != 0], np.cumsum(size + 1)


@lru_cache(1)
def _tools(folder: str) -> tuple[Encoder, Digits]:
    encoder = Encoder(folder)
    return encoder, Digits(max(map(len, encoder.sizes)))


def align_texts(texts: list[str | None], folder: str) -> list[pa.Array]:
    """The columns of ``ALIGNED`` but ``doc_id`` for some texts."""
    encoder, digits = _tools(folder)
    encoded = encoder.encode(texts)
    ids = [np.concatenate(side).astype(np.int64) for side in encoded]
    stops = [np.cumsum(list(map(len, side))) for side in encoded]
    ends = [np.cumsum(size[i]) for size, i in zip(encoder.sizes, ids)]
    to_a, to_b = group_ends(*ends)

    last_b = np.flatnonzero(to_b == np.arange(len(to_b)))
    last_a = np.searchsorted(ends[0], ends[1][last_b])
    before_a = np.concatenate([[0], last_a + 1])
    before_b = np.concatenate([[0], last_b + 1])
    place_a = np.arange(len(to_a)) + before_b[np.searchsorted(last_b, to_a)]
    place_b = np.arange(len(to_b)) + before_a[np.searchsorted(last_b, to_b) + 1]
    order, marks = np.empty(len(to_a) + len(to_b), np.int64), np.full(len(to_a) + len(to_b), ord(","), np.uint8)
    order[place_a], order[place_b] = ids
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")

    data, shown = digits.join(order, marks)
    text_ends = np.concatenate([[0], shown])[stops[0] + stops[1]]
    rows = np.concatenate([[0], text_ends])
    shown_groups = [data[a:b - 1].tobytes() if b > a else b"" for a, b in zip(rows, rows[1:])]
    groups = np.searchsorted(last_b, stops[1])
    offsets = pa.array(np.concatenate([[0], groups]).astype(np.int32))
    links = pa.ListArray.from_arrays(offsets, pa.array((ids[0][last_a] * SECOND_IDS + ids[1][last_b]).astype(np.int32)))
    counts = [pa.array(np.diff(stop, prepend=0).astype(np.int64)) for stop in (*stops, groups)]
    return [*counts, pa.array(shown_groups, pa.binary()).cast(pa.string()), links]


def _parts(sizes: np.ndarray):
    """Ranges of texts of about ``BLOCK_CHARS`` together, one text at least."""
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        held += size
        if held >= BLOCK_CHARS or i == len(sizes) - 1:
            yield start, i + 1
            start, held = i + 1, 0


def align(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, the numbers of tokens ``n_a``
    and ``n_b``, ``n_groups``, the ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of
    the first vocabulary, then of the second, group by group) and ``links``, the two
    ids that end each group as one number (see ``SECOND_IDS``).

    Both encode a space and the text.  A text that is null, empty or not given
    back byte for byte by both has no tokens.  Other columns are ignored."""
    def run(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy()
            for a, b in _parts(sizes):
                part = batch.slice(a, b - a)
                yield pa.record_batch([part["doc_id"], *align_texts(part["text"].to_pylist(), tokenizer_dir)],
                                      ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    ship_library(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs: ``link``, ``times`` and ``best``, 1 where no other
    link of the second id is more frequent, else 0."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("times"))
    second = Window.partitionBy(F.col("link") % SECOND_IDS)
    return counts.withColumn("best", (F.col("times") == F.max("times").over(second)).cast("long"))


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``aligned`` with ``n_best``, the links that are the most frequent
    ones of their second id over all rows, and ``count_sum``, the frequencies of all
    links added up, in place of the links.  Rows without links have zeros.  Columns
    besides those of :func:`align` stay.

    The ``frequent`` commonest links are broadcast with their counts, which leaves no
    hot key; the rows of all others are joined by a shuffle."""
    spark = aligned.sparkSession
    folder = run_folder(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    link_counts(rows).write.parquet(f"{folder}/links")
    counts = spark.read.parquet(f"{folder}/links")
    order = [F.desc("times"), F.col("link")]
    common = F.broadcast(counts.orderBy(*order).limit(frequent))
    each, sums = rows.select("_row", F.explode("links").alias("link")), [F.sum("best").alias("n_best"), F.sum("times").alias("count_sum")]
    found = each.join(common, "link").groupBy("_row").agg(*sums)
    if counts.count() > frequent:
        others = each.join(common.select("link"), "link", "left_anti").groupBy("_row", "link").count().join(counts, "link")
        others = others.select("_row", F.col("best") * F.col("count"), F.col("times") * F.col("count"))
        found = found.union(others).groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    kept = rows.drop("links", "n_best", "count_sum")
    return kept.join(found, "_row", "left").fillna(0, ["n_best", "count_sum"]).drop("_row")
