"""Secrets in text: known forms, and strings that compression finds new.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal numbers.  Beyond these, a string in a sensitive context is measured: how
many bytes it adds when zstandard compresses it after the text around it, primed
with a dictionary of the words usual around such strings in the whole corpus.  Names,
paths and words add little; a random string adds nearly its length.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.session import run_folder, ship_library

#: Kinds in the order in which spans with one start are reported.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{12,}={0,2}")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
SENSITIVE = re.compile(r"(?ai)passw|passphrase|pwd|secret|token|credential|auth|bearer|private|(?:api|access|account|signing|encryption)[_ -]?key")
#: Characters before a candidate that may hold a sensitive word, and characters on
#: each side that it is compressed after.
NEAR, AROUND = 40, 120
#: Bytes of the dictionary of usual words.
DICTIONARY_BYTES = 1 << 16

FOUND = "doc_id long, found array<struct<kind: string, start: int, end: int, value: string, around: string>>"
SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int, value: string, novelty: int>>"


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every string of a known form, in code points, by start."""
    out = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(kind, *m.span()) for kind, form in (("access", ACCESS), ("hex", HEX)) for m in form.finditer(text)]
    return sorted(out, key=lambda span: (span[1], KINDS.index(span[0])))


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Other strings of letters and digits that closely follow a sensitive word."""
    out, at, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] < end:
            reached = max(reached, known[at][2])
            at += 1
        if start >= reached and MIXED.match(m[0]) and SENSITIVE.search(text, max(0, start - NEAR), start):
            out.append(("novel", start, end))
    return out


class Novelty:
    """Counts the bytes that a string adds to the text around it."""

    def __init__(self, words: bytes):
        primed = {}
        if len(words) >= 8:
            primed["dict_data"] = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed["dict_data"].precompute_compress(level=9)
        self.compressor = zstandard.ZstdCompressor(**(primed or {"level": 9}))

    def __call__(self, value: str, around: str) -> int:
        context = around.encode()
        return len(self.compressor.compress(context + value.encode())) - len(self.compressor.compress(context))


def usual_words(found: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """The words met most often around the strings of ``found``, at most ``size``
    bytes, the most usual last.  Equal surroundings count once, so copies of a text
    make none of its words usual."""
    around = found.select(F.explode("found.around").alias("around")).distinct()
    words = around.select(F.explode(F.regexp_extract_all("around", F.lit(r"[\\p{L}_]{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word")
    out, held = [], 0
    for row in counts.limit(size // 4).collect():
        word = row["word"].encode()
        held += len(word) + 1
        if held > size:
            break
        out.append(word)
    return b" ".join(reversed(out))


def find_secrets(documents: DataFrame, share: float = 0.7) -> DataFrame:
    """One row per row of ``documents``: ``doc_id`` and its ``spans`` by ``start``,
    each with its ``kind``, ``start`` and ``end`` in code points, ``value`` and
    ``novelty``, the bytes it adds when compressed.

    All known forms are reported; strings of the kind ``novel`` where they add at
    least ``share`` of their length.  Null and empty texts have no spans, rows that
    repeat are reported each, and other columns are ignored."""
    spark = documents.sparkSession

    def find(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part, rows = batch.slice(k, 500), []
                for text in part["text"].to_pylist():
                    text = text or ""
                    known = known_forms(text)
                    spans = sorted(known + candidates(text, known), key=lambda span: span[1])
                    rows.append([(kind, a, b, text[a:b], text[b:b + AROUND] + "\n" + text[max(0, a - AROUND):a]) for kind, a, b in spans])
                yield _record(part["doc_id"], "found", rows, ("value", pa.string()), ("around", pa.string()))

    ship_library(spark)
    folder = run_folder(spark, "secrets")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(find, FOUND).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    words = usual_words(found)

    def measure(batches):
        novelty = Novelty(words)
        for batch in batches:
            rows = []
            for spans in batch["found"].to_pylist():
                measured = [(s["kind"], s["start"], s["end"], s["value"], novelty(s["value"], s["around"])) for s in spans]
                rows.append([s for s in measured if s[0] != "novel" or s[4] >= share * len(s[3])])
            yield _record(batch["doc_id"], "spans", rows, ("value", pa.string()), ("novelty", pa.int32()))

    return found.mapInArrow(measure, SPANS)


def _record(ids: pa.Array, name: str, rows: list[list[tuple]], *last: tuple[str, pa.DataType]) -> pa.RecordBatch:
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), *last]
    dicts = [[dict(zip((field for field, _ in fields), span)) for span in spans] for spans in rows]
    return pa.record_batch([ids, pa.array(dicts, pa.list_(pa.struct(fields)))], ["doc_id", name])
