"""Byte-pair encoding by dynamic programming over prefixes.

Every prefix of a word has one encoding, so one last token.  An automaton names
the tokens that end at each position; the right one is that which may follow the
last token of the prefix before it.  Two tokens may stand together when no merge
across their border comes before the merges that made them.  Back-pointers from
the end give the exact ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurelab.session import ship_library

CACHED = 150_000
NEVER = 1 << 40
END = "\0"


class _Known(dict):
    """Ids of strings met before; short ones are kept.  When ``most`` are, those not
    asked for again until the next ``most`` are forgotten, so usual ones stay."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most, self.before = encode, most, {}

    def __missing__(self, string: str) -> bytes:
        ids = self.before.get(string)
        if ids is None:
            ids = self.encode(string)
        if len(string) < 64:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[string] = ids
        return ids


class PrefixEncoder:
    """Encodes and decodes as a vocabulary file of the tokenizers library does,
    for BPE models with a word-end mark, no decoder and white space left out.
    Normalising and splitting a word is the file's own."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as text:
            spec = json.load(text)
        library, model = Tokenizer.from_file(file), spec["model"]
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.strings = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        ids, mark = model["vocab"], model["end_of_word_suffix"]
        self.ids, self.mark, self.merges, self.made = ids, mark, {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.merges[pair] = rank
            self.made.setdefault(ids[left + right], (rank, *pair))
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = _Known(self._word, CACHED // 2)
        self.parts = _Known(self._part, CACHED)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the tokens that their own text encodes to; decoding needs none."""
        found, whole = ahocorasick.Automaton(), set()
        for token, i in sorted(self.ids.items(), key=lambda x: self.made.get(x[1], (-1,))[0]):
            made = self.made.get(i)
            if i not in self.special.values() and (not made or made[1] in whole and made[2] in whole and not self._crossed(made[1], made[2], made[0])):
                whole.add(i)
                text = token[:-len(self.mark)] + END if token.endswith(self.mark) else token
                found.add_word(text, (i, len(text)))
        found.make_automaton()
        return found

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge while ``token`` is made, each with
        the rank of the merge that ends it."""
        out = [(token, NEVER)]
        while made := self.made.get(out[-1][0]):
            out.append((made[side], made[0]))
        return out

    def _crossed(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether a merge across the border comes first.  Of equal merges the
        leftmost does."""
        starts = self._edge(right, 1)
        for a, a_ends in self._edge(left, 2):
            for b, b_ends in starts:
                rank = self.merges.get((a, b), NEVER)
                if rank < before and rank < a_ends and rank <= b_ends:
                    return True
        return False

    def _word(self, word: str) -> bytes:
        text, fits = word + END, self.fits
        last, back = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                fit = fits.get((before, token))
                if fit is None:
                    if len(fits) > 4 * CACHED:
                        fits.clear()
                    fit = fits[before, token] = not self._crossed(before, token)
                if not fit:
                    continue
            last[end], back[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = back[at]
        return np.array(ids[::-1], "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        return b"".join([self.words[word] for word, _ in self.split(self.normalise(part))])

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null is empty."""
        out, parts = [], self.parts
        for piece in self.special_pattern.split(text or ""):
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<u4").tobytes())
                continue
            out += map(parts.__getitem__, piece.replace("\n", " ").split(" "))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def encoder(file: str) -> PrefixEncoder:
    """The encoder of a file, made once in a Python worker and kept for its tasks."""
    return PrefixEncoder(file)


def _mapped(table: DataFrame, source: str, target: str, kind: pa.DataType, file: str, method: str) -> DataFrame:
    def run(batches):
        change = getattr(encoder(file), method)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield pa.record_batch([*part.columns, pa.array([change(x.as_py()) for x in part[source]], kind)], [*part.schema.names, target])

    ship_library(table.sparkSession)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema)
    return table.mapInArrow(run, f"{types}, {target} {'binary' if kind == pa.binary() else 'string'}")


def encode(documents: DataFrame, file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every
    row.  Null and empty texts have no ids; other columns are ignored."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _mapped(texts, "text", "ids", pa.binary(), file, "encode").select("doc_id", "ids")


def decode(encoded: DataFrame, file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``decoded`` text."""
    return _mapped(encoded.select("doc_id", "ids"), "ids", "decoded", pa.string(), file, "decode")
