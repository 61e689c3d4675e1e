"""Exact URL lists as cascades of Bloom filters, asked without a join.

The first filter holds the listed keys; the second those keys of the corpus that
the first lets through wrongly; the third the listed keys that the second lets
through, and so on until none is left.  For every key of the corpus the first
filter that says no settles whether it is listed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_A_KEY = 8
PROBES = 4
WORD = 63


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host (A to Z lower-cased) and path; both empty without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rest = F.when(F.instr(text, "://") > 0, text.substr(F.instr(text, "://") + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def keys_of(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains, each with the
    beginnings of the path that are as long as some rule's path; longest first."""
    labels = F.split(host, "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True)])
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(F.filter(starts, lambda s: s.isNotNull()), lambda s: F.concat(d, s))))
    return F.array_sort(F.array_distinct(pairs), lambda a, b: F.length(b) - F.length(a))


@dataclass
class Cascade:
    """Filters by level, each as the words of its bits."""

    levels: list[list[int]] = field(default_factory=list)

    @staticmethod
    def _bits(key: Column, level: int, words: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(words * WORD)) for k in range(PROBES)]

    def _passes(self, key: Column, level: int) -> Column:
        words, out = F.lit(self.levels[level]), F.lit(True)
        for bit in self._bits(key, level, len(self.levels[level])):
            held = F.element_at(words, (F.floor(bit / WORD) + 1).cast("int"))
            out = out & (F.getbit(held, (bit % WORD).cast("int")) == 1)
        return out

    def holds(self, key: Column) -> Column:
        """Whether a key is listed; exact for all keys of the corpus."""
        out = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            out = F.when(self._passes(key, level), out).otherwise(level % 2 == 1)
        return out

    def _add(self, keys: DataFrame) -> None:
        level, words = len(self.levels), -(-keys.count() * BITS_A_KEY // WORD)
        bits = keys.select(F.explode(F.array(*self._bits(F.col("key"), level, words))).alias("bit"))
        held = bits.groupBy(F.floor(F.col("bit") / WORD).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(bit % {WORD} as int))")).alias("bits"))
        found = {r.word: r.bits for r in held.collect()}
        self.levels.append([found.get(k, 0) for k in range(words)])

    @classmethod
    def build(cls, listed: DataFrame, corpus: DataFrame) -> Cascade:
        """``listed`` and ``corpus`` hold a column ``key``; keys of the corpus may
        repeat.  A filter's size follows the number of keys in it: eight bits a
        listed key at first, then ever fewer."""
        out = cls()
        inside = listed.where("key is not null").select("key").distinct()
        outside = corpus.where("key is not null").select("key").join(inside, "key", "left_anti")
        while not inside.isEmpty():
            out._add(inside)
            wrong = outside.where(out._passes(F.col("key"), len(out.levels) - 1)).distinct()
            inside, outside = wrong, inside
        return out


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains where the path begins with its own; the
    longest one decides, and ``otherwise`` where none fits (``rule`` is null).  A
    null url has an empty host and path.  Other columns are ignored."""
    lengths = [r.n for r in rules.select(F.length("path").alias("n")).distinct().collect()]
    host, path = host_and_path()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("_keys", keys_of(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    corpus = parts.select(F.explode("_keys").alias("key"))
    lists = {v: Cascade.build(rules.where(F.col("verdict") == v).select(F.concat("host", "path").alias("key")), corpus) for v in ("allow", "block")}
    first = {v: F.get(F.filter("_keys", c.holds), F.lit(0)) for v, c in lists.items()}
    parts = parts.withColumns({"_allow": first["allow"], "_block": first["block"]})
    blocked = F.coalesce(F.length("_block"), F.lit(-1)) > F.coalesce(F.length("_allow"), F.lit(-1))
    rule = F.when(blocked, F.col("_block")).otherwise(F.col("_allow"))
    return parts.select("page_id", "host", "path", rule.alias("rule"), F.when(rule.isNull(), otherwise).when(blocked, "block").otherwise("allow").alias("verdict"))
