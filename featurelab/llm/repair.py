"""Cheapest repair of conversations whose turns are broken.

A sound conversation may open with a system turn and then alternates between user
and assistant, in whole exchanges.  Turns can be kept, given another role, deleted
or inserted.  What a turn allows depends on its role and its fault only, so a
conversation is a short string over nine symbols.  Re-Pair replaces the commonest
pair of neighbouring symbols by a new one, over all conversations of a block, again
and again.  Each symbol has one min-plus matrix: for every state before and after it
the least cost and the edits as a rope, the two parts it was joined from.  A rule's
matrix is the product of its parts', made once and shared by all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.session import ship_library

RETYPE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a user, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = "sua"
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SPACE = " \t\n\x0b\x0c\r"
BLOCK_TURNS = 50_000
KEPT_RULES = 100_000

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def letters(rope: Rope) -> Iterator[str]:
    """The letters of a rope from left to right."""
    todo = [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            yield from part
        else:
            todo += (part[1], part[0])


def _best(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper one, of equal ones that whose edits come first in the alphabet."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda x: x[0])
    for x, y in zip(letters(a[1]), letters(b[1])):
        if x != y:
            return a if x < y else b
    return a


def product(x: Matrix, y: Matrix) -> Matrix:
    out: Matrix = [[None] * 4 for _ in x]
    for i, row in enumerate(x):
        for k, left in enumerate(row):
            if left:
                for j, right in enumerate(y[k]):
                    if right:
                        out[i][j] = _best(out[i][j], (left[0] + right[0], (left[1], right[1])))
    return out


def _inserts() -> Matrix:
    out: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in range(4):
        user = STEPS["u"].get(i)
        if user:
            out[i][user] = INSERT, "I"
            if i != ASSISTANT:
                out[i][ASSISTANT] = 2 * INSERT, "II"
    out[USER][ASSISTANT] = INSERT, "I"
    return out


def _turn(role: str, cut_off: int) -> Matrix:
    """The edits of one turn; ``role`` is empty where it must be deleted."""
    out: Matrix = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    for kind in "ua" if role else "":
        for i, j in STEPS[kind].items():
            out[i][j] = RETYPE + cut_off * CUT_OFF, "R"
    for i, j in STEPS.get(role, {}).items():
        out[i][j] = cut_off * CUT_OFF, "K"
    return out


class Grammar:
    """Re-Pair rules over turn symbols and the matrix of every symbol.

    Symbol 0 is a turn that must go; the others are 1 + 2 * role + cut off, the role
    being s, u, a or another one."""

    def __init__(self):
        self.inserts = _inserts()
        turns = [_turn("", 0)] + [_turn(role, cut_off) for role in (*ROLES, "?") for cut_off in (0, 1)]
        self.matrices = [product(self.inserts, turn) for turn in turns]
        self.rules: dict[tuple[int, int], int] = {}

    def _rule(self, left: int, right: int) -> int:
        if (left, right) not in self.rules:
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
            self.rules[left, right] = len(self.matrices) - 1
        return self.rules[left, right]

    def compress(self, symbols: np.ndarray) -> np.ndarray:
        """``symbols`` (conversations parted by -1) with the commonest pair replaced
        until none fills a five-hundredth of what is left, or occurs four times."""
        while len(symbols) > 1:
            left, right = symbols[:-1], symbols[1:]
            inner = np.flatnonzero((left >= 0) & (right >= 0))
            pairs, times = np.unique(left[inner] << 32 | right[inner], return_counts=True)
            if not len(pairs) or times.max() < max(4, len(symbols) // 500):
                break
            pair = int(pairs[times.argmax()])
            a, b = pair >> 32, pair & 0xFFFFFFFF
            at = np.flatnonzero((left == a) & (right == b))
            if a == b:  # in a run of equal symbols every other pair
                first = np.concatenate([[True], np.diff(at) > 1])
                at = at[(at - np.maximum.accumulate(np.where(first, at, 0))) % 2 == 0]
            symbols[at] = self._rule(a, b)
            symbols = np.delete(symbols, at + 1)
        return symbols

    def repair(self, conversations: list[bytes]) -> list[tuple[int, str]]:
        """The least cost and the edits for each conversation, one byte a symbol."""
        ends = np.cumsum([len(c) + 1 for c in conversations], dtype=np.int64)
        symbols = np.full(ends[-1] if len(ends) else 0, -1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends - 1] = False
        symbols[inside] = np.frombuffer(b"".join(conversations), np.uint8)
        empty: Matrix = [[(0, ""), None, None, None]]
        out, state = [], empty
        for symbol in self.compress(symbols).tolist():
            if symbol >= 0:
                state = product(state, self.matrices[symbol])
                continue
            last = product(state, self.inserts)[0]
            cost, rope = _best(last[START], last[ASSISTANT])
            out.append((cost, "".join(letters(rope))))
            state = empty
        return out


@lru_cache(1)
def _grammar() -> Grammar:
    """The rules of a Python worker, kept for its tasks."""
    return Grammar()


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with nulls as one space, a digest of role and text, and the order of
    turns: by ``turn``, nulls first, then role and text."""
    def plain(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), plain("role"), plain("text"))
    digest = F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256)
    return rows.withColumns({"digest": digest, "head": F.substring("text", 1, 40)})


ORDER = ["turn", "role", "head", "digest"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``gaps``, the turn numbers missing between first and last; the turns
    whose first fault is ``blank``, ``duplicate`` or ``truncated``; ``illegal``, the
    neighbours whose roles may not follow each other; the least ``cost`` of a repair
    and its ``audit``, one letter an edit (Keep, Rerole, Delete, Insert).

    Null roles and texts count as one space, a null ``conv_id`` as an id.  Rows that
    repeat are duplicates.  Other columns are ignored.  A task holds one byte for
    each turn of a conversation, as the audit does."""
    rows = _prepared(turns)
    firsts = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest")).agg(
        F.min(F.struct("turn")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    marked = rows.select("conv_id", *ORDER, end.alias("end")).join(
        firsts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")), "left")
    marked = marked.select("conv_id", *ORDER, "end", F.coalesce(F.struct("turn") > F.col("_first"), F.lit(False)).alias("again"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "role", "digest", "end", "again")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ship_library(turns.sparkSession)
    return ordered.mapInArrow(_plan, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


class _Conversation:
    """What is counted while the turns of one conversation pass."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols = conv_id, bytearray()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = None
        self.before: tuple | None = None

    def add(self, turn: int | None, role: str, digest: str, end: str, again: bool) -> None:
        initial = role[:1]
        if self.before and self.before[0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        cut_off = end not in (".", "!", "?")
        if not end:
            self.blank += 1
            symbol = 0
        elif again or self.before and self.before[1:] == (turn, digest):
            self.duplicate += 1
            symbol = 0
        else:
            self.truncated += cut_off
            symbol = 1 + 2 * (ROLES.index(initial) if initial and initial in ROLES else 3) + cut_off
        self.symbols.append(symbol)
        self.before = initial, turn, digest

    def counts(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal


def _plan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[_Conversation] = []
    held, ids = 0, pa.null()

    def solved() -> pa.RecordBatch:
        grammar = _grammar()
        if len(grammar.rules) > KEPT_RULES:
            _grammar.cache_clear()
        rows = [(*c.counts(), *repair) for c, repair in zip(done, grammar.repair([bytes(c.symbols) for c in done]))]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        types = [ids, *[pa.int64()] * 6, pa.string()]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    for batch in batches:
        ids = batch.schema.field("conv_id").type
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if not done or conv_id != done[-1].conv_id:
                if held >= BLOCK_TURNS:
                    yield solved()
                    done.clear()
                    held = 0
                done.append(_Conversation(conv_id))
            done[-1].add(*turn)
            held += 1
    if done:
        yield solved()


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` (from 0), the ``edit`` that made
    the turn, ``role`` and ``text``.  A partition holds whole conversations, each in
    order.  ``plans`` is what :func:`plan_repairs` returns for ``turns``.

    Each plan is sorted before the turns of its conversation, so turns stream by and
    no conversation is held in memory."""
    rows = _prepared(turns)
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER).select("conv_id", "role", "text", "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ship_library(turns.sparkSession)
    return ordered.mapInArrow(_apply, f"conv_id {kind}, place long, edit string, role string, text string")


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, edits, at, place, after, ids = None, "", 0, 0, "", pa.null()
    out: list[tuple] = []

    def put(edit: str, role: str, text: str) -> None:
        nonlocal place, after
        out.append((conv_id, place, edit, role, text))
        place, after = place + 1, role[:1]

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            put("I", "assistant" if after == "u" else "user", "")
            at += 1

    def batch_of() -> pa.RecordBatch:
        types = [ids, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*out), types)], ["conv_id", "place", "edit", "role", "text"])

    for batch in batches:
        ids = batch.schema.field("conv_id").type
        for row_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                insert()
                conv_id, edits, at, place, after = row_id, audit, 0, 0, ""
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != "D":
                put(edit, role if edit == "K" else "assistant" if after == "u" else "user", text)
        if out:
            yield batch_of()
            out.clear()
    insert()
    if out:
        yield batch_of()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, read
    straight from :func:`apply_repairs`, whose order it needs."""
    def run(batches):
        current, digest, ids, out = None, None, pa.null(), []
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conv_id, place, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if out:
                yield pa.record_batch([pa.array([x[0] for x in out], ids), pa.array([x[1] for x in out])], ["conv_id", "sha256"])
                out = []
        if digest:
            yield pa.record_batch([pa.array([current], ids), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, sha256 string")
