"""Repair the structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are read from left to right by a generalised LR parser for that grammar:
a graph-structured stack keeps every way to read them so far, each with the edits that it took.
Ways with equal stack tops are merged into the one with the least cost and, of equals, the least
sequence of edit letters. Edits that all ways share are final and leave the stack at once, so it
stays small however long a conversation is.

| Edit | Letter | Cost |
| --- | --- | --- |
| keep a turn | K | 0, or 3 if its text is cut off |
| give a turn the role user or assistant | R | 3 more |
| delete a turn | D | 4 |
| insert a user or assistant turn without text | I | 3 |

Blank turns and turns whose role and text came before in the conversation are always deleted.

Turns follow their number, those without one first; of equals, by role and text. A null role or
text reads as one space. A role counts by its first letter; an empty one fits anywhere. Repeated
rows are repeated turns. An empty table gives no rows. A conversation passes through one task as
a sorted stream, since what follows from it, like a checksum of its text, needs its turns in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import workers_ready

START, SYSTEM, USER, ASSISTANT = range(4)  # stack tops
SHIFTS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
SETTLE_AFTER = 256  # edits on the stack before those that all ways share are taken off
WHITE = " \t\n\x0b\x0c\r"

EDITS = "place BIGINT, edit STRING, cost BIGINT, fault STRING, turn BIGINT, old_role STRING, role STRING, text STRING"


def fault(text: Column, seen: Column) -> Column:
    """``blank``, ``duplicate``, ``truncated`` (no full stop, exclamation or question mark at the end) or null."""
    words = F.rtrim(text, F.lit(WHITE))
    return (F.when(words == "", "blank").when(seen, "duplicate")
            .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))


class Stack:
    """All ways to read one conversation so far, by stack top: cost, edit letters, last edit.

    An edit is ``[edit before, (letter, cost, fault, turn, old role, role, text)]``.
    """

    def __init__(self):
        self.root = [None, None]
        self.tops = {START: (0, "", self.root)}

    @staticmethod
    def _add(tops: dict, top: int, way: tuple, edit: tuple) -> None:
        cost, letters, last = way
        cost, letters = cost + edit[1], letters + edit[0]
        if top not in tops or (cost, letters) < tops[top][:2]:
            tops[top] = cost, letters, [last, edit]

    def _inserted(self) -> dict:
        """The ways so far and those with a turn inserted next."""
        tops = dict(self.tops)
        for top in (START, SYSTEM, ASSISTANT, USER):
            if top in tops:
                role, then = NEXT[top]
                self._add(tops, then, tops[top], ("I", 3, None, None, None, role, ""))
        return tops

    def read(self, fault: str | None, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """Take in the next turn; gives the edits that are final now."""
        tops = {}
        for top, way in self.tops.items():
            self._add(tops, top, way, ("D", 4, fault, turn, role, None, None))
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            for top, way in self._inserted().items():
                kept = SHIFTS[top].get(role[:1]) if role else top
                if kept is not None:
                    self._add(tops, kept, way, ("K", extra, fault, turn, role, role, text))
                new_role, then = NEXT[top]
                self._add(tops, then, way, ("R", 3 + extra, fault, turn, role, new_role, text))
        self.tops = tops
        if len(next(iter(tops.values()))[1]) >= SETTLE_AFTER:
            yield from self._settle()

    def finish(self) -> Iterator[tuple]:
        """The edits left on the cheapest way that ends as a sound conversation."""
        ends = self._inserted()
        self.tops = {START: min((ends[t] for t in (START, ASSISTANT) if t in ends), key=lambda way: way[:2])}
        yield from self._settle()

    def _path(self, last: list) -> list[list]:
        path = []
        while last is not self.root:
            path.append(last)
            last = last[0]
        return path[::-1]

    def _settle(self) -> Iterator[tuple]:
        paths = [self._path(way[2]) for way in self.tops.values()]
        shared = 0
        while all(len(p) > shared and p[shared] is paths[0][shared] for p in paths):
            shared += 1
        if shared:
            yield from (edit for _, edit in paths[0][:shared])
            self.root = paths[0][shared - 1]
            self.root[0] = None
            self.tops = {top: (cost, letters[shared:], last) for top, (cost, letters, last) in self.tops.items()}


def repaired(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Every edit of every conversation: ``conv_col`` and the columns of ``EDITS``.

    ``turns`` has ``turn``, ``role`` and ``text``. ``old_role`` is null for inserted turns,
    ``role`` and ``text`` for deleted ones; the others make up the sound conversation. The edits
    of a conversation follow each other by ``place`` in one partition.
    """
    workers_ready(turns.sparkSession)
    rows = turns.select(F.col(conv_col).alias("conv"), F.col("turn").cast("bigint"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # One shuffle serves both orders: copies stand together first, then turns in their order.
    copies = Window.partitionBy("conv", "role", "text").orderBy("turn")
    rows = (rows.repartition("conv").withColumn("fault", fault(F.col("text"), F.row_number().over(copies) > 1))
            .sortWithinPartitions("conv", "turn", "role", "text"))

    kind = rows.schema["conv"].dataType.simpleString()
    names = [conv_col, *(c.split()[0] for c in EDITS.split(", "))]

    def run(batches):
        stack, now, place, conv_type = None, None, 0, None

        def table(out):
            columns = list(zip(*out))
            types = [conv_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def numbered(edits):
            nonlocal place
            for edit in edits:
                yield now, place, *edit
                place += 1

        for b in batches:
            out, conv_type = [], b.schema.field("conv").type
            for conv, *turn in zip(*(b[c].to_pylist() for c in ("conv", "fault", "turn", "role", "text"))):
                if stack is None or conv != now:
                    if stack is not None:
                        out.extend(numbered(stack.finish()))
                    stack, now, place = Stack(), conv, 0
                out.extend(numbered(stack.read(*turn)))
            if out:
                yield table(out)
        if stack is not None:
            last = list(numbered(stack.finish()))
            if last:
                yield table(last)

    return rows.mapInArrow(run, f"`{conv_col}` {kind}, {EDITS}")


SUMMARY = ("gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
           "audit STRING, repaired_sha256 STRING")


class Summary:
    """What the edits of one conversation add up to."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.before = None
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, edit, cost, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.numbers = turn, self.numbers + 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summaries(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation of :func:`repaired`, read as it comes: its faults, the cost and
    letters of its edits and a checksum of its sound turns as lines of ``role:text``."""
    kind = edits.schema[conv_col].dataType.simpleString()
    names = [conv_col, *(c.split()[0] for c in SUMMARY.split(", "))]
    fields = [conv_col, *(c.split()[0] for c in EDITS.split(", ")[1:])]

    def run(batches):
        total, now, conv_type = None, None, None

        def table(out):
            types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for b in batches:
            out, conv_type = [], b.schema.field(conv_col).type
            for conv, *edit in zip(*(b[c].to_pylist() for c in fields)):
                if total is None or conv != now:
                    if total is not None:
                        out.append((now, *total.row()))
                    total, now = Summary(), conv
                total.add(*edit)
            if out:
                yield table(out)
        if total is not None:
            yield table([(now, *total.row())])

    return edits.mapInArrow(run, f"`{conv_col}` {kind}, {SUMMARY}")
