"""Best-fit packing of texts into training sequences under conflicts.

Texts are dealt by hash into groups of about ``group_rows``; each group fills sequences of
``capacity`` units on its own, so at most one sequence in many thousands is left ragged per
group. Within a group, longest first, a text goes to the sequence with the least room that
still takes it and does not conflict; if there is none, it opens a new one. Sequences carry
two bitmaps: of the sources that are closed there and of the duplicate clusters that they hold.

A sequence holds no two texts of one duplicate cluster, and a source is closed once its texts
fill ``source_share`` of it. Null sources and clusters conflict with nothing. Texts longer than
``capacity`` are cut into full sequences and a rest; nothing is dropped. Empty texts take a
place of length 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import workers_ready

PIECES = "`group` BIGINT, sequence BIGINT, offset BIGINT, doc_id BIGINT, start BIGINT, length BIGINT"


class Sequences:
    """Open sequences of one group."""

    def __init__(self, capacity: int, source_share: float):
        self.capacity, self.limit = capacity, capacity * source_share
        self.clusters: list[int] = []  # held by each sequence
        self.used: list[dict[int, int]] = []  # by each source, where it may still grow
        self.open: dict[int, list[tuple[int, int]]] = {}  # room and number, rising, by the sources that are closed

    def full(self) -> int:
        """The number of a new sequence that takes nothing else."""
        self.clusters.append(0)
        self.used.append({})
        return len(self.clusters) - 1

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """The sequence that takes the text, and where in it. ``source`` and ``cluster`` are single bits, or 0."""
        best = None
        for closed, rooms in self.open.items():
            if closed & source:
                continue
            at = bisect_left(rooms, (length,))
            while at < len(rooms) and self.clusters[rooms[at][1]] & cluster:
                at += 1
            if at < len(rooms) and (best is None or rooms[at] < best[0]):
                best = rooms[at], closed, at
        if best:
            (room, number), closed, at = best
            del self.open[closed][at]
        else:
            room, number, closed = self.capacity, self.full(), 0
        self.clusters[number] |= cluster
        used = self.used[number]
        used[source] = used.get(source, 0) + length
        if used[source] >= self.limit:
            closed |= source
        if room > length:
            insort(self.open.setdefault(closed, []), (room - length, number))
        return number, self.capacity - room


def fill(rows: list[tuple], capacity: int, source_share: float) -> list[tuple]:
    """``(sequence, offset, id, start, length)`` for ``(id, length, source, cluster)`` rows."""
    alike = Counter(r[3] for r in rows if r[3] is not None)
    clusters = {c: 1 << i for i, c in enumerate(c for c, n in alike.items() if n > 1)}
    sources = {s: 1 << i for i, s in enumerate(dict.fromkeys(r[2] for r in rows if r[2] is not None))}
    open_, out = Sequences(capacity, source_share), []
    for doc_id, length, source, cluster in sorted(rows, key=lambda r: (-(r[1] % capacity or r[1] and capacity), r[0] is None, r[0] or 0)):
        start = 0
        while length - start > capacity:
            out.append((open_.full(), 0, doc_id, start, capacity))
            start += capacity
        sequence, offset = open_.place(length - start, sources.get(source, 0), clusters.get(cluster, 0))
        out.append((sequence, offset, doc_id, start, length - start))
    return out


def pack(docs: DataFrame, length: Column, capacity: int, id_col: str = "doc_id", source_col: str = "source",
         cluster: Column | None = None, source_share: float = 0.5, group_rows: int = 20_000) -> DataFrame:
    """One row per piece: ``group, sequence`` name its sequence, ``offset`` its place there,
    ``doc_id, start, length`` the part of the text, all in the unit of ``length``.
    """
    workers_ready(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.greatest(F.coalesce(length, F.lit(0)).cast("long"), F.lit(0)).alias("length"),
                       F.col(source_col).cast("string").alias("source"),
                       (cluster if cluster is not None else F.lit(None)).cast("string").alias("cluster"))
    groups = max(1, -(-docs.count() // group_rows))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", F.lit(7)), F.lit(groups)))

    def packed(batches):
        group, held = None, []

        def done():
            found = fill(held, capacity, source_share)
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), group)), *columns],
                                              names=["group", "sequence", "offset", "doc_id", "start", "length"])

        for b in batches:
            for g, *row in zip(*(b[c].to_pylist() for c in ("group", "doc_id", "length", "source", "cluster"))):
                if g != group and held:
                    yield done()
                    held = []
                group = g
                held.append(tuple(row))
        if held:
            yield done()

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(packed, PIECES)
