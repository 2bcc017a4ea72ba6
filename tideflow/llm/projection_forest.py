"""Approximate nearest neighbours by cosine in a forest of random-projection trees.

The trees are grown on the driver from a sample of at most ``sample_rows`` distinct
vectors, scaled to unit length: each node splits its rows at the median of their projections on the line
between two of them. Every row of the table is then sent down every tree, so the
index holds all rows; only the shape of the trees comes from the sample.

A query walks all trees through one priority queue: whichever tree's next branch lies
closest to the query is opened next, until ``leaves`` leaves are chosen. The rows of
those leaves are compared with the query by their exact cosine.

Of equal vectors at most the ``k + 1`` smallest ids can be among a query's nearest, so
the index keeps those and a hot vector cannot fill a leaf. Rows without an id or with
a null, empty, zero or non-finite vector take no part. Vectors of different lengths
compare as if padded with zeros. Repeated rows count once; an id that has several
vectors keeps its best score for each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import matrix, stored, valid_vector, workers_ready


class Tree:
    """One tree: a node is a direction and an offset; a negative child is a leaf."""

    def __init__(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator):
        self.directions, self.offsets, self.children, self.n_leaves = [], [], [], 0
        self.root = self._grow(rows, leaf_rows, rng)
        self.directions = np.array(self.directions).reshape(-1, rows.shape[1])
        self.offsets = np.array(self.offsets)
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, rows: np.ndarray, leaf_rows: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_rows:
            a, b = rows[rng.choice(len(rows), 2, replace=False)]
            if (a == b).all():
                others = np.flatnonzero((rows != a).any(axis=1))
                b = rows[rng.choice(others)] if len(others) else a
            direction = a - b
            length = np.linalg.norm(direction)
            if length > 0:
                direction /= length
                side = rows @ direction
                offset = float(np.median(side))
                right = side > offset
                if not right.any() and side.min() < offset:  # at least half the rows lie at the far end
                    offset = float(side[side < offset].max())
                    right = side > offset
                if 0 < right.sum() < len(rows):
                    node = len(self.offsets)
                    self.directions.append(direction)
                    self.offsets.append(offset)
                    self.children.append((0, 0))
                    self.children[node] = (self._grow(rows[~right], leaf_rows, rng),
                                           self._grow(rows[right], leaf_rows, rng))
                    return node
        self.n_leaves += 1
        return -self.n_leaves

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf number of each row."""
        at = np.full(len(rows), self.root, np.int64)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", rows[inner], self.directions[node])
            at[inner] = self.children[node, (side > self.offsets[node]).astype(int)]
        return -at


def nearest_leaves(forest: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` leaves of all trees that lie closest to ``query``, by one queue."""
    margins = [t.directions @ query - t.offsets for t in forest]
    queue = [(0.0, i, t.root) for i, t in enumerate(forest)]
    heapq.heapify(queue)
    found = []
    while queue and len(found) < count:
        far, i, node = heapq.heappop(queue)
        while node >= 0:
            margin, (left, right) = margins[i][node], forest[i].children[node]
            near, other = (right, left) if margin > 0 else (left, right)
            heapq.heappush(queue, (max(far, abs(margin)), i, other))
            node = near
        found.append((i, -int(node)))
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vec_col: str = "embedding",
            trees: int = 16, leaf_rows: int = 64, leaves: int = 160, sample_rows: int = 16384,
            seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id;
    ``score`` is the cosine of the original vectors in double precision.
    """
    spark = workers_ready(vectors.sparkSession)
    ready = (vectors.select(F.col(id_col).cast("long").alias("id"),
                            F.transform(vec_col, lambda x: x.cast("double")).alias("vec"),
                            F.coalesce(is_query, F.lit(False)).alias("query"))
             .where(F.col("id").isNotNull() & valid_vector(F.col("vec")))
             .where(F.exists("vec", lambda x: x != 0))
             .dropDuplicates(["id", "vec"]))
    dim = ready.agg(F.max(F.size("vec"))).first()[0] or 1
    single = vectors.schema[vec_col].dataType.elementType == T.FloatType()
    kind = np.dtype(np.float32 if single else np.float64)  # keeps every component as it came
    distinct = ready.groupBy("vec").agg(F.min("id").alias("id"))
    sample = matrix(distinct.orderBy(F.xxhash64("id")).select("vec").limit(sample_rows).toArrow()["vec"], dim)
    rng = np.random.default_rng(seed)
    forest = [Tree(_unit(sample), leaf_rows, rng) for _ in range(trees)]

    def to_leaves(batches):
        for b in batches:
            raw = matrix(b["vec"], dim)
            points, binary = _unit(raw), pa.array([r.tobytes() for r in raw.astype(kind)], pa.binary())
            for i, tree in enumerate(forest):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(raw), i, np.int32)), pa.array(tree.leaf_of(points)), b["id"], binary],
                    names=["tree", "leaf", "id", "vec"])

    def to_asked_leaves(batches):
        for b in batches:
            raw = matrix(b["vec"], dim)
            asks = [(i, *leaf) for i, p in enumerate(_unit(raw)) for leaf in nearest_leaves(forest, p, leaves)]
            at, binary = pa.array([a[0] for a in asks], pa.int64()), [r.tobytes() for r in raw.astype(kind)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[1] for a in asks], pa.int32()), pa.array([a[2] for a in asks], pa.int64()),
                 b["id"].take(at), pa.array(binary, pa.binary()).take(at)], names=["tree", "leaf", "id", "vec"])

    def scored(batches):
        for b in batches:
            for row in b.to_pylist():
                asks, ids = np.frombuffer(row["ask_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                x, y = (np.frombuffer(row[c], kind).reshape(-1, dim).astype(np.float64) for c in ("asks", "vecs"))
                close = np.where(asks[:, None] == ids, -2.0, _unit(x) @ _unit(y).T)
                # The k best of this leaf by fast products, with room for ties; their scores are computed exactly.
                kth = np.partition(close, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                i, j = np.nonzero((close >= kth[:, None] - 1e-9) & (close > -2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asks[i]), pa.array(ids[j]), pa.array(cosine(x[i], y[j]))],
                    names=["query_id", "vec_id", "score"])

    copies = Window.partitionBy("vec").orderBy("id")
    kept = ready.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    routed = "tree INT, leaf BIGINT, id BIGINT, vec BINARY"
    index = stored(_packed(kept.select("id", "vec").mapInArrow(to_leaves, routed), "ids", "vecs"), "forest-index")
    asks = _packed(ready.where("query").select("id", "vec").mapInArrow(to_asked_leaves, routed), "ask_ids", "asks")
    found = (asks.join(index, ["tree", "leaf"])
             .mapInArrow(scored, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _packed(rows: DataFrame, ids: str, vecs: str, most: int = 1024) -> DataFrame:
    """The rows of each leaf side by side in binary columns, at most ``most`` to a row."""
    def pack(batches):
        held, leaf = [], None

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([leaf[0]], pa.int32()), pa.array([leaf[1]], pa.int64()),
                 pa.array([np.array([h[0] for h in held], np.int64).tobytes()], pa.binary()),
                 pa.array([b"".join(h[1] for h in held)], pa.binary())], names=["tree", "leaf", ids, vecs])

        for b in batches:
            for *at, i, vec in zip(*(b[c].to_pylist() for c in ("tree", "leaf", "id", "vec"))):
                if held and (at != leaf or len(held) == most):
                    yield block()
                    held = []
                leaf = at
                held.append((i, vec))
        if held:
            yield block()

    return (rows.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf")
            .mapInArrow(pack, f"tree INT, leaf BIGINT, {ids} BINARY, {vecs} BINARY"))


def cosine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows; rows are scaled first so that no square overflows."""
    x = x / np.abs(x).max(1, keepdims=True)
    y = y / np.abs(y).max(1, keepdims=True)
    dot, xx, yy = (np.einsum("ij,ij->i", a, b) for a, b in ((x, y), (x, x), (y, y)))
    return dot / (np.sqrt(xx) * np.sqrt(yy))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
