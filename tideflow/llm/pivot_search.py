"""Exact top-k search by inner product over a pivot-distance index.

Vectors are turned into whole numbers, ``floor(scale * x)``, so scores are exact.
One extra coordinate, ``sqrt(M - |x|^2)`` with ``M`` the largest squared norm, gives
every vector the same length; queries have 0 there. The largest inner product is then
the smallest Euclidean distance and triangle inequalities apply.

1. Each vector is keyed by its nearest pivot and the distance to it. Range
   partitioning by that key yields blocks: annuli around a pivot, at most
   ``block_rows`` vectors each. Many equal vectors just fill several blocks.
2. A query's own block gives a first k-th best distance, its radius.
3. A block can hold a better vector only if its annulus comes within the radius of
   the query's distance to the same pivot. Blocks that pass are streamed to the
   query's group from the nearest annulus outwards; the radius shrinks on the way
   and ends the search of a query once no later annulus can reach it.

Rows without an id or with a null, empty, or non-finite vector take no part. Vectors
of different lengths compare as if padded with zeros. Repeated rows count once; an id
that has several vectors is a candidate with each, and as a query gets the ``k`` best
of all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import matrix, stored, valid_vector, workers_ready

SAMPLE_ROWS = 4096
SLACK = 1e-6  # relative; covers rounding of distances, scores themselves are whole numbers
EXACT = 2.0 ** 53

RESULT = "query_id BIGINT, vec_id BIGINT, score BIGINT"
INDEX = ("pivot INT, lo DOUBLE, hi DOUBLE, ids BINARY, vecs BINARY, "
         "queries ARRAY<STRUCT<id: BIGINT, at: INT, radius: DOUBLE>>")


def _scores(queries: np.ndarray, vecs: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact whatever their size."""
    top = (np.abs(queries).max(initial=0) * np.abs(vecs).max(initial=0)) * max(1, vecs.shape[1])
    if top < EXACT:
        return (queries @ vecs.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in vecs]
    limit = 2 ** 63 - 1
    return np.array([[max(-limit, min(limit, sum(int(a) * b for a, b in zip(q, v)))) for v in whole]
                     for q in queries], np.int64).reshape(len(queries), len(vecs))


def _pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots spread over the sample: each next one is the row farthest from those chosen."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen = [0]
    gap = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _lift(vecs: np.ndarray, norm2: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(norm2 - (vecs * vecs).sum(1), 0))
    return np.hstack([vecs, rest[:, None]])


def _asked(vecs: np.ndarray) -> np.ndarray:
    return np.hstack([vecs, np.zeros((len(vecs), 1))])


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
          vec_col: str = "embedding", scale: int = 256, pivots: int = 16,
          block_rows: int = 2048, group_queries: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``. A query is never its own answer;
    ties go to the smaller id; fewer rows come back when there are fewer candidates.
    """
    spark = workers_ready(vectors.sparkSession)
    ready = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec"),
                            F.coalesce(is_query, F.lit(False)).alias("query"))
             .where(F.col("id").isNotNull() & valid_vector(F.col("vec")))
             .withColumn("vec", F.transform("vec", lambda x: F.floor(x.cast("double") * scale).cast("double")))
             .dropDuplicates(["id", "vec"]))
    extent = ready.agg(
        F.max(F.size("vec")), F.count("*"),
        F.max(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)),
        F.max(F.array_max(F.transform("vec", F.abs)))).first()
    dim, rows, norm2 = extent[0] or 1, extent[1], extent[2] or 0.0
    kind = np.dtype(np.int16 if (extent[3] or 0) < 2 ** 15 else np.float64)
    sample = ready.select("id", "vec").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()
    centres = _pivots(_lift(matrix(sample["vec"], dim), norm2), pivots)

    def opened(parts) -> np.ndarray:
        return np.frombuffer(b"".join(parts), kind).reshape(-1, dim).astype(np.float64)

    def keyed(batches):
        for b in batches:
            points = matrix(b["vec"], dim)
            far = _distances(_lift(points, norm2), centres)
            near = far.argmin(1) if len(points) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays(
                [b["id"], b["query"], pa.array(near.astype(np.int32)),
                 pa.array(far[np.arange(len(near)), near]),
                 pa.array([r.tobytes() for r in points.astype(kind)], pa.binary())],
                names=["id", "query", "pivot", "dist", "vec"])

    def packed(batches):
        def block(pivot, rows):
            ids = np.array([r[0] for r in rows], np.int64)
            vecs = opened(r[3] for r in rows)
            asks = [i for i, r in enumerate(rows) if r[1]]
            found = []
            for i in asks:
                scores = _scores(vecs[i:i + 1], vecs)[0].astype(float)
                scores[ids == ids[i]] = -np.inf
                radius = math.inf
                if len(rows) > k:
                    kth = np.partition(scores, len(rows) - k)[len(rows) - k]
                    radius = math.sqrt(max(0.0, (vecs[i] ** 2).sum() + norm2 - 2 * kth))
                found.append({"id": int(ids[i]), "at": i, "radius": radius})
            return {"pivot": pivot, "lo": rows[0][2], "hi": rows[-1][2], "ids": ids.tobytes(),
                    "vecs": b"".join(r[3] for r in rows), "queries": found}

        held, pivot = [], None
        for b in batches:
            for p, *row in zip(b["pivot"].to_pylist(), b["id"].to_pylist(), b["query"].to_pylist(),
                               b["dist"].to_pylist(), b["vec"].to_pylist()):
                if held and (p != pivot or len(held) == block_rows):
                    yield pa.RecordBatch.from_pylist([block(pivot, held)], schema=index_schema)
                    held = []
                pivot = p
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist([block(pivot, held)], schema=index_schema)

    index_schema = pa.schema([
        ("pivot", pa.int32()), ("lo", pa.float64()), ("hi", pa.float64()), ("ids", pa.binary()),
        ("vecs", pa.binary()),
        ("queries", pa.list_(pa.struct([("id", pa.int64()), ("at", pa.int32()), ("radius", pa.float64())])))])
    parts = max(1, math.ceil(rows / (8 * block_rows)))
    index = stored(
        ready.mapInArrow(keyed, "id BIGINT, query BOOLEAN, pivot INT, dist DOUBLE, vec BINARY")
        .repartitionByRange(parts, "pivot", "dist", "id").sortWithinPartitions("pivot", "dist", "id")
        .mapInArrow(packed, INDEX), "pivot-index")
    blocks = index.withColumn("block", F.xxhash64("pivot", "lo", "hi", "ids"))

    # Queries that lie near the same pivot search together, in groups of bounded size.
    asked = (blocks.where(F.size("queries") > 0)
             .select("pivot", F.explode("queries").alias("q"), "vecs")
             .select("pivot", "q.id", "q.radius",
                     F.expr(f"substring(vecs, q.at * {kind.itemsize * dim} + 1, {kind.itemsize * dim})").alias("vec")))
    share = asked.groupBy("pivot").agg(F.ceil(F.count("*") / group_queries).alias("parts"))
    groups = stored(
        asked.join(share, "pivot")
        .groupBy(F.col("pivot").alias("home"), F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "radius", "vec")).alias("queries"))
        .withColumn("grp", F.struct("home", "part")), "pivot-queries")

    def reach(batches):
        """Per group and pivot, the distances from the pivot that its queries can reach."""
        for b in batches:
            out = []
            for grp, queries in zip(b["grp"].to_pylist(), b["queries"].to_pylist()):
                far = _distances(_asked(opened(q["vec"] for q in queries)), centres)
                radius = np.array([q["radius"] for q in queries])[:, None]
                pad = SLACK * (1 + far)
                least, most = (far - radius - pad).min(0), (far + radius + pad).max(0)
                out += [{"grp": grp, "pivot": p, "least": float(least[p]), "most": float(most[p]),
                         "centre": float(far[:, p].mean())} for p in range(len(centres))]
            yield pa.RecordBatch.from_pylist(out, schema=reach_schema)

    reach_schema = pa.schema([
        ("grp", pa.struct([("home", pa.int32()), ("part", pa.int64())])), ("pivot", pa.int32()),
        ("least", pa.float64()), ("most", pa.float64()), ("centre", pa.float64())])
    plan = (groups.mapInArrow(reach, "grp STRUCT<home: INT, part: BIGINT>, pivot INT, least DOUBLE, "
                                     "most DOUBLE, centre DOUBLE").alias("g")
            .join(blocks.select("block", "pivot", "lo", "hi").alias("b"),
                  (F.col("g.pivot") == F.col("b.pivot")) & (F.col("b.hi") >= F.col("least"))
                  & (F.col("b.lo") <= F.col("most")))
            .select("grp", "block", F.greatest(F.col("lo") - F.col("centre"), F.col("centre") - F.col("hi"),
                                               F.lit(0.0)).alias("gap")))

    def search(batches):
        """Expand one group after another over its annuli, nearest first."""
        grp, state = None, None

        def answers():
            q, best = state["ids"], state["best"]
            rows = [(int(q[i]), int(v), int(s)) for i in range(len(q)) for s, v in best[i]]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)],
                                              names=["query_id", "vec_id", "score"])

        for b in batches:
            for row in b.to_pylist():
                if row["grp"] != grp:
                    if state:
                        yield answers()
                    grp = row["grp"]
                    points = opened(q["vec"] for q in row["queries"])
                    state = {"ids": np.array([q["id"] for q in row["queries"]]), "vecs": points,
                             "far": _distances(_asked(points), centres),
                             "norm2": (points ** 2).sum(1),
                             "radius": np.array([q["radius"] for q in row["queries"]]),
                             "best": [[] for _ in row["queries"]]}
                far = state["far"][:, row["pivot"]]
                bound = np.maximum(row["lo"] - far, far - row["hi"]) - SLACK * (1 + far)
                live = np.flatnonzero(bound <= state["radius"])
                if not len(live):
                    continue
                ids = np.frombuffer(row["ids"], np.int64)
                scores = _scores(state["vecs"][live], opened([row["vecs"]]))
                for i, line in zip(live, scores):
                    other = ids != state["ids"][i]
                    own, line = ids[other], line[other]
                    top = _best(line, own, k)
                    best = sorted([*state["best"][i], *zip(line[top].tolist(), own[top].tolist())],
                                  key=lambda x: (-x[0], x[1]))[:k]
                    state["best"][i] = best
                    if len(best) == k:
                        reached = math.sqrt(max(0.0, state["norm2"][i] + norm2 - 2 * best[-1][0]))
                        state["radius"][i] = min(state["radius"][i], reached)
        if state:
            yield answers()

    found = (plan.join(blocks.drop("queries"), "block").join(groups.select("grp", "queries"), "grp")
             .select("grp", "gap", "pivot", "lo", "hi", "ids", "vecs", "queries")
             .repartition("grp").sortWithinPartitions("grp", "gap")
             .mapInArrow(search, RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
