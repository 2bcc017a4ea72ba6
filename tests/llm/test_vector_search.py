"""Vector searches against comparing every query with every vector."""

import math

import numpy as np
from pyspark.sql import functions as F

from tideflow.llm import pivot_search, projection_forest

ODD = [(5001, None), (5002, []), (5003, [float("nan")] * 8), (5004, [None] + [1.0] * 7), (5005, [0.0] * 8), (None, [1.0] * 8)]


def _vectors(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(600, 8)), 1)
    x[100:160] = x[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return x, spark.createDataFrame(rows + rows[:3] + ODD, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def test_top_k_is_exact_with_ties_to_smaller_ids(spark):
    x, table = _vectors(spark)
    z = np.floor(x * 256).astype(int)
    z = {**dict(enumerate(z)), 5005: np.zeros(8, int)}
    got = {}
    for r in pivot_search.top_k(table, F.col("vec_id") % 20 == 0, 4, block_rows=64).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {q: sorted(((int(v), int(z[q] @ z[v])) for v in z if v != q), key=lambda p: (-p[1], p[0]))[:4]
            for q in z if q % 20 == 0}
    assert got == want


def test_forest_finds_the_nearest(spark):
    x, table = _vectors(spark)
    got = projection_forest.nearest(table, F.col("vec_id") % 20 == 0, 4).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = {(q, int(v)) for q in range(0, 600, 20)
            for v in np.lexsort((np.arange(600), -np.round(np.where(np.arange(600) == q, -9, unit @ unit[q]), 12)))[:4]}
    assert len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want) and len(got) == len(want)
    assert all(math.isclose(r["score"], float(unit[r["query_id"]] @ unit[r["vec_id"]]), abs_tol=1e-12) for r in got)


def test_trees_split_rows_with_many_copies():
    rng = np.random.default_rng(3)
    for share in (300, 600):
        rows = rng.normal(size=(900, 8))
        rows[:share] = rows[0]
        for seed in range(40):
            tree = projection_forest.Tree(rows, 64, np.random.default_rng(seed))
            assert np.bincount(tree.leaf_of(rows[share:])).max() <= 64


def test_searches_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    assert pivot_search.top_k(table, F.lit(True), 3).count() == 0
    assert projection_forest.nearest(table, F.lit(True), 3).count() == 0
