"""Dips against a plain search from row to row, on the ledger and on random amounts made up for the tests."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tablepaths import tables
from tideflow.operators import dips
from tideflow.operators.dips import find_dips
from tideflow.operators.ordering import sorted_with_index
from tideflow.plans import ledger


def _search(rows):
    """``rows`` of (key, order, value) in order: first, lowest and last row of each dip and its length."""
    found = []
    for _, group in groupby(rows, key=lambda r: r[0]):
        group, at = list(group), 0
        while at < len(group):
            low = at
            while low + 1 < len(group) and group[low + 1][2] < group[low][2]:
                low += 1
            end = low
            while end + 1 < len(group) and group[end + 1][2] > group[end][2]:
                end += 1
            if at < low < end:
                found.append((group[at], group[low], group[end], end - at + 1))
                at = end + 1
            else:
                at += 1
    return found


def _found(spark, rows, **kwargs):
    df = spark.createDataFrame(rows, "k STRING, n INT, v INT").repartition(3)
    return sorted((tuple(r["first"]), tuple(r["lowest"]), tuple(r["last"]), r["row_count"])
                  for r in find_dips(df, "k", ["n"], "v", **kwargs).collect())


def test_dips_that_touch(spark):
    values = [5, 3, 4, 2, 1, 6]
    got = _found(spark, [("a", i, v) for i, v in enumerate(values)])
    assert [[values[n] for n in range(f[1], e[1] + 1)] for f, _, e, _ in got] == [[5, 3, 4], [2, 1, 6]]


@pytest.mark.parametrize("chunk_span", [3, 7, 1 << 18])
def test_dips_equal_a_search_across_chunk_borders(spark, chunk_span):
    rng = random.Random(chunk_span)
    rows = [(k, n, rng.choice(values)) for k, values in (("a", [1, 2]), ("b", [1, 2, 3, 4]), ("c", range(50)), ("d", [7])) for n in range(90)]
    rows += [("e", 0, 1), ("z", 0, 2**31 - 1), ("z", 1, -2**31), ("z", 2, 2**31 - 1)]
    assert _found(spark, rows, chunk_span=chunk_span) == sorted(_search(rows))


def test_rows_without_a_key_are_one_key(spark):
    rows = [(k, i, v) for k in ("a", None) for i, v in enumerate([5, 3, 4, 2, 1, 6, 6, 2, 9])]
    df = spark.createDataFrame(rows, "k STRING, n INT, v INT").repartition(3)
    got = {k: sorted((r["first"]["n"], r["last"]["n"]) for r in find_dips(df, "k", ["n"], "v", chunk_span=4).where(F.col("first.k").eqNullSafe(k)).collect())
           for k in ("a", None)}
    assert got["a"] == got[None] == [(0, 2), (3, 5), (6, 8)]


def test_rows_are_sorted_once(spark, monkeypatch):
    sorts = []

    def noted(*args, in_order=False, **kwargs):
        sorts.append(not in_order)
        return sorted_with_index(*args, in_order=in_order, **kwargs)

    monkeypatch.setattr(dips, "sorted_with_index", noted)
    assert len(_found(spark, [("a", n, n % 3) for n in range(9)])) == 1
    assert sum(sorts) == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ledger_dips_equal_a_search(spark, scale):
    valid = duck(tables(scale)).execute(ledger._PARSED + "SELECT type, ts, file, line_no, amount FROM v").fetchall()
    rows = [(t, (ts.replace(tzinfo=None), f.encode(), n), a) for t, ts, f, n, a in valid]
    rows.sort(key=lambda r: (r[0].encode(), r[1]))
    want = [(f[0], f[1][1].decode(), f[1][2], f[1][0], f[2], low[1][0], low[2], e[1][0], e[2], n) for f, low, e, n in _search(rows)]
    got = [tuple(r) for r in ledger.amount_dip_recognize(spark, tables(scale)).collect()]
    assert got and sorted(got) == sorted(want)


def test_no_rows_no_dips(spark):
    assert find_dips(spark.createDataFrame([], "k STRING, n INT, v INT"), "k", ["n"], "v").count() == 0
