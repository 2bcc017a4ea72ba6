"""The file inventory against a replay of the log event by event, also on random logs made up for the tests."""

import random

import pytest

from oracle import duck
from tablepaths import tables
from tideflow.operators.inventory import files_at_end
from tideflow.plans import files

EVENTS = "txid BIGINT, seq_in_tx INT, kind STRING, path STRING, owner STRING, src_path STRING, dst_path STRING, length BIGINT"


def _replay(events):
    tree = {}
    for _, _, kind, path, owner, src, dst, length in sorted(set(events), key=lambda e: e[:2]):
        if kind == "CREATE" and path is not None:
            tree[path] = owner, None
        elif kind == "RENAME" and src in tree and dst is not None and src != dst:
            tree[dst] = tree.pop(src)
        elif path in tree and kind == "UNLINK":
            del tree[path]
        elif path in tree and kind in ("CLOSE", "TRUNCATE") and length is not None:
            tree[path] = tree[path][0], length
        elif path in tree and kind == "METADATA" and owner is not None:
            tree[path] = owner, tree[path][1]
    return sorted((p, *f) for p, f in tree.items())


def _found(spark, events):
    return sorted(tuple(r) for r in files_at_end(spark.createDataFrame(events, EVENTS).repartition(3)).collect())


def _random_log(seed, paths, kinds, n=300):
    rng = random.Random(seed)
    path = lambda: rng.choice([*paths, None]) if rng.random() < 0.05 else rng.choice(paths)
    log = [(i // 3, i % 3, rng.choice(kinds), path(), rng.choice(["x", "y", None]), path(), path(), rng.choice([None, 1, 2, 3]))
           for i in range(n)]
    return log + rng.choices(log, k=20)


@pytest.mark.parametrize("seed, paths, kinds", [
    (1, "abc", ["CREATE", "RENAME", "RENAME", "UNLINK", "CLOSE", "METADATA"]),
    (2, "abcdefgh", ["CREATE", "RENAME", "RENAME", "RENAME", "RENAME", "TRUNCATE", "create", "APPEND"]),
    (3, [f"p{i}" for i in range(40)], ["CREATE", "RENAME", "UNLINK", "CLOSE", "METADATA", "TRUNCATE"]),
    (4, "ab", ["RENAME", "RENAME", "CREATE", "METADATA"]),
])
def test_random_logs_equal_a_replay(spark, seed, paths, kinds):
    log = _random_log(seed, list(paths), kinds)
    assert _found(spark, log) == _replay(log)


def test_long_rename_chains_take_few_rounds(spark):
    log = [(0, 0, "CREATE", "f0", "me", None, None, None), (0, 1, "CLOSE", "f0", None, None, None, 9)]
    log += [(i + 1, 0, "RENAME", None, None, f"f{i}", f"f{i + 1}", None) for i in range(500)]
    assert _found(spark, log) == [("f500", "me", 9)]
    assert _found(spark, log[2:]) == []
    assert _found(spark, log[:0]) == []


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_inventory_of_the_tables_equals_a_replay(spark, scale):
    events = duck(tables(scale)).execute(
        "SELECT txid, seq_in_tx, kind, path, owner, src_path, dst_path, length FROM fs_events").fetchall()
    got = sorted((tuple(r) for r in files.file_inventory_replay(spark, tables(scale)).collect()), key=repr)
    assert got and got == sorted(_replay(events), key=repr)
