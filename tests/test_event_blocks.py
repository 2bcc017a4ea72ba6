"""Patterns whose matches grow much faster than the events: right across blocks, and joined without a large broadcast."""

import random

from tideflow.operators import patterns as P
from tideflow.plans import sequences as S


def _events(spark, streams=3, length=60, letters="abbc"):
    rnd = random.Random(5)
    rows = [(s * length + pos, f"s{s}", pos, None, (rnd.choice(letters) if pos else "a") + str(pos))
            for s in range(streams) for pos in range(length)]
    return rows, spark.createDataFrame(rows, "event_id BIGINT, stream STRING, pos BIGINT, ts TIMESTAMP, value STRING")


def _run_prefixes(rows):
    found = []
    for i, (_, stream, _, _, value) in enumerate(rows[:-1]):
        if value[0] == "a" and rows[i + 1][1] == stream and rows[i + 1][4][0] == "b":
            run = [rows[i]]
            for later in rows[i + 1:]:
                if later[1] == stream and later[4][0] == "b":
                    run.append(later)
                    found.append((stream, [r[2] for r in run], [r[0] for r in run], " ".join(r[4] for r in run)))
    return sorted(found)


def _exploded_under_broadcast(plan: str) -> bool:
    depth = None
    for line in plan.split("== Initial Plan ==")[0].split("\n"):
        indent = len(line) - len(line.lstrip(" :+-*"))
        if depth is not None and indent <= depth:
            depth = None
        if depth is None and "BroadcastExchange" in line:
            depth = indent
        elif depth is not None and "Generate explode" in line:
            return True
    return False


def test_run_prefixes_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(P, "RUN_BLOCK", 8)
    monkeypatch.setattr(P, "RUN_STARTS", 4)
    rows, events = _events(spark)
    found = P.render_matches(P.next_then_loop(S.ranked_sequences(events, "ab"), "a", "b")).collect()
    assert sorted(map(tuple, found)) == _run_prefixes(rows)


def test_run_prefixes_broadcast_no_exploded_rows(spark):
    _, events = _events(spark, streams=1, length=600, letters="b")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20k")  # below the b events, above the few starts of runs
    try:
        found = P.render_matches(P.next_then_loop(S.ranked_sequences(events, "ab"), "a", "b"))
        assert len(found.collect()) == 599
    finally:
        spark.conf.set(name, before)
    assert not _exploded_under_broadcast(found._jdf.queryExecution().executedPlan().toString())
