"""Join plans equal the general matcher on random short sequences, odd values included."""

import random

import pytest
from pyspark.sql import functions as F

from tideflow.operators.matcher import match_many
from tideflow.plans import sequences as S

from oracle import rows_of_spark

VALUES = ["a1", "a2", "b1", "b2", "c1", "-", "d3", None, "", " a", "A1", "B2", "é1"]


def _events(spark, seed, streams=40, longest=30):
    rnd = random.Random(seed)
    rows, eid = [], 0
    for s in range(streams):
        n = rnd.randint(0, longest)
        positions = rnd.sample(range(3 * longest), n)
        for pos in positions:
            eid += 1
            rows.append((eid, f"s{s}", pos, None, rnd.choice(VALUES)))
    return spark.createDataFrame(rows, "event_id BIGINT, stream STRING, pos BIGINT, ts TIMESTAMP, value STRING")


@pytest.mark.parametrize("seed", [7, 11])
@pytest.mark.parametrize("chunk_span", [4, 1 << 18])
def test_plans_equal_matcher(spark, seed, chunk_span):
    events = _events(spark, seed).cache()
    catalogue = S.pattern_catalogue()
    found = match_many(events, catalogue, ["stream"], ["pos"], S.CAPTURE).cache()
    steps = {ch: S.starts_with(ch) for ch in "abc"}
    from tideflow.operators import patterns as P
    ranked = P.rank_steps(events, "stream", "pos", steps, S.CAPTURE, chunk_span=chunk_span)
    plans = {
        "next_pair": P.next_event(ranked, "a", "b"),
        "first_followed_pair": P.first_followed(ranked, "a", "b"),
        "followed_chain_aba": P.followed_chain(ranked, "a", "b", "a"),
        "not_next_singles": P.not_next(ranked, "a", "b"),
        "not_next_optional_tail": P.not_next_optional_next(ranked, "a", "b", "a"),
        "not_followed_between": P.not_followed_between(ranked, "a", "b", "c"),
        "consecutive_next_runs": P.next_then_consecutive(ranked, "a", "b"),
        "consecutive_followed_runs": P.followed_then_consecutive(ranked, "a", "b"),
        "b_twice_after_a": P.followed_times(ranked, "a", "b", 2, 2),
        "times_range_runs": P.followed_times(ranked, "a", "b", 2, 4),
        "greedy_times_before_b": P.greedy_times_then(ranked, "a", "b", 1, 3),
        "until_closed_runs": P.followed_loop_until(ranked, "a", "b", "c"),
        "skip_past_last_runs": P.followed_loop_until_skip_past_last(ranked, "a", "b"),
        "group_twice": P.group_times_two(ranked, "a", "b"),
    }
    assert set(plans) == set(catalogue)
    for name, plan in plans.items():
        want = rows_of_spark(found.where(F.col("pattern") == name).select(
            "stream", F.col("pos").alias("positions"), F.col("event_id").alias("event_ids"),
            F.array_join("value", " ").alias("rendered")))
        assert rows_of_spark(P.render_matches(plan)) == want, name
    found.unpersist()
    events.unpersist()
