"""The general matcher on the pattern cases: the 23-event and 7-event sample sequences."""

import pytest
from pyspark.sql import functions as F

from tideflow.operators.matcher import match
from tideflow.operators.pattern_spec import Pattern, PatternError

MAIN = "- a1 b1 b2 - a2 - b3 c1 - a3 - - c2 b4 b5 - b6 - c3 - b7 -".split()
SECOND = "a1 a2 a3 a4 c5 b6 b7".split()


def s(letter):
    return F.coalesce(F.col("value").startswith(letter), F.lit(False))


def cases():
    A, B, C = s("a"), s("b"), s("c")
    return {
        "next": (Pattern.begin("a", A).next("b", B), "a1 b1"),
        "followed_by": (Pattern.begin("a", A).followed_by("b", B), "a1 b1; a2 b3; a3 b4"),
        "followed_chain": (Pattern.begin("a", A).followed_by("b", B).followed_by("a2", A), "a1 b1 a2; a2 b3 a3"),
        "followed_by_any": (Pattern.begin("a", A).followed_by_any("b", B),
                            "a1 b1; a1 b2; a1 b3; a2 b3; a1 b4; a2 b4; a3 b4; a1 b5; a2 b5; a3 b5; "
                            "a1 b6; a2 b6; a3 b6; a1 b7; a2 b7; a3 b7"),
        "not_next": (Pattern.begin("a", A).not_next("b", B), "a2; a3"),
        "not_next_optional": (Pattern.begin("a", A).not_next("b", B).next("a2", A).optional(), "a1; a2; a3"),
        "not_followed_then": (Pattern.begin("a", A).not_followed_by("b", B).followed_by("c", C), "a3 c2"),
        "next_loop": (Pattern.begin("a", A).next("b", B).one_or_more(),
                      "a1 b1; a1 b1 b2; a1 b1 b2 b3; a1 b1 b2 b3 b4; a1 b1 b2 b3 b4 b5; "
                      "a1 b1 b2 b3 b4 b5 b6; a1 b1 b2 b3 b4 b5 b6 b7"),
        "next_consecutive": (Pattern.begin("a", A).next("b", B).one_or_more().consecutive(), "a1 b1; a1 b1 b2"),
        "times_range": (Pattern.begin("a", A).followed_by("b", B).times(2, 4),
                        "a1 b1 b2; a1 b1 b2 b3; a1 b1 b2 b3 b4; a2 b3 b4; a2 b3 b4 b5; a3 b4 b5; "
                        "a2 b3 b4 b5 b6; a3 b4 b5 b6; a3 b4 b5 b6 b7"),
        "times_range_greedy": (Pattern.begin("a", A).followed_by("b", B).times(2, 4).greedy(),
                               "a1 b1 b2; a1 b1 b2 b3; a1 b1 b2 b3 b4; a2 b3 b4; a2 b3 b4 b5; a3 b4 b5; "
                               "a2 b3 b4 b5 b6; a3 b4 b5 b6; a3 b4 b5 b6 b7"),
        "followed_consecutive": (Pattern.begin("a", A).followed_by("b", B).one_or_more().consecutive(),
                                 "a1 b1; a1 b1 b2; a2 b3; a3 b4; a3 b4 b5"),
        "until": (Pattern.begin("a", A).followed_by("b", B).one_or_more().until(C),
                  "a1 b1; a1 b1 b2; a1 b1 b2 b3; a2 b3; a3 b4; a3 b4 b5; a3 b4 b5 b6"),
        "until_greedy": (Pattern.begin("a", A).followed_by("b", B).one_or_more().greedy().until(C),
                         "a1 b1; a1 b1 b2; a1 b1 b2 b3; a2 b3; a3 b4; a3 b4 b5; a3 b4 b5 b6"),
        "until_skip_past_last": (Pattern.begin("a", A).followed_by("b", B).one_or_more().until(C).skip_past_last(),
                                 "a1 b1; a2 b3; a3 b4"),
        "group": (Pattern.repeat(Pattern.begin("a", A).followed_by("b", B).times(2), 2), "a1 a2 b1 b2 b3 b4"),
    }


def _run(spark, events, pattern):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(events)], "pos BIGINT, value STRING")
    out = match(df.withColumn("k", F.lit(1)), pattern, ["k"], ["pos"], ["pos", "value"]).collect()
    ordered = sorted(out, key=lambda r: (max(r["pos"]), min(r["pos"]), r["pos"]))
    return "; ".join(" ".join(r["value"]) for r in ordered)


NAMES = ["next", "followed_by", "followed_chain", "followed_by_any", "not_next", "not_next_optional",
         "not_followed_then", "next_loop", "next_consecutive", "times_range", "times_range_greedy",
         "followed_consecutive", "until", "until_greedy", "until_skip_past_last", "group"]


@pytest.mark.parametrize("name", NAMES)
def test_sample_sequence(spark, name):
    pattern, want = cases()[name]
    assert _run(spark, MAIN, pattern) == want


def test_greedy_loop_before_next_step(spark):
    A, B = s("a"), s("b")
    p = Pattern.begin("a", A).times(1, 3).greedy().followed_by("b", B)
    assert _run(spark, SECOND, p) == "a2 a3 a4 b6; a3 a4 b6; a4 b6"


def test_keyed_pairs_of_second_character(spark):
    # Values keyed by first character; pairs of values whose second character is 'a'.
    df = spark.createDataFrame([(i, v) for i, v in enumerate("xa1 ya1 xb2 xa3 x ya2 xa4".split())],
                               "pos BIGINT, value STRING")
    df = df.withColumn("k", F.substring("value", 1, 1))
    p = Pattern.begin("pair", F.substring("value", 2, 1) == "a").times(2)
    firsts = sorted(r["value"][0] for r in match(df, p, ["k"], ["pos"], ["value"]).collect())
    assert firsts == ["xa1", "xa3", "ya1"]


def test_rejects_invalid_patterns(spark):
    A, B, C = s("a"), s("b"), s("c")
    with pytest.raises(PatternError, match="not followed by"):
        Pattern.begin("a", A).not_followed_by("b", B).validated()
    with pytest.raises(PatternError, match="until"):
        Pattern.begin("a", A).not_followed_by("b", B).until(C).validated()


def test_open_choices(spark):
    A, B, C = s("a"), s("b"), s("c")
    # A trailing not-next needs a following event: the last event cannot match.
    assert _run(spark, ["-", "a1"], Pattern.begin("a", A).not_next("b", B)) == ""
    # An event matching both the negation and the next step: the negation wins.
    both = F.col("value").isin("x", "c1")
    p = Pattern.begin("a", A).not_followed_by("x", both).followed_by("c", C)
    assert _run(spark, ["a1", "c1", "c2"], p) == ""
    # An event matching both the loop and its until closes the loop without it.
    loop = Pattern.begin("a", A).followed_by("b", B | (F.col("value") == "bc")).one_or_more().until(
        F.col("value") == "bc")
    assert _run(spark, ["a1", "b1", "bc", "b2"], loop) == "a1 b1"
    # Matches may share events, and each permitted loop length is a match.
    assert _run(spark, ["a1", "a2", "b1"], Pattern.begin("a", A).followed_by("b", B)) == "a1 b1; a2 b1"


def test_skip_past_last_over_whole_input(spark):
    A, B = s("a"), s("b")
    df = spark.createDataFrame([(i, v) for i, v in enumerate("a1 a2 b1 a3 b2 b3".split())], "pos BIGINT, value STRING")
    p = Pattern.begin("a", A).followed_by("b", B).skip_past_last()
    out = sorted(" ".join(r["value"]) for r in match(df, p, [], ["pos"], ["value"]).collect())
    assert out == ["a1 b1", "a3 b2"]


@pytest.mark.parametrize("segment_seconds", [None, 5.0, 2.0])
def test_within_segments_equal_one_sequence(spark, segment_seconds):
    import datetime as dt
    import random

    from tideflow.operators.matcher import match_many
    A, B, C = s("a"), s("b"), s("c")
    rnd = random.Random(3)
    rows, t = [], dt.datetime(2000, 1, 1)
    for i in range(400):
        t = t + dt.timedelta(milliseconds=rnd.randint(1, 900))
        rows.append((i, "hot" if rnd.random() < 0.8 else "cold", t, rnd.choice(["a", "b", "c", "-"]) + str(i)))
    df = spark.createDataFrame(rows, "pos BIGINT, k STRING, ts TIMESTAMP, value STRING")
    bounds = {"ab": 1.5, "abc": 2.0, "loop": 1.0, "any": 0.8}
    plain = {
        "ab": Pattern.begin("a", A).followed_by("b", B),
        "abc": Pattern.begin("a", A).next("b", B).followed_by("c", C),
        "loop": Pattern.begin("a", A).followed_by("b", B).one_or_more().until(C),
        "any": Pattern.begin("a", A).followed_by_any("b", B),
    }
    bounded = {name: p.within(bounds[name]) for name, p in plain.items()}
    parts = match_many(df, bounded, ["k"], ["ts"], ["pos", "ts"], time_col="ts", segment_seconds=segment_seconds)
    got = sorted((r["pattern"], r["k"], tuple(r["pos"])) for r in parts.collect())
    # For these patterns a time bound only removes matches that span too long.
    whole = match_many(df, plain, ["k"], ["ts"], ["pos", "ts"]).collect()
    want = sorted((r["pattern"], r["k"], tuple(r["pos"])) for r in whole
                  if (max(r["ts"]) - min(r["ts"])).total_seconds() <= bounds[r["pattern"]])
    assert got == want
    assert len(got) > 0


def test_segmented_matching_leaves_out_events_without_time(spark):
    import datetime as dt

    from tideflow.operators.matcher import match_many
    A, B = s("a"), s("b")
    t0 = dt.datetime(2000, 1, 1)
    rows = [(0, "k", t0, "a0"), (1, "k", None, "b1"), (2, "k", t0 + dt.timedelta(seconds=1), "b2")]
    df = spark.createDataFrame(rows, "pos BIGINT, k STRING, ts TIMESTAMP, value STRING")
    out = match_many(df, {"ab": Pattern.begin("a", A).followed_by("b", B).within(5)}, ["k"], ["ts"], ["value"],
                     time_col="ts", segment_seconds=2.0).collect()
    assert [r["value"] for r in out] == [["a0", "b2"]]
