"""Join plans and the general matcher agree on every catalogue pattern."""

import pytest
from pyspark.sql import functions as F

from tideflow.plans import sequences as S

from tablepaths import tables
from oracle import rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matcher_equals_join_plans(spark, scale):
    folder = tables(scale)
    found = S.pattern_match_any(spark, folder).cache()
    for name in S.pattern_catalogue():
        got = rows_of_spark(found.where(F.col("pattern") == name).drop("pattern"))
        want = rows_of_spark(getattr(S, name)(spark, folder))
        assert got == want, name
    found.unpersist()


def test_validation_reports_each_description(spark):
    rows = {r["pattern"]: r for r in S.pattern_spec_validation(spark, tables("sf0.001")).collect()}
    assert not rows["ends_not_followed_by"]["valid"]
    assert "not followed by" in rows["ends_not_followed_by"]["error"]
    assert not rows["until_without_loop"]["valid"] and "until" in rows["until_without_loop"]["error"]
    assert rows["followed_by"]["valid"] and rows["followed_by"]["matches"] > 0
    assert rows["until_loop"]["matches"] == S.until_closed_runs(spark, tables("sf0.001")).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timed_segments_equal_bounded_single_sequence(spark, scale):
    from tideflow.operators.matcher import match_many
    from tideflow.sources.tables import read_table

    folder = tables(scale)
    got = rows_of_spark(S.timed_pattern_matches(spark, folder, segment_seconds=3600.0))
    # Whole streams as one segment each, same bounds.
    events = read_table(spark, folder, "seq_events")
    one = match_many(events, S.timed_pattern_catalogue(), ["stream"], ["ts", "pos"], S.CAPTURE,
                     time_col="ts", segment_seconds=10.0 ** 9)
    want = rows_of_spark(one.select("pattern", "stream", F.col("pos").alias("positions"),
                                    F.col("event_id").alias("event_ids"),
                                    F.array_join("value", " ").alias("rendered")))
    assert got == want and sum(got.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_catalogue_equals_union_of_sql(spark, scale):
    from oracle import assert_same

    assert set(S.pattern_catalogue()) == set(S._CATALOGUE_SQL)
    assert_same(S.pattern_match_any(spark, tables(scale)), tables(scale), S.PATTERN_MATCH_ANY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_timed_matches_equal_sql(spark, scale):
    from oracle import assert_same

    assert_same(S.timed_pattern_matches(spark, tables(scale)), tables(scale), S.TIMED_PATTERN_MATCHES_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_validation_equals_sql(spark, scale):
    from oracle import assert_same

    assert_same(S.pattern_spec_validation(spark, tables(scale)), tables(scale), S.PATTERN_SPEC_VALIDATION_SQL)
