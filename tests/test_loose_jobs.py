import pytest

from tideflow.plans import loose as L

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("loose_map_to_rows", L.LOOSE_MAP_TO_ROWS_SQL),
    ("keyed_row_maps", L.KEYED_ROW_MAPS_SQL),
    ("keyed_row_filter", L.KEYED_ROW_FILTER_SQL),
    ("key_count", L.KEY_COUNT_SQL),
    ("key_count_changelog", L.KEY_COUNT_CHANGELOG_SQL),
    ("changelog_merge", L.CHANGELOG_MERGE_SQL),
    ("adjacent_row_recognize", L.ADJACENT_ROW_RECOGNIZE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    assert_same(getattr(L, name)(spark, folder), folder, sql)


def test_changelog_replays_to_counts(spark):
    folder = tables("sf0.001")
    changes = L.key_count_changelog(spark, folder)
    from tideflow.operators.changelog import apply_changelog
    once = apply_changelog(changes)
    twice = apply_changelog(changes, current=once)
    assert {r["key"]: r["cnt"] for r in once.collect()} == {r["key"]: r["cnt"] for r in twice.collect()}
    counts = {r["key"]: r["cnt"] for r in L.key_count(spark, folder).collect()}
    assert {r["key"]: r["cnt"] for r in once.collect()} == counts
