import pytest

from tideflow.plans import sequences as S

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("next_pair", S.NEXT_PAIR_SQL),
    ("first_followed_pair", S.FIRST_FOLLOWED_PAIR_SQL),
    ("followed_chain_aba", S.FOLLOWED_CHAIN_ABA_SQL),
    ("any_followed_pairs", S.ANY_FOLLOWED_PAIRS_SQL),
    ("not_next_singles", S.NOT_NEXT_SINGLES_SQL),
    ("not_next_optional_tail", S.NOT_NEXT_OPTIONAL_TAIL_SQL),
    ("not_followed_between", S.NOT_FOLLOWED_BETWEEN_SQL),
    ("next_run_prefixes", S.NEXT_RUN_PREFIXES_SQL),
    ("consecutive_next_runs", S.CONSECUTIVE_NEXT_RUNS_SQL),
    ("consecutive_followed_runs", S.CONSECUTIVE_FOLLOWED_RUNS_SQL),
    ("b_twice_after_a", S.B_TWICE_AFTER_A_SQL),
    ("times_range_runs", S.TIMES_RANGE_RUNS_SQL),
    ("greedy_times_before_b", S.GREEDY_TIMES_BEFORE_B_SQL),
    ("until_closed_runs", S.UNTIL_CLOSED_RUNS_SQL),
    ("skip_past_last_runs", S.SKIP_PAST_LAST_RUNS_SQL),
    ("group_twice", S.GROUP_TWICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    df = getattr(S, name)(spark, folder)
    assert_same(df, folder, sql)
