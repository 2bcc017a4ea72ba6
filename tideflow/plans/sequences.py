"""Pattern jobs over keyed event sequences (``seq_events``).

Each stream is ordered by ``pos``. Step ``A`` means the value starts with
``a``, ``B`` with ``b`` and ``C`` with ``c`` (case-sensitive; null, empty and
space-led values match nothing). Every job returns one row per match:
``stream, positions, event_ids, rendered``, captures in capture order.

The ``*_SQL`` constants state the same results as plain SQL over the input
table (window functions and correlated conditions, no ordinal joins); the tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators import patterns as P
from tideflow.operators.matcher import match_many
from tideflow.operators.pattern_spec import Pattern, PatternError
from tideflow.sources.tables import read_table

CAPTURE = ["pos", "event_id", "value"]


def starts_with(letter: str):
    """Step predicate: the value starts with ``letter`` (null never matches)."""
    return F.coalesce(F.col("value").startswith(letter), F.lit(False))


def ranked_sequences(df: DataFrame, letters: str = "abc") -> DataFrame:
    """Rank ``seq_events`` rows per stream and flag the letter steps."""
    steps = {ch: starts_with(ch) for ch in letters}
    return P.rank_steps(df, "stream", "pos", steps, CAPTURE)


def _ranked(spark: SparkSession, folder: str, letters: str = "abc") -> DataFrame:
    return ranked_sequences(read_table(spark, folder, "seq_events"), letters)


def next_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Each A event whose very next event is B."""
    return P.render_matches(P.next_event(_ranked(spark, folder, "ab"), "a", "b"))


def first_followed_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Each A event with the first B event after it."""
    return P.render_matches(P.first_followed(_ranked(spark, folder, "ab"), "a", "b"))


def followed_chain_aba(spark: SparkSession, folder: str) -> DataFrame:
    """An A, the first B after it, and the first A after that B."""
    return P.render_matches(P.followed_chain(_ranked(spark, folder, "ab"), "a", "b", "a"))


def any_followed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every A with every later B of its stream."""
    return P.render_matches(P.any_followed(_ranked(spark, folder, "ab"), "a", "b"))


def not_next_singles(spark: SparkSession, folder: str) -> DataFrame:
    """A events whose next event exists and is not B."""
    return P.render_matches(P.not_next(_ranked(spark, folder, "ab"), "a", "b"))


def not_next_optional_tail(spark: SparkSession, folder: str) -> DataFrame:
    """``A, not next B, next A optional``: every A alone, and A with a directly following A."""
    return P.render_matches(P.not_next_optional_next(_ranked(spark, folder, "ab"), "a", "b", "a"))


def not_followed_between(spark: SparkSession, folder: str) -> DataFrame:
    """An A and the first C after it, with no B in between."""
    return P.render_matches(P.not_followed_between(_ranked(spark, folder, "abc"), "a", "b", "c"))


def next_run_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """``A, next B one or more``: every prefix of the B events from the adjacent one on."""
    return P.render_matches(P.next_then_loop(_ranked(spark, folder, "ab"), "a", "b"))


def consecutive_next_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``A, next B one or more, consecutive``."""
    return P.render_matches(P.next_then_consecutive(_ranked(spark, folder, "ab"), "a", "b"))


def consecutive_followed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``A, followed by B one or more, consecutive``."""
    return P.render_matches(P.followed_then_consecutive(_ranked(spark, folder, "ab"), "a", "b"))


def b_twice_after_a(spark: SparkSession, folder: str) -> DataFrame:
    """``A, followed by B times 2``."""
    return P.render_matches(P.followed_times(_ranked(spark, folder, "ab"), "a", "b", 2, 2))


def times_range_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``A, followed by B times 2 to 4``: one match per run length."""
    return P.render_matches(P.followed_times(_ranked(spark, folder, "ab"), "a", "b", 2, 4))


def greedy_times_before_b(spark: SparkSession, folder: str) -> DataFrame:
    """``A times 1 to 3 greedy, followed by B``."""
    return P.render_matches(P.greedy_times_then(_ranked(spark, folder, "ab"), "a", "b", 1, 3))


def until_closed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """``A, followed by B one or more until C``."""
    return P.render_matches(P.followed_loop_until(_ranked(spark, folder, "abc"), "a", "b", "c"))


def skip_past_last_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The until-closed pattern under skip-past-last-event: no two matches overlap."""
    return P.render_matches(P.followed_loop_until_skip_past_last(_ranked(spark, folder, "ab"), "a", "b"))


def group_twice(spark: SparkSession, folder: str) -> DataFrame:
    """``(A, followed by B times 2) times 2``, captures merged by step name."""
    return P.render_matches(P.group_times_two(_ranked(spark, folder, "ab"), "a", "b"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the table ``seq_events``.

_BASE = """
WITH e AS (
  SELECT stream, pos, event_id, value,
         coalesce(starts_with(value, 'a'), false) AS is_a,
         coalesce(starts_with(value, 'b'), false) AS is_b,
         coalesce(starts_with(value, 'c'), false) AS is_c
  FROM seq_events
),
f AS (
  SELECT *,
         lead(pos) OVER w AS next_pos,
         min(CASE WHEN is_a THEN pos END) OVER fw AS next_a,
         min(CASE WHEN is_b THEN pos END) OVER fw AS next_b,
         min(CASE WHEN is_c THEN pos END) OVER fw AS next_c
  FROM e
  WINDOW w AS (PARTITION BY stream ORDER BY pos),
         fw AS (PARTITION BY stream ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)"""


def _pair_select(x: str, y: str) -> str:
    return (f"SELECT {x}.stream, [{x}.pos, {y}.pos] AS positions, "
            f"[{x}.event_id, {y}.event_id] AS event_ids, {x}.value || ' ' || {y}.value AS rendered")


NEXT_PAIR_SQL = _BASE + f"""
{_pair_select('x', 'y')}
FROM f x JOIN e y ON y.stream = x.stream AND y.pos = x.next_pos
WHERE x.is_a AND y.is_b
"""

FIRST_FOLLOWED_PAIR_SQL = _BASE + f"""
{_pair_select('x', 'y')}
FROM f x JOIN e y ON y.stream = x.stream AND y.pos = x.next_b
WHERE x.is_a
"""

FOLLOWED_CHAIN_ABA_SQL = _BASE + """
SELECT x.stream, [x.pos, y.pos, z.pos] AS positions,
       [x.event_id, y.event_id, z.event_id] AS event_ids,
       x.value || ' ' || y.value || ' ' || z.value AS rendered
FROM f x JOIN f y ON y.stream = x.stream AND y.pos = x.next_b
         JOIN e z ON z.stream = y.stream AND z.pos = y.next_a
WHERE x.is_a
"""

ANY_FOLLOWED_PAIRS_SQL = _BASE + f"""
{_pair_select('x', 'y')}
FROM e x JOIN e y ON y.stream = x.stream AND y.pos > x.pos AND y.is_b
WHERE x.is_a
"""

NOT_NEXT_SINGLES_SQL = _BASE + """
SELECT x.stream, [x.pos] AS positions, [x.event_id] AS event_ids, x.value AS rendered
FROM f x JOIN e n ON n.stream = x.stream AND n.pos = x.next_pos
WHERE x.is_a AND NOT n.is_b
"""

NOT_NEXT_OPTIONAL_TAIL_SQL = _BASE + f"""
SELECT x.stream, [x.pos] AS positions, [x.event_id] AS event_ids, x.value AS rendered
FROM e x WHERE x.is_a
UNION ALL
{_pair_select('x', 'y')}
FROM f x JOIN e y ON y.stream = x.stream AND y.pos = x.next_pos
WHERE x.is_a AND y.is_a
"""

NOT_FOLLOWED_BETWEEN_SQL = _BASE + f"""
{_pair_select('x', 'z')}
FROM f x JOIN e z ON z.stream = x.stream AND z.pos = x.next_c
WHERE x.is_a
  AND NOT EXISTS (SELECT 1 FROM e b WHERE b.stream = x.stream AND b.is_b
                  AND b.pos > x.pos AND b.pos < z.pos)
"""

_RUN_CTES = """
, runs AS (
  SELECT x.stream, x.pos, x.event_id, x.value,
         list(b.pos ORDER BY b.pos) AS bp,
         list(b.event_id ORDER BY b.pos) AS be,
         list(b.value ORDER BY b.pos) AS bv
  FROM x JOIN e b ON b.stream = x.stream AND b.is_b AND b.pos >= x.lo AND b.pos <= x.hi
  {extra_join}
  GROUP BY x.stream, x.pos, x.event_id, x.value
),
k AS (SELECT *, unnest(range({min_k}, least(len(bp), {max_k}) + 1)) AS k FROM runs),
m AS (
  SELECT stream,
         list_concat([pos], list_slice(bp, 1, k)) AS positions,
         list_concat([event_id], list_slice(be, 1, k)) AS event_ids,
         array_to_string(list_concat([value], list_slice(bv, 1, k)), ' ') AS rendered,
         pos AS first_pos, bp[k] AS last_pos
  FROM k
)"""

_RUN_SELECT = """
SELECT stream, positions, event_ids, rendered FROM m
"""

_NO_GAP = """
  WHERE NOT EXISTS (SELECT 1 FROM e n WHERE n.stream = x.stream AND NOT n.is_b
                    AND n.pos > x.lo AND n.pos < b.pos)"""

_BIG = "9223372036854775807"


def _runs_sql(x_cte: str, min_k: int = 1, max_k: int = 1 << 30, no_gap: bool = False,
              final: str = _RUN_SELECT) -> str:
    ctes = _RUN_CTES.format(min_k=min_k, max_k=max_k, extra_join=_NO_GAP if no_gap else "")
    return _BASE + ",\nx AS (" + x_cte + ")" + ctes + final


_NEXT_B_ADJACENT = f"""
  SELECT a.stream, a.pos, a.event_id, a.value, a.next_pos AS lo, {_BIG} AS hi
  FROM f a JOIN e n ON n.stream = a.stream AND n.pos = a.next_pos
  WHERE a.is_a AND n.is_b"""

_FIRST_B_AFTER = f"""
  SELECT a.stream, a.pos, a.event_id, a.value, a.next_b AS lo, {_BIG} AS hi
  FROM f a WHERE a.is_a AND a.next_b IS NOT NULL"""

_UNTIL_C = f"""
  SELECT a.stream, a.pos, a.event_id, a.value, a.next_b AS lo,
         coalesce(y.next_c - 1, {_BIG}) AS hi
  FROM f a JOIN f y ON y.stream = a.stream AND y.pos = a.next_b
  WHERE a.is_a"""

NEXT_RUN_PREFIXES_SQL = _runs_sql(_NEXT_B_ADJACENT)

CONSECUTIVE_NEXT_RUNS_SQL = _runs_sql(_NEXT_B_ADJACENT, no_gap=True)

CONSECUTIVE_FOLLOWED_RUNS_SQL = _runs_sql(_FIRST_B_AFTER, no_gap=True)

B_TWICE_AFTER_A_SQL = _runs_sql(_FIRST_B_AFTER, min_k=2, max_k=2)

TIMES_RANGE_RUNS_SQL = _runs_sql(_FIRST_B_AFTER, min_k=2, max_k=4)

UNTIL_CLOSED_RUNS_SQL = _runs_sql(_UNTIL_C)

# Skip-past-last as stated: repeatedly take the match that completes first
# (smallest last pos, then smallest first pos) and drop every match that began
# at or before its last event.
SKIP_PAST_LAST_RUNS_SQL = _runs_sql(_UNTIL_C, final="""
, numbered AS (SELECT row_number() OVER () AS mid, * FROM m),
nxt AS (
  SELECT a.mid, arg_min(b.mid, [b.last_pos, b.first_pos]) AS next_mid
  FROM numbered a JOIN numbered b ON b.stream = a.stream AND b.first_pos > a.last_pos
  GROUP BY a.mid
),
start AS (SELECT arg_min(mid, [last_pos, first_pos]) AS mid FROM numbered GROUP BY stream),
chain(mid) AS (
  SELECT mid FROM start
  UNION ALL
  SELECT nxt.next_mid FROM chain JOIN nxt ON nxt.mid = chain.mid
)
SELECT n.stream, n.positions, n.event_ids, n.rendered FROM chain JOIN numbered n USING (mid)
""").replace("WITH e AS", "WITH RECURSIVE e AS", 1)

GREEDY_TIMES_BEFORE_B_SQL = _BASE + """,
aa AS (
  SELECT stream, pos, event_id, value, next_a, next_b,
         lag(pos, 1) OVER w AS p1, lag(event_id, 1) OVER w AS e1, lag(value, 1) OVER w AS v1,
         lag(pos, 2) OVER w AS p2, lag(event_id, 2) OVER w AS e2, lag(value, 2) OVER w AS v2
  FROM f WHERE is_a
  WINDOW w AS (PARTITION BY stream ORDER BY pos)
),
ends AS (
  SELECT aa.*, y.pos AS yp, y.event_id AS ye, y.value AS yv
  FROM aa JOIN e y ON y.stream = aa.stream AND y.pos = aa.next_b
  WHERE aa.next_a IS NULL OR aa.next_a > aa.next_b
)
SELECT stream, [pos, yp] AS positions, [event_id, ye] AS event_ids, value || ' ' || yv AS rendered
FROM ends
UNION ALL
SELECT stream, [p1, pos, yp], [e1, event_id, ye], v1 || ' ' || value || ' ' || yv
FROM ends WHERE p1 IS NOT NULL
UNION ALL
SELECT stream, [p2, p1, pos, yp], [e2, e1, event_id, ye], v2 || ' ' || v1 || ' ' || value || ' ' || yv
FROM ends WHERE p2 IS NOT NULL
"""

GROUP_TWICE_SQL = _BASE + """
SELECT x1.stream,
       [x1.pos, x2.pos, y1.pos, y1b.pos, y2.pos, y2b.pos] AS positions,
       [x1.event_id, x2.event_id, y1.event_id, y1b.event_id, y2.event_id, y2b.event_id] AS event_ids,
       concat_ws(' ', x1.value, x2.value, y1.value, y1b.value, y2.value, y2b.value) AS rendered
FROM f x1
JOIN f y1 ON y1.stream = x1.stream AND y1.pos = x1.next_b
JOIN f y1b ON y1b.stream = x1.stream AND y1b.pos = y1.next_b
JOIN f x2 ON x2.stream = x1.stream AND x2.pos = y1b.next_a
JOIN f y2 ON y2.stream = x1.stream AND y2.pos = x2.next_b
JOIN f y2b ON y2b.stream = x1.stream AND y2b.pos = y2.next_b
WHERE x1.is_a
"""


# ---------------------------------------------------------------------------
# Patterns of any shape through the general matcher.


def pattern_catalogue() -> dict:
    """Named patterns over the letter steps, covering every contiguity, quantifier and skip rule."""

    a, b, c = starts_with("a"), starts_with("b"), starts_with("c")
    return {
        "next_pair": Pattern.begin("a", a).next("b", b),
        "first_followed_pair": Pattern.begin("a", a).followed_by("b", b),
        "followed_chain_aba": Pattern.begin("a", a).followed_by("b", b).followed_by("a2", a),
        "not_next_singles": Pattern.begin("a", a).not_next("b", b),
        "not_next_optional_tail": Pattern.begin("a", a).not_next("b", b).next("a2", a).optional(),
        "not_followed_between": Pattern.begin("a", a).not_followed_by("b", b).followed_by("c", c),
        "consecutive_next_runs": Pattern.begin("a", a).next("b", b).one_or_more().consecutive(),
        "consecutive_followed_runs": Pattern.begin("a", a).followed_by("b", b).one_or_more().consecutive(),
        "b_twice_after_a": Pattern.begin("a", a).followed_by("b", b).times(2),
        "times_range_runs": Pattern.begin("a", a).followed_by("b", b).times(2, 4),
        "greedy_times_before_b": Pattern.begin("a", a).times(1, 3).greedy().followed_by("b", b),
        "until_closed_runs": Pattern.begin("a", a).followed_by("b", b).one_or_more().until(c),
        "skip_past_last_runs": Pattern.begin("a", a).followed_by("b", b).one_or_more().until(c)
        .skip_past_last(),
        "group_twice": Pattern.repeat(Pattern.begin("a", a).followed_by("b", b).times(2), 2),
    }


def pattern_match_any(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue pattern matched per stream by the general matcher, in one pass.

    One row per match: ``pattern, stream, positions, event_ids, rendered``.
    Each pattern's rows equal the job of the same name, which uses join plans.
    """

    events = read_table(spark, folder, "seq_events")
    found = match_many(events, pattern_catalogue(), ["stream"], ["pos"], CAPTURE)
    return found.select("pattern", "stream", F.col("pos").alias("positions"),
                        F.col("event_id").alias("event_ids"), F.array_join("value", " ").alias("rendered"))


def pattern_descriptions() -> dict:
    """Candidate pattern descriptions, valid and invalid, built lazily so errors can be reported."""

    a, b, c = starts_with("a"), starts_with("b"), starts_with("c")
    return {
        "ends_not_followed_by": lambda: Pattern.begin("a", a).not_followed_by("b", b),
        "until_without_loop": lambda: Pattern.begin("a", a).not_followed_by("b", b).until(c),
        "begins_negative": lambda: Pattern().not_next("b", b),
        "empty_repeat": lambda: Pattern.begin("a", a).times(0),
        "consecutive_without_loop": lambda: Pattern.begin("a", a).followed_by("b", b).consecutive(),
        "followed_by": lambda: Pattern.begin("a", a).followed_by("b", b),
        "until_loop": lambda: Pattern.begin("a", a).followed_by("b", b).one_or_more().until(c),
        "not_followed_then": lambda: Pattern.begin("a", a).not_followed_by("b", b).followed_by("c", c),
    }


def pattern_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate description checked; valid ones are matched over ``seq_events``.

    One row per description: ``pattern, valid, error, matches`` (matches is null
    for rejected descriptions).
    """

    checked, valid = [], {}
    for name, build in pattern_descriptions().items():
        try:
            valid[name] = build().validated()
            checked.append((name, True, None))
        except PatternError as exc:
            checked.append((name, False, str(exc)))
    verdicts = spark.createDataFrame(checked, "pattern STRING, valid BOOLEAN, error STRING")
    events = read_table(spark, folder, "seq_events")
    counts = match_many(events, valid, ["stream"], ["pos"], ["pos"]).groupBy("pattern").agg(
        F.count(F.lit(1)).alias("matches"))
    return verdicts.join(counts, "pattern", "left").select(
        "pattern", "valid", "error",
        F.when(F.col("valid"), F.coalesce(F.col("matches"), F.lit(0))).alias("matches"))


# ---------------------------------------------------------------------------
# Time-bounded patterns in event-time order, matched in parallel segments.

TIMED_BOUND_SECONDS = {"a_then_b": 600.0, "a_next_b_then_c": 1800.0, "a_loop_b_until_c": 900.0}


def timed_pattern_catalogue() -> dict:
    """Patterns with an event-time bound, over the letter steps."""

    a, b, c = starts_with("a"), starts_with("b"), starts_with("c")
    return {
        "a_then_b": Pattern.begin("a", a).followed_by("b", b).within(TIMED_BOUND_SECONDS["a_then_b"]),
        "a_next_b_then_c": Pattern.begin("a", a).next("b", b).followed_by("c", c)
        .within(TIMED_BOUND_SECONDS["a_next_b_then_c"]),
        "a_loop_b_until_c": Pattern.begin("a", a).followed_by("b", b).one_or_more().until(c)
        .within(TIMED_BOUND_SECONDS["a_loop_b_until_c"]),
    }


def timed_pattern_matches(spark: SparkSession, folder: str, segment_seconds: float | None = None) -> DataFrame:
    """Time-bounded patterns per stream in event-time order ``(ts, pos)``.

    Each stream's timeline is cut into segments that are matched by separate
    tasks (each also sees the first bound's worth of the next segment), so a
    stream holding a large share of the events is not matched by one task.
    One row per match: ``pattern, stream, positions, event_ids, rendered``.
    """

    events = read_table(spark, folder, "seq_events")
    found = match_many(events, timed_pattern_catalogue(), ["stream"], ["ts", "pos"], CAPTURE,
                       time_col="ts", segment_seconds=segment_seconds)
    return found.select("pattern", "stream", F.col("pos").alias("positions"),
                        F.col("event_id").alias("event_ids"), F.array_join("value", " ").alias("rendered"))


# The catalogue run by pattern_match_any, stated as the union of each pattern's SQL.
_CATALOGUE_SQL = {
    "next_pair": NEXT_PAIR_SQL,
    "first_followed_pair": FIRST_FOLLOWED_PAIR_SQL,
    "followed_chain_aba": FOLLOWED_CHAIN_ABA_SQL,
    "not_next_singles": NOT_NEXT_SINGLES_SQL,
    "not_next_optional_tail": NOT_NEXT_OPTIONAL_TAIL_SQL,
    "not_followed_between": NOT_FOLLOWED_BETWEEN_SQL,
    "consecutive_next_runs": CONSECUTIVE_NEXT_RUNS_SQL,
    "consecutive_followed_runs": CONSECUTIVE_FOLLOWED_RUNS_SQL,
    "b_twice_after_a": B_TWICE_AFTER_A_SQL,
    "times_range_runs": TIMES_RANGE_RUNS_SQL,
    "greedy_times_before_b": GREEDY_TIMES_BEFORE_B_SQL,
    "until_closed_runs": UNTIL_CLOSED_RUNS_SQL,
    "skip_past_last_runs": SKIP_PAST_LAST_RUNS_SQL,
    "group_twice": GROUP_TWICE_SQL,
}

PATTERN_MATCH_ANY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS pattern, stream, positions, event_ids, rendered FROM ({sql})"
    for name, sql in _CATALOGUE_SQL.items())

# timed_pattern_matches as SQL: row numbers in (ts, pos) order per stream, the
# same step tests, and each match kept while its span fits the bound.
_TIMED_BASE = """
WITH e AS (
  SELECT stream, pos, event_id, value, ts,
         row_number() OVER (PARTITION BY stream ORDER BY ts, pos) AS rn,
         coalesce(starts_with(value, 'a'), false) AS is_a,
         coalesce(starts_with(value, 'b'), false) AS is_b,
         coalesce(starts_with(value, 'c'), false) AS is_c
  FROM seq_events
),
f AS (
  SELECT *,
         min(CASE WHEN is_b THEN rn END) OVER fw AS next_b,
         min(CASE WHEN is_c THEN rn END) OVER fw AS next_c
  FROM e
  WINDOW fw AS (PARTITION BY stream ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)"""

TIMED_PATTERN_MATCHES_SQL = _TIMED_BASE + f""",
ab AS (
  SELECT 'a_then_b' AS pattern, x.stream, [x.pos, y.pos] AS positions, [x.event_id, y.event_id] AS event_ids,
         x.value || ' ' || y.value AS rendered
  FROM f x JOIN f y ON y.stream = x.stream AND y.rn = x.next_b
  WHERE x.is_a AND y.ts - x.ts <= INTERVAL {int(TIMED_BOUND_SECONDS["a_then_b"])} SECOND
),
abc AS (
  SELECT 'a_next_b_then_c' AS pattern, x.stream, [x.pos, y.pos, z.pos] AS positions,
         [x.event_id, y.event_id, z.event_id] AS event_ids,
         x.value || ' ' || y.value || ' ' || z.value AS rendered
  FROM f x JOIN f y ON y.stream = x.stream AND y.rn = x.rn + 1
           JOIN f z ON z.stream = x.stream AND z.rn = y.next_c
  WHERE x.is_a AND y.is_b AND z.ts - x.ts <= INTERVAL {int(TIMED_BOUND_SECONDS["a_next_b_then_c"])} SECOND
),
loops AS (
  SELECT x.stream, x.pos, x.event_id, x.value,
         list(b.pos ORDER BY b.rn) AS bp, list(b.event_id ORDER BY b.rn) AS be, list(b.value ORDER BY b.rn) AS bv
  FROM f x JOIN f y ON y.stream = x.stream AND y.rn = x.next_b
           JOIN f b ON b.stream = x.stream AND b.is_b AND b.rn >= y.rn
                   AND (y.next_c IS NULL OR b.rn < y.next_c)
                   AND b.ts - x.ts <= INTERVAL {int(TIMED_BOUND_SECONDS["a_loop_b_until_c"])} SECOND
  WHERE x.is_a
  GROUP BY x.stream, x.pos, x.event_id, x.value
),
lk AS (SELECT *, unnest(range(1, len(bp) + 1)) AS k FROM loops)
SELECT * FROM ab
UNION ALL SELECT * FROM abc
UNION ALL
SELECT 'a_loop_b_until_c', stream, list_concat([pos], list_slice(bp, 1, k)),
       list_concat([event_id], list_slice(be, 1, k)),
       array_to_string(list_concat([value], list_slice(bv, 1, k)), ' ')
FROM lk
"""

# pattern_spec_validation as SQL: the verdict on each description, and for the
# valid ones the number of matches their SQL finds.
PATTERN_SPEC_VALIDATION_SQL = f"""
SELECT 'ends_not_followed_by' AS pattern, false AS valid,
       'a pattern cannot end with a ''not followed by'' step' AS error, CAST(NULL AS BIGINT) AS matches
UNION ALL SELECT 'until_without_loop', false, 'step ''b'': ''until'' needs a looping step', NULL
UNION ALL SELECT 'begins_negative', false, 'a pattern cannot begin with a negative step', NULL
UNION ALL SELECT 'empty_repeat', false, 'invalid repeat range 0..0', NULL
UNION ALL SELECT 'consecutive_without_loop', false, 'step ''b'': ''consecutive'' needs a looping step', NULL
UNION ALL SELECT 'followed_by', true, NULL, (SELECT count(*) FROM ({FIRST_FOLLOWED_PAIR_SQL}))
UNION ALL SELECT 'until_loop', true, NULL, (SELECT count(*) FROM ({UNTIL_CLOSED_RUNS_SQL}))
UNION ALL SELECT 'not_followed_then', true, NULL, (SELECT count(*) FROM ({NOT_FOLLOWED_BETWEEN_SQL}))
"""
