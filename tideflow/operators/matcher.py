"""Finding all matches of any :class:`~tideflow.operators.pattern_spec.Pattern`, per key.

This is the general path for patterns of any shape; the fixed shapes in
:mod:`tideflow.operators.patterns` have join plans that spread even one key's
events over many tasks. Here, matching one key is sequential by nature: the
rows are hash-partitioned by key, sorted by key and order, and streamed through
``mapInPandas``. Memory holds the live partial matches of the current key, not
its events, so a key larger than a task's memory still streams through. With
``partition_by=[]`` all rows form one sequence and run in one task.

Predicates are evaluated in the JVM into one boolean array per row; Python sees
only keys, order, those flags and the captured columns.

Matching rules:

* every event that satisfies the first step starts a candidate, and matches
  may share events;
* ``next`` takes the very next event, ``followed_by`` the first matching event
  (candidates never skip a matching event), ``followed_by_any`` every matching
  event;
* inside a loop, non-matching events are skipped unless the loop is
  ``consecutive``; every permitted loop length is a match;
* ``until`` closes a loop that has taken an event, without capturing the
  closing event; an event matching both the loop and ``until`` closes it;
* ``greedy`` on a loop makes a candidate that waits for the next step die on
  meeting another loop event, even when the loop is full;
* ``not_next`` looks at one event (a pattern ending with it needs a following
  event); ``not_followed_by`` guards the gap before the next positive step, and
  an event matching both the negation and that step kills the candidate;
* an optional step may be bypassed, and bypassing it also drops a negative
  step right before it;
* ``skip_past_last`` keeps the first match to complete (smallest last event,
  then first event) and drops candidates and matches that began at or before
  its last event;
* captures are listed by step name, in the order names first appear in the
  pattern, each name's events in event order (repeated groups merge).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideflow.session import ship_package
from tideflow.operators.pattern_spec import (
    ANY, NOT_FOLLOWED_BY, NOT_NEXT, RELAXED, START, STRICT, Pattern, PatternError, validate)


@dataclass(frozen=True)
class _Positive:
    name: str
    pred: int
    entry: str
    low: int
    high: int | None
    optional: bool
    consecutive: bool
    greedy: bool
    until: int | None
    not_next: int | None
    not_followed: int | None


@dataclass(frozen=True)
class Compiled:
    steps: tuple[_Positive, ...]
    end_not_next: int | None
    predicates: tuple[Column, ...]
    names: tuple[str, ...]
    skip_past_last: bool
    within_us: int | None = None


def compile_pattern(pattern: Pattern) -> Compiled:
    """Fold negative steps into guards on the following positive step and number the predicates."""
    validate(pattern)
    if pattern.steps[0].optional:
        raise PatternError("the first step cannot be optional")
    preds: list[Column] = []

    def index(c: Column) -> int:
        preds.append(c)
        return len(preds) - 1

    steps: list[_Positive] = []
    guard_next = guard_followed = None
    names: list[str] = []
    for s in pattern.steps:
        if s.contiguity == NOT_NEXT:
            guard_next = index(s.predicate)
            continue
        if s.contiguity == NOT_FOLLOWED_BY:
            guard_followed = index(s.predicate)
            continue
        if s.name not in names:
            names.append(s.name)
        steps.append(_Positive(
            s.name, index(s.predicate), s.contiguity, s.low, s.high, s.optional, s.consecutive, s.greedy,
            index(s.until) if s.until is not None else None, guard_next, guard_followed))
        guard_next = guard_followed = None
    within = None if pattern.within_seconds is None else int(round(pattern.within_seconds * 1_000_000))
    return Compiled(tuple(steps), guard_next, tuple(preds), tuple(names),
                    pattern.skip == "skip_past_last", within)


# A partial match: (step, taken in step, captures, fresh, last positive step taken, first event,
# first event time). Captures are (step index, event index, payload) triples in event order.


class Matcher:
    """Incremental matching over one ordered sequence: feed events, collect completed matches."""

    def __init__(self, c: Compiled):
        self.c = c
        self.states: list[tuple] = []
        self.first_times: dict[int, int | None] = {}

    def _advance(self, i, k, caps, first, new_states, done):
        steps, n_steps = self.c.steps, len(self.c.steps)
        st = steps[i]
        if st.high is None or k < st.high:
            new_states.append((i, k, caps, True, i, first))
        if k < st.low:
            return
        j = i + 1
        while True:
            if j == n_steps:
                if self.c.end_not_next is not None:
                    new_states.append((n_steps, 0, caps, True, i, first))
                else:
                    done.append(caps)
                return
            new_states.append((j, 0, caps, True, i, first))
            if not steps[j].optional:
                return
            j += 1

    def feed(self, t: int, f: Sequence[bool], payload=None, time_us: int | None = None) -> list[tuple]:
        """Process event ``t`` with predicate flags ``f``; return the matches it completes.

        With a ``within`` bound, ``time_us`` is the event time: candidates that
        began more than ``within`` earlier are dropped before the event is seen.
        """
        c, steps, n_steps = self.c, self.c.steps, len(self.c.steps)
        new_states: list[tuple] = []
        done: list[tuple] = []
        states = self.states
        if c.within_us is not None and time_us is not None:
            limit = time_us - c.within_us
            states = [st_ for st_ in states if self.first_times.get(st_[5], time_us) >= limit]
            self.first_times[t] = time_us
        for (i, k, caps, fresh, last_step, first) in states:
            if i == n_steps:
                if not f[c.end_not_next]:
                    done.append(caps)
                continue
            st = steps[i]
            hit = f[st.pred]
            take = caps + ((i, t, payload),)
            if k == 0:
                if st.not_next is not None and fresh and f[st.not_next]:
                    continue
                if st.not_followed is not None and f[st.not_followed]:
                    continue
                prev = steps[last_step]
                if prev.greedy and (prev.high is None or prev.high > 1) and f[prev.pred]:
                    continue
                if st.entry == STRICT:
                    if fresh and hit:
                        self._advance(i, 1, take, first, new_states, done)
                elif st.entry == RELAXED:
                    if hit:
                        self._advance(i, 1, take, first, new_states, done)
                    else:
                        new_states.append((i, 0, caps, False, last_step, first))
                elif st.entry == ANY:
                    if hit:
                        self._advance(i, 1, take, first, new_states, done)
                    new_states.append((i, 0, caps, False, last_step, first))
            else:
                if st.until is not None and f[st.until]:
                    continue
                if hit:
                    self._advance(i, k + 1, take, first, new_states, done)
                elif not st.consecutive:
                    new_states.append((i, k, caps, False, last_step, first))
        if f[steps[0].pred]:
            self._advance(0, 1, ((0, t, payload),), t, new_states, done)
        if c.within_us is not None and time_us is not None:
            live = {st_[5] for st_ in new_states}
            self.first_times = {e: ft for e, ft in self.first_times.items() if e in live}
        if c.skip_past_last and done:
            pending = sorted(done, key=lambda m: (m[-1][1], m[0][1], [x[1] for x in m]))
            kept = []
            while pending:
                pick = pending[0]
                kept.append(pick)
                end = pick[-1][1]
                pending = [m for m in pending[1:] if m[0][1] > end]
                new_states = [st_ for st_ in new_states if st_[5] > end]
            done = kept
        self.states = new_states
        return done


def run_sequence(c: Compiled, flags: Sequence[Sequence[bool]]) -> list[tuple]:
    """All matches over one ordered sequence, in completion order, as capture triples."""
    m = Matcher(c)
    out: list[tuple] = []
    for t, f in enumerate(flags):
        out.extend(m.feed(t, f))
    return out


def merged_order(c: Compiled, caps: tuple) -> list[tuple]:
    """Captures as (step name, event index, payload), grouped by step name in pattern order."""
    by_name: dict[str, list[tuple]] = {n: [] for n in c.names}
    for step, t, payload in caps:
        by_name[c.steps[step].name].append((t, payload))
    return [(n, t, p) for n in c.names for t, p in by_name[n]]


def match(df: DataFrame, pattern: Pattern, partition_by: Sequence[str], order_by: Sequence[str],
          capture: Sequence[str]) -> DataFrame:
    """All matches of ``pattern``: the key columns, ``steps`` and one array per captured column.

    ``order_by`` must be unique within a key. Pass ``partition_by=[]`` to match
    over the whole input as one sequence.
    """
    return match_many(df, {"": pattern}, partition_by, order_by, capture).drop("pattern")


def match_many(df: DataFrame, patterns: dict[str, Pattern], partition_by: Sequence[str],
               order_by: Sequence[str], capture: Sequence[str], time_col: str | None = None,
               segment_seconds: float | None = None) -> DataFrame:
    """Matches of several named patterns in one pass: one shuffle and one sort for all of them.

    Output: ``pattern``, the key columns, ``steps`` and one array per captured column.

    With ``time_col`` (a timestamp that is also the first ``order_by`` column)
    and a ``within`` bound on every pattern (and no skip-past-last), each key's
    timeline is cut into segments of ``segment_seconds`` (default 32 times the
    largest bound). A segment also receives the first ``within`` of the next
    one and keeps only matches that start inside it, so a hot key is matched
    by many tasks and every match is still found exactly once. Events without
    a time are left out in that mode.
    """
    ship_package(df.sparkSession)
    compiled = {name: compile_pattern(p) for name, p in patterns.items()}
    keys, order, capture = list(partition_by), list(order_by), list(capture)
    segmented = (time_col is not None and all(c.within_us is not None and not c.skip_past_last
                                               for c in compiled.values()))
    if segmented and (not order or order[0] != time_col):
        raise PatternError("segmented matching needs the time column as the first order column")
    preds, offsets = [], {}
    for name, c in compiled.items():
        offsets[name] = (len(preds), len(preds) + len(c.predicates))
        preds.extend(c.predicates)
    flags = F.array(*[F.coalesce(p, F.lit(False)) for p in preds]).alias("_flags")
    slim = df.select(*keys, *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                     *[F.col(x).alias(f"_c_{x}") for x in capture], flags,
                     (F.unix_micros(time_col) if time_col else F.lit(None).cast("long")).alias("_t"))
    groups = list(keys)
    segment_us = 0
    if segmented:
        widest = max(c.within_us for c in compiled.values())
        segment_us = int(segment_seconds * 1_000_000) if segment_seconds else 32 * widest
        # Events without a time cannot be placed on the timeline and are left out.
        slim = slim.where(F.col("_t").isNotNull())
        seg = F.floor(F.col("_t") / F.lit(segment_us)).cast("long")
        head = F.col("_t") - seg * F.lit(segment_us) < F.lit(widest)
        slim = slim.withColumn("_seg", F.explode(F.when(head, F.array(seg, seg - 1)).otherwise(F.array(seg))))
        groups.append("_seg")
    sort = groups + [f"_o{i}" for i in range(len(order))]
    staged = (slim.repartition(*groups) if groups else slim.repartition(1)).sortWithinPartitions(*sort)
    out_schema = T.StructType(
        [T.StructField("pattern", T.StringType(), True)]
        + [T.StructField(k, df.schema[k].dataType, True) for k in keys]
        + [T.StructField("steps", T.ArrayType(T.StringType()), True)]
        + [T.StructField(x, T.ArrayType(df.schema[x].dataType), True) for x in capture])
    cap_cols = [f"_c_{x}" for x in capture]
    shipped = {name: replace(c, predicates=()) for name, c in compiled.items()}
    n_keys, n_cap = len(keys), len(capture)

    def rows_of(name: str, key: tuple, matches: list[tuple]) -> list[list]:
        rows = []
        for caps in matches:
            if segmented:
                first_t = caps[0][2][-1]
                if not key[-1] * segment_us <= first_t < (key[-1] + 1) * segment_us:
                    continue
            ordered = merged_order(shipped[name], caps)
            row = [name] + list(key[:n_keys]) + [[n for n, _, _ in ordered]]
            row += [[p[j] for _, _, p in ordered] for j in range(n_cap)]
            rows.append(row)
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, matchers, t = None, None, 0
        for batch in batches:
            key_vals = list(zip(*[batch[k] for k in groups])) if groups else [()] * len(batch)
            cap_vals = list(zip(*[batch[x] for x in cap_cols], batch["_t"]))
            rows: list[list] = []
            for kv, fl, cv in zip(key_vals, batch["_flags"], cap_vals):
                if matchers is None or kv != current:
                    current, t = kv, 0
                    matchers = {name: Matcher(c) for name, c in shipped.items()}
                bits = [bool(x) for x in fl]
                time_us = None if cv[-1] is None or pd.isna(cv[-1]) else int(cv[-1])
                for name, m in matchers.items():
                    lo, hi = offsets[name]
                    rows.extend(rows_of(name, kv, m.feed(t, bits[lo:hi], cv, time_us)))
                t += 1
            yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return staged.mapInPandas(run, out_schema)


__all__ = ["ANY", "RELAXED", "START", "STRICT", "NOT_NEXT", "NOT_FOLLOWED_BY", "Compiled", "Matcher",
           "compile_pattern", "match", "match_many", "merged_order", "run_sequence"]
