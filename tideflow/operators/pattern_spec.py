"""Describing event-sequence patterns: named steps with predicates, contiguity and quantifiers.

A pattern is built step by step and is immutable::

    p = (Pattern.begin("a", starts("a"))
         .followed_by("b", starts("b")).one_or_more().until(starts("c")))

Each step has a ``Column`` predicate, evaluated in the JVM, and:

* how its first event relates to the previous captured event: ``next``
  (the very next event), ``followed_by`` (the first matching event later on) or
  ``followed_by_any`` (every matching event later on);
* negative steps ``not_next`` (the next event must not match) and
  ``not_followed_by`` (no matching event before the next positive step);
* a quantifier: ``times(n)``, ``times(m, n)``, ``one_or_more()``, ``optional()``;
* loop modifiers: ``consecutive()`` (no gaps inside the loop), ``greedy()``
  (a candidate waiting for the next step dies on meeting another loop event)
  and ``until(pred)`` (an event matching ``pred`` closes a started loop and is
  not captured).

``group(sub_pattern, times)`` repeats a whole sub-pattern; captures are merged
by step name. ``skip_past_last()`` makes matches of one key non-overlapping.
``within(seconds)`` bounds a match's span in event time, which also bounds the
matcher's state and lets one key's sequence be matched in parallel segments.

:func:`validate` (or ``Pattern.validated()``) rejects descriptions that cannot
be matched; the matcher validates every pattern it compiles.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column

STRICT = "next"
RELAXED = "followed_by"
ANY = "followed_by_any"
NOT_NEXT = "not_next"
NOT_FOLLOWED_BY = "not_followed_by"
START = "begin"


class PatternError(ValueError):
    """A pattern description that cannot be matched."""


@dataclass(frozen=True)
class Step:
    name: str
    predicate: Column
    contiguity: str
    low: int = 1
    high: int | None = 1
    optional: bool = False
    consecutive: bool = False
    greedy: bool = False
    until: Column | None = None

    @property
    def negative(self) -> bool:
        return self.contiguity in (NOT_NEXT, NOT_FOLLOWED_BY)

    @property
    def loops(self) -> bool:
        return self.high is None or self.high > 1


@dataclass(frozen=True)
class Pattern:
    steps: tuple[Step, ...] = ()
    skip: str = "no_skip"
    within_seconds: float | None = None

    # -- building ---------------------------------------------------------
    @staticmethod
    def begin(name: str, predicate: Column) -> Pattern:
        return Pattern((Step(name, predicate, START),))

    def _add(self, name: str, predicate: Column, contiguity: str) -> Pattern:
        return replace(self, steps=self.steps + (Step(name, predicate, contiguity),))

    def next(self, name: str, predicate: Column) -> Pattern:
        return self._add(name, predicate, STRICT)

    def followed_by(self, name: str, predicate: Column) -> Pattern:
        return self._add(name, predicate, RELAXED)

    def followed_by_any(self, name: str, predicate: Column) -> Pattern:
        return self._add(name, predicate, ANY)

    def not_next(self, name: str, predicate: Column) -> Pattern:
        return self._add(name, predicate, NOT_NEXT)

    def not_followed_by(self, name: str, predicate: Column) -> Pattern:
        return self._add(name, predicate, NOT_FOLLOWED_BY)

    def _last(self, **changes) -> Pattern:
        if not self.steps:
            raise PatternError("a pattern must begin with a step")
        return replace(self, steps=self.steps[:-1] + (replace(self.steps[-1], **changes),))

    def times(self, low: int, high: int | None = -1) -> Pattern:
        """Exactly ``low`` repeats, or from ``low`` to ``high`` (``None``: unbounded)."""
        high = low if high == -1 else high
        if low < 1 or (high is not None and high < low):
            raise PatternError(f"invalid repeat range {low}..{high}")
        return self._last(low=low, high=high)

    def one_or_more(self) -> Pattern:
        return self._last(low=1, high=None)

    def optional(self) -> Pattern:
        return self._last(optional=True)

    def consecutive(self) -> Pattern:
        return self._last(consecutive=True)

    def greedy(self) -> Pattern:
        return self._last(greedy=True)

    def until(self, predicate: Column) -> Pattern:
        return self._last(until=predicate)

    def skip_past_last(self) -> Pattern:
        return replace(self, skip="skip_past_last")

    def within(self, seconds: float) -> Pattern:
        """A match must end at most ``seconds`` after its first event (in event time)."""
        if seconds <= 0:
            raise PatternError("'within' needs a positive duration")
        return replace(self, within_seconds=seconds)

    def group(self, sub: Pattern, times: int, contiguity: str = RELAXED) -> Pattern:
        """Append ``sub`` repeated ``times`` times; each round's first step joins with ``contiguity``."""
        if times < 1:
            raise PatternError("a group must repeat a fixed, positive number of times")
        out = self
        for _ in range(times):
            first = replace(sub.steps[0], contiguity=contiguity if out.steps else START)
            out = replace(out, steps=out.steps + (first,) + sub.steps[1:])
        return out

    @staticmethod
    def repeat(sub: Pattern, times: int) -> Pattern:
        """A pattern that is ``sub`` repeated ``times`` times, rounds joined by ``followed_by``."""
        return Pattern().group(sub, times)

    # -- checking ---------------------------------------------------------
    def validated(self) -> Pattern:
        validate(self)
        return self


def validate(pattern: Pattern) -> None:
    """Raise :class:`PatternError` for descriptions that cannot be matched."""
    steps = pattern.steps
    if not steps:
        raise PatternError("a pattern needs at least one step")
    if steps[0].negative:
        raise PatternError("a pattern cannot begin with a negative step")
    for i, s in enumerate(steps):
        if i > 0 and s.contiguity == START:
            raise PatternError(f"step '{s.name}': only the first step may begin a pattern")
        if s.until is not None and not s.loops:
            raise PatternError(f"step '{s.name}': 'until' needs a looping step")
        if s.negative and (s.loops or s.optional or s.until is not None or s.consecutive):
            raise PatternError(f"step '{s.name}': a negative step cannot be quantified")
        if s.consecutive and not s.loops:
            raise PatternError(f"step '{s.name}': 'consecutive' needs a looping step")
        if s.negative and i > 0 and steps[i - 1].negative:
            raise PatternError(f"step '{s.name}': two negative steps cannot follow each other")
    if steps[-1].contiguity == NOT_FOLLOWED_BY:
        raise PatternError("a pattern cannot end with a 'not followed by' step")
    if pattern.skip not in ("no_skip", "skip_past_last"):
        raise PatternError(f"unknown skip strategy '{pattern.skip}'")
    if all(s.optional or s.negative for s in steps):
        raise PatternError("a pattern must require at least one event")
