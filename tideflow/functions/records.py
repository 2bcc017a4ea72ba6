"""Typing loose name-to-text maps and rendering rows as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as an optional '-' and ASCII decimal digits, nothing else.
INTEGER_TEXT = "^-?[0-9]+\\z"
# A non-negative integer written with ASCII decimal digits only.
DIGITS_TEXT = "^[0-9]+\\z"
# Epoch milliseconds beyond this magnitude do not fit a timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entry(fields, name: str) -> Column:
    """The map entry ``name``, null when it is missing."""
    return F.try_element_at(_col(fields), F.lit(name))


def typed_integer(text, type_name: str = "bigint", pattern: str = INTEGER_TEXT) -> Column:
    """Strict integer parsing: an optional '-' and digits that fit the type, else null."""
    t = _col(text)
    return F.when(F.coalesce(t.rlike(pattern), F.lit(False)), t.try_cast(type_name))


def millis_timestamp(millis) -> Column:
    """Epoch milliseconds as a timestamp; null when null or out of range."""
    m = _col(millis)
    return F.when(F.abs(m) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def render_fields(*pairs: tuple[str, Column]) -> Column:
    """A row as ``{name=value, name=value}``, with ``null`` for null values."""
    parts = []
    for i, (name, value) in enumerate(pairs):
        prefix = ("{" if i == 0 else ", ") + name + "="
        parts.append(F.lit(prefix))
        parts.append(F.coalesce(value.cast("string"), F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def fields_map(*pairs: tuple[str, Column]) -> Column:
    """Columns as a name-to-text map, in the given order."""
    args = []
    for name, value in pairs:
        args += [F.lit(name), value.cast("string")]
    return F.create_map(*args)
