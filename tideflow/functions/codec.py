"""Byte codecs for record keys, values and cells, as column expressions.

Integers are 4-byte big-endian two's complement; text is UTF-8 and invalid
byte sequences decode to U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_from_bytes(b) -> Column:
    """A 4-byte big-endian signed int; null when the value is null or not 4 bytes."""
    b = _col(b)
    unsigned = F.conv(F.hex(b), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))


def int32_to_bytes(x) -> Column:
    """The 4-byte big-endian encoding of an int (null stays null)."""
    x = _col(x)
    return F.unhex(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))


def utf8_text(b) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.call_function("make_valid_utf8", _col(b).cast("string"))


def utf8_bytes(s) -> Column:
    """Text encoded as UTF-8 bytes."""
    return F.encode(_col(s), "UTF-8")
