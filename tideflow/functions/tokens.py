"""Tokenizers as JVM-side column expressions.

* ``whitespace_tokens``: maximal runs of characters other than space, tab, LF,
  CR and form feed. Punctuation, case and other white space (such as vertical
  tab) stay inside tokens; there are no empty tokens.
* ``word_tokens``: maximal runs of ASCII letters, digits and underscore; any
  other character, including non-ASCII letters, separates tokens.
* ``split_tokens``: ``word_tokens`` preceded by one empty token when the text is
  empty, or starts with a separator and contains a word character. This is how
  splitting on runs of non-word characters behaves when only trailing empty
  pieces are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters of the white-space tokenizer: space, tab, LF, CR, FF.
WHITESPACE_TOKEN = "[^ \\t\\n\\r\\f]+"
# A word character: ASCII letter, digit or underscore.
WORD_CHAR = "A-Za-z0-9_"
WORD_TOKEN = f"[{WORD_CHAR}]+"
LEADING_EMPTY = f"(?s)^[^{WORD_CHAR}].*[{WORD_CHAR}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    t = _col(text)
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(t, F.lit(WHITESPACE_TOKEN), 0))


def word_tokens(text) -> Column:
    t = _col(text)
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(t, F.lit(WORD_TOKEN), 0))


def split_tokens(text) -> Column:
    t = _col(text)
    words = word_tokens(t)
    lead = (t == F.lit("")) | t.rlike(LEADING_EMPTY)
    return F.when(F.coalesce(lead, F.lit(False)), F.array_prepend(words, F.lit(""))).otherwise(words)
