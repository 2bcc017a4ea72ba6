"""The three tokenizers against plain-Python definitions, on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tideflow.functions.tokens import split_tokens, whitespace_tokens, word_tokens

ALPHABET = list("ab_Z09 \t\n\r\x0b\x0c!,.-'\"") + ["é", "ß", "ﬁ", "Ж", "美", " "]


def split_on_non_word_runs(s: str) -> list[str]:
    """Split on runs of characters outside [A-Za-z0-9_], dropping trailing empty pieces;
    text without any separator comes back whole."""
    if not re.search(r"[^A-Za-z0-9_]", s):
        return [s]
    parts = re.split(r"[^A-Za-z0-9_]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=50, max_size=120))
def test_tokenizers_match_definitions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    rows = df.select("i", whitespace_tokens("t").alias("ws"), word_tokens("t").alias("w"),
                     split_tokens("t").alias("sp")).collect()
    for r in rows:
        t = texts[r["i"]]
        assert r["ws"] == re.findall(r"[^ \t\n\r\f]+", t), t
        assert r["w"] == re.findall(r"[A-Za-z0-9_]+", t), t
        assert r["sp"] == split_on_non_word_runs(t), t
