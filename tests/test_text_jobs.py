import pytest

from tideflow.plans import text as T

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("line_tokens", T.LINE_TOKENS_SQL),
    ("dataset_word_count", T.DATASET_WORD_COUNT_SQL),
    ("file_word_count", T.FILE_WORD_COUNT_SQL),
    ("window_word_count", T.WINDOW_WORD_COUNT_SQL),
    ("text_file_scan", T.TEXT_FILE_SCAN_SQL),
    ("dataset_overwrite", T.DATASET_OVERWRITE_SQL),
    ("dataset_append", T.DATASET_APPEND_SQL),
    ("dataset_exclusive_create", T.DATASET_EXCLUSIVE_CREATE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    assert_same(getattr(T, name)(spark, folder), folder, sql)


def test_tokenizers_on_edge_lines(spark):
    from tideflow.functions.tokens import split_tokens, whitespace_tokens, word_tokens
    lines = ["", " a b", "a b!", "!!", "café x_1", "a\x0bb\tc", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, s STRING")
    got = {r["i"]: (r["ws"], r["w"], r["sp"]) for r in df.select(
        "i", whitespace_tokens("s").alias("ws"), word_tokens("s").alias("w"),
        split_tokens("s").alias("sp")).collect()}
    assert got[0] == ([], [], [""])
    assert got[1] == (["a", "b"], ["a", "b"], ["", "a", "b"])
    assert got[2] == (["a", "b!"], ["a", "b"], ["a", "b"])
    assert got[3] == (["!!"], [], [])
    assert got[4] == (["café", "x_1"], ["caf", "x_1"], ["caf", "x_1"])
    assert got[5] == (["a\x0bb", "c"], ["a", "b", "c"], ["a", "b", "c"])
    assert got[6] == ([], [], [])


def test_exclusive_create_refuses_existing_and_missing(spark):
    steps = {r["step"]: r for r in T.dataset_exclusive_create(spark, tables("sf0.001")).collect()}
    assert steps["create"]["ok"] and steps["create"]["rows"] > 0
    assert not steps["create_again"]["ok"] and "ALREADY_EXISTS" in steps["create_again"]["error"]
    assert steps["read_after_refused_create"]["rows"] == steps["create"]["rows"]
    assert not steps["read_missing"]["ok"] and "NOT_FOUND" in steps["read_missing"]["error"]


def test_written_word_counts_are_sorted_per_file(spark, scratch):
    import glob
    import os
    out = os.path.join(scratch, "wc")
    T.file_word_count(spark, tables("sf0.001"), output=out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert parts
    for p in parts:
        with open(p, encoding="utf-8", newline="") as fh:
            words = [line.rsplit("\t", 1)[0] for line in fh.read().split("\n") if line]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inbox_word_count_equals_plain_python(spark, scale):
    import re
    from collections import Counter

    import pyarrow.parquet as pq

    folder = tables(scale)
    rows = pq.read_table(f"{folder}/inbox_files.parquet").to_pylist()
    prefix = "file:/landing/inbox/"
    latest = {}
    for r in rows:
        rest = r["path"][len(prefix):] if r["path"].startswith(prefix) else None
        if rest is None or "/" in rest or rest.startswith((".", "_")):
            continue
        if r["path"] not in latest or r["modificationTime"] > latest[r["path"]]["modificationTime"]:
            latest[r["path"]] = r
    want = Counter()
    for r in latest.values():
        want.update(re.findall(r"[^ \t\n\r\f]+", r["content"].decode("utf-8", "replace")))
    got = {r["word"]: r["count"] for r in T.inbox_word_count(spark, folder).collect()}
    assert got == dict(want)
