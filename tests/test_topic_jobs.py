import pytest

from tideflow.plans import topics as T

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("record_decode", T.RECORD_DECODE_SQL),
    ("topic_partition_summary", T.TOPIC_PARTITION_SUMMARY_SQL),
    ("greeting_check", T.GREETING_CHECK_SQL),
    ("even_halves_sorted", T.EVEN_HALVES_SORTED_SQL),
    ("record_header_list", T.RECORD_HEADER_LIST_SQL),
    ("record_catalog_check", T.RECORD_CATALOG_CHECK_SQL),
    ("signal_late_flags", T.SIGNAL_LATE_FLAGS_SQL),
    ("signal_pair_alerts", T.SIGNAL_PAIR_ALERTS_SQL),
    ("running_word_count", T.RUNNING_WORD_COUNT_SQL),
    ("lines_publish", T.LINES_PUBLISH_SQL),
    ("routed_publish", T.ROUTED_PUBLISH_SQL),
    ("topic_route_forward", T.TOPIC_ROUTE_FORWARD_SQL),
    ("topic_archive", T.TOPIC_ARCHIVE_SQL),
    ("device_state_spans", T.DEVICE_STATE_SPANS_SQL),
    ("topic_cleanup", T.TOPIC_CLEANUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    assert_same(getattr(T, name)(spark, folder), folder, sql)


def test_int_codec_round_trip(spark):
    from pyspark.sql import functions as F
    from tideflow.functions.codec import int32_from_bytes, int32_to_bytes
    values = [0, 1, -1, 123, -5, 2 ** 31 - 1, -(2 ** 31), None]
    df = spark.createDataFrame([(v,) for v in values], "x INT")
    out = df.select("x", int32_to_bytes("x").alias("b")).select(
        "x", "b", int32_from_bytes("b").alias("y")).collect()
    for r in out:
        assert r["x"] == r["y"]
        if r["x"] is not None:
            assert bytes(r["b"]) == r["x"].to_bytes(4, "big", signed=True)
    assert df.select(int32_from_bytes(F.lit(b"\x00\x01")).alias("y")).first()["y"] is None


def test_second_cleanup_removes_nothing(spark):
    from tideflow.operators.cleanup import clean_topics
    from tideflow.sources.tables import read_table
    from pyspark.sql import functions as F
    records, catalog = (read_table(spark, tables("sf0.001"), t) for t in ("topic_records", "topic_catalog"))
    now = records.agg(F.max("timestamp")).first()[0]
    once = clean_topics(records, catalog, now).cache()
    assert 0 < once.count() == clean_topics(once, catalog, now).count() < records.count()


def test_deletion_marks_and_unlisted_topics(spark):
    import datetime as dt
    from tideflow.operators.cleanup import clean_topics
    t = dt.datetime(2026, 3, 2)
    rows = [("c", 0, 1, b"k", b"1", t), ("c", 0, 2, b"k", b"", t), ("c", 0, 3, b"gone", b"1", t), ("c", 0, 4, b"gone", None, t),
            ("c", 1, 1, b"k", b"1", t), ("c", 0, 5, None, b"x", t), ("d", 0, 1, b"k", b"old", t - dt.timedelta(milliseconds=6)),
            ("d", 0, 2, b"k", b"5 ms", t - dt.timedelta(milliseconds=5)), ("free", 0, 1, None, None, t - dt.timedelta(days=9))]
    records = spark.createDataFrame(rows * 2, "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP")
    catalog = spark.createDataFrame([("c", "compact", 5), ("d", "delete", 5)], "topic STRING, cleanup_policy STRING, retention_ms BIGINT")
    got = sorted((r.topic, r.partition, r.offset) for r in clean_topics(records, catalog).collect())
    assert got == [("c", 0, 2), ("c", 1, 1), ("d", 0, 2), ("free", 0, 1)]


def test_state_spans_cross_chunk_borders(spark):
    import random
    from itertools import groupby
    from tideflow.operators.spans import state_spans
    rng = random.Random(3)
    rows = [(k, n, rng.choice(states)) for k, states in ((None, "ab"), ("hot", "abc"), ("one", "a")) for n in range(60)]
    want = []
    for k in (None, "hot", "one"):
        runs = [list(g) for _, g in groupby((r for r in rows if r[0] == k), key=lambda r: r[2])]
        ends = [r[0][1] for r in runs[1:]] + [None]
        want += [(k, i, r[0][2], r[0][1], end, len(r)) for i, (r, end) in enumerate(zip(runs, ends))]
    df = spark.createDataFrame(rows, "k STRING, t INT, s STRING")
    for chunk_span in (4, 1000):
        got = [tuple(r) for r in state_spans(df, "k", ["t"], "s", chunk_span=chunk_span).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert state_spans(df.where("false"), "k", ["t"], "s").collect() == []
