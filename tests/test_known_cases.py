"""Small cases with known results: keyed rows, row patterns, integers and greetings."""

import datetime as dt

from pyspark.sql import functions as F

from tideflow.functions.codec import int32_from_bytes, int32_to_bytes
from tideflow.functions.records import render_fields
from tideflow.operators.changelog import apply_changelog, count_changelog
from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.recognize import adjacent_pairs
from tideflow.plans.topics import greeting_text

KEYS = "a b c d e a c d f a e a".split()


def _keyed(spark):
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(KEYS)], "id BIGINT, key STRING")


def test_filter_and_render(spark):
    df = _keyed(spark)
    df.createOrReplaceTempView("keyed_rows")
    out = spark.sql("SELECT id, key FROM keyed_rows WHERE key = 'a'").select(
        "id", render_fields(("id", F.col("id")), ("key", F.col("key"))).alias("r"))
    assert sorted((r["id"], r["r"]) for r in out.collect()) == [
        (1, "{id=1, key=a}"), (6, "{id=6, key=a}"), (10, "{id=10, key=a}"), (12, "{id=12, key=a}")]


def test_count_changelog_of_keyed_rows(spark):
    changes = count_changelog(_keyed(spark), "key", "id").collect()
    ordered = sorted(changes, key=lambda r: (r["seq"], r["action"] == "INS"))
    text = " ".join(("+" if r["action"] == "INS" else "-") + r["key"] + str(r["cnt"]) for r in ordered)
    assert text == "+a1 +b1 +c1 +d1 +e1 -a1 +a2 -c1 +c2 -d1 +d2 +f1 -a2 +a3 -e1 +e2 -a3 +a4"
    final = {r["key"]: r["cnt"] for r in apply_changelog(count_changelog(_keyed(spark), "key", "id")).collect()}
    assert final == {"a": 4, "b": 1, "c": 2, "d": 2, "e": 2, "f": 1}


def test_null_key_is_grouped_but_not_counted(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "id BIGINT, key STRING")
    changes = sorted((r["seq"], r["action"], r["key"], r["cnt"]) for r in count_changelog(df, "key", "id").collect())
    assert changes == [(1, "INS", None, 0), (2, "INS", "a", 1)]


def test_adjacent_rows_within_each_type(spark):
    types = [1, 1, 1, 3, 3, 3, 1, 2, 3, 3, 1, 1]
    names = "a b b a c b b a a b b a".split()
    df = spark.createDataFrame([(t, n, ts + 1) for ts, (t, n) in enumerate(zip(types, names))],
                               "type INT, name STRING, ts BIGINT")
    got = adjacent_pairs(df, "type", "ts", F.col("name") == "a", F.col("name") == "b", ["type", "name", "ts"])
    assert sorted(tuple(r) for r in got.select("a_type", "b_type", "a_name", "b_name", "a_ts", "b_ts").collect()) \
        == [(1, 1, "a", "b", 1, 2), (3, 3, "a", "b", 9, 10)]


def test_keep_evens_sort_and_halve(spark):
    df = spark.createDataFrame([(x,) for x in [1, 7, 2, 8, 5, 3, 6]], "value INT")
    evens = df.where(F.col("value") % 2 == 0)
    out = sorted_with_index(evens, ["value"], "n").select("n", F.expr("value div 2").alias("half"))
    assert [r["half"] for r in sorted(out.collect(), key=lambda r: r["n"])] == [1, 3, 4]


def test_greetings_round_trip(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "k INT")
    records = df.select(int32_to_bytes("k").alias("key"), F.encode(greeting_text(F.col("k")), "UTF-8").alias("value"))
    back = records.select(int32_from_bytes("key").alias("k"), F.decode("value", "UTF-8").alias("v")).collect()
    assert sorted((r["k"], r["v"]) for r in back) == [(i, f"Hello {i:02d}") for i in range(10)]


def test_event_time_from_epoch_millis(spark):
    df = spark.createDataFrame([(1,), (12,)], "ms BIGINT").select(F.timestamp_millis("ms").alias("t"))
    assert [r["t"] for r in df.collect()] == [dt.datetime(1970, 1, 1, 0, 0, 0, 1000), dt.datetime(1970, 1, 1, 0, 0, 0, 12000)]
