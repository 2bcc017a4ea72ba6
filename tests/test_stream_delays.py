"""Delayed emission on a stream equals the batch plan, on ledger lines made up for the tests."""

import random

import pytest

from oracle import rows_of_spark
from tablepaths import tables
from tideflow.plans import ledger, streams
from tideflow.streaming.seen import SeenNumbers

LINES = "file STRING, line_no BIGINT, line STRING"


def _lines(seed):
    """Lines close in time, many of them held, some broken, in any order."""
    rng = random.Random(seed)
    lines = [(f"f{i % 2}", i // 2, f"{i},{rng.choice('ab')},{rng.choice([200, 200, 7])},2026-03-02 00:00:{rng.randrange(30):02d}")
             for i in range(60)]
    lines += [("f0", 100 + i, rng.choice(["", "x,a,200,2026-03-02 00:00:05"])) for i in range(4)]
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize("lateness", [0, 5])
def test_late_rows_and_restarts_leave_the_batch_result(spark, scratch, lateness):
    lines = _lines(lateness)
    table = f"{scratch}/ledger_csv.parquet"
    for start, end in ((0, 30), (20, len(lines))):  # each run also gets copies of earlier lines
        spark.createDataFrame(lines[start:end], LINES).repartition(2).write.mode("append").parquet(table)
        got = streams.stream_ledger_delayed_emit(spark, scratch, f"{scratch}/work", max_files_per_trigger=1,
                                                 lateness_seconds=lateness)
        assert rows_of_spark(got) == rows_of_spark(ledger.ledger_delayed_emit(spark, scratch))


def test_deadlines_wait_for_the_allowed_lateness(spark, scratch):
    from pyspark.sql import functions as F
    from tideflow.streaming.delays import DelayedEmit
    rows = [(1, "k", 200, 10), (2, "k", 5, 12), (3, "k", 5, 15)]

    def run(upto, lateness):
        work = f"{scratch}/{lateness}"
        for i, row in enumerate(rows[:upto]):
            spark.createDataFrame([row], "n BIGINT, k STRING, amount INT, s INT").selectExpr(
                "'f' AS file", "n", "k", "amount", "timestamp_seconds(s) AS ts").write.mode("ignore").parquet(f"{work}/in/p={i}")
        schema = "file STRING, n BIGINT, k STRING, amount INT, ts TIMESTAMP"
        job = DelayedEmit(spark, f"{work}/state", schema, "k", F.col("amount") == 200, 3, "file STRING", "n", lateness_seconds=lateness)
        job.start(spark.readStream.schema(schema).parquet(f"{work}/in/*")).awaitTermination()
        return sorted(r.n for r in job.result().collect())

    assert run(2, 0) == [2] and run(3, 0) == [1, 2, 3]
    assert run(3, 3) == [2, 3]


def test_small_and_empty_tables(spark, scratch):
    folder = tables("odd")
    assert rows_of_spark(streams.stream_ledger_delayed_emit(spark, folder)) == rows_of_spark(ledger.ledger_delayed_emit(spark, folder))
    spark.createDataFrame([], LINES).write.parquet(f"{scratch}/ledger_csv.parquet")
    assert streams.stream_ledger_delayed_emit(spark, scratch).count() == 0


def test_seen_numbers_keep_ranges_not_records(spark, scratch):
    rng = random.Random(1)
    numbers = [(k, n) for k in ("a", "b") for n in range(-50, 50) if n % 17]
    seen, came = SeenNumbers(spark, f"{scratch}/seen", "k STRING", "n"), set()
    for version in range(6):
        rows = rng.choices(numbers, k=40) if version < 5 else numbers
        new = seen.unseen(spark.createDataFrame(rows, "k STRING, n INT"), version).cache()
        assert sorted(map(tuple, new.collect())) == sorted(set(rows) - came)
        seen.add(new, version)
        came |= set(rows)
    ranges = spark.read.parquet(f"{scratch}/seen/v=5").collect()
    assert len(ranges) == 2 * 6 and sum(r["last"] - r["first"] + 1 for r in ranges) == len(numbers)
