"""Inputs at the edge of what the jobs accept; all values here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import rows_of_spark
from tideflow.functions.records import millis_timestamp
from tideflow.operators.cells import CellTable
from tideflow.plans.ledger import ledger_cells, parse_lines
from tideflow.plans.topics import greeting_text


def test_csv_quotes_are_doubled_and_backslashes_plain(spark):
    lines = spark.createDataFrame(
        [("f", 1, '1,"a""b",200,2026-03-02 10:00:00'), ("f", 2, '2,"a\\",200,2026-03-02 10:00:00')],
        "file STRING, line_no BIGINT, line STRING")
    assert {r["line_no"]: (r["valid"], r["type"]) for r in parse_lines(lines).collect()} == {
        1: (True, 'a"b'), 2: (True, "a\\")}


def test_null_number_has_no_greeting(spark):
    texts = spark.createDataFrame([(None,), (7,)], "n INT").select(greeting_text(F.col("n")).alias("t")).collect()
    assert [r["t"] for r in texts] == [None, "Hello 07"]


def test_late_epoch_times_are_kept(spark):
    row = spark.range(1).select(F.unix_millis(millis_timestamp(F.lit(9_100_000_000_000_000))).alias("m")).first()
    assert row["m"] == 9_100_000_000_000_000


def _rows(spark, file, amounts):
    when = dt.datetime(2026, 3, 2, 10)
    return spark.createDataFrame([(file, i + 1, i % 3, "a", a, when) for i, a in enumerate(amounts)],
                                 "file STRING, line_no BIGINT, id BIGINT, type STRING, amount INT, ts TIMESTAMP")


def test_ledgers_loaded_one_after_the_other_equal_one_load(spark, scratch):
    first, second = _rows(spark, "one.csv", [1, 2, 3, 4]), _rows(spark, "two.csv", [5, 6, 7, 8, 9])
    apart = CellTable(spark, os.path.join(scratch, "apart"), id_type="STRING")
    for rows in (first, second, second):
        apart.put(ledger_cells(rows))
    together = CellTable(spark, os.path.join(scratch, "together"), id_type="STRING")
    together.put(ledger_cells(first.unionByName(second)))
    assert apart.writes().count() == together.writes().count() == 18
    assert rows_of_spark(apart.current()) == rows_of_spark(together.current())
