import datetime as dt

import pytest

from tideflow.plans import ledger as G

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("ledger_csv_parse", G.LEDGER_CSV_PARSE_SQL),
    ("ledger_delayed_emit", G.LEDGER_DELAYED_EMIT_SQL),
    ("ledger_cells_load", G.LEDGER_CELLS_LOAD_SQL),
    ("cell_table_load", G.CELL_TABLE_LOAD_SQL),
    ("cell_lookup", G.CELL_LOOKUP_SQL),
    ("cell_history", G.CELL_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    assert_same(getattr(G, name)(spark, folder), folder, sql)


def test_only_invalid_lines_are_shuffled_to_the_quarantine(spark):
    # Lines made up for the test: copies, an empty one, one without text and one without a number.
    lines = spark.createDataFrame(
        [("f", 1, "1,a,5,2026-03-02 10:00:00"), ("f", 2, "x"), ("f", 2, "x"), ("f", 3, ""), ("f", 4, None), ("f", None, "x")],
        "file STRING, line_no BIGINT, line STRING")
    bad = G.invalid_lines(lines)
    assert sorted((r["line_no"], r["line"], r["reason"]) for r in bad.collect()) == [
        (2, "x", "expected 4 fields, found 1"), (3, "", "empty line"),
        (4, None, "id is not a non-negative 64-bit decimal integer")]
    plan = bad._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.rindex("Filter") > plan.rindex("Exchange")


def test_timer_rows_of_the_nine_row_example(spark):
    # Rows 1..9 cycle through types a, b, c with amount 100 * i at second i.
    from pyspark.sql import functions as F
    from tideflow.operators.timers import delayed_emit
    rows = [(i, "abc"[(i - 1) % 3], 100 * i, dt.datetime(2000, 1, 1, 0, 0, i)) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "id BIGINT, type STRING, amount INT, ts TIMESTAMP")
    out = delayed_emit(df, "type", F.col("amount") == 200, 3, tiebreak=["id"]).collect()
    ordered = sorted(out, key=lambda r: (r["emit_ts"], r["held"]))
    assert [r["id"] for r in ordered] == [1, 3, 4, 5, 2, 6, 7, 8, 9]
    held = [r for r in out if r["held"]]
    assert len(held) == 1 and held[0]["emit_ts"] == dt.datetime(2000, 1, 1, 0, 0, 5)


def test_timer_slot_keeps_only_the_latest_held_row(spark):
    from pyspark.sql import functions as F
    from tideflow.operators.timers import delayed_emit
    rows = [(1, "k", 200, dt.datetime(2000, 1, 1, 0, 0, 1)), (2, "k", 200, dt.datetime(2000, 1, 1, 0, 0, 2))]
    df = spark.createDataFrame(rows, "id BIGINT, type STRING, amount INT, ts TIMESTAMP")
    out = sorted((r["emit_ts"].second, r["id"]) for r in
                 delayed_emit(df, "type", F.col("amount") == 200, 3, tiebreak=["id"]).collect())
    assert out == [(4, 2), (5, 2)]


def test_cell_table_put_is_idempotent(spark, scratch):
    from tideflow.operators.cells import CellTable
    from tideflow.sources.tables import read_table
    table = CellTable(spark, scratch + "/cells")
    puts = read_table(spark, tables("sf0.001"), "cell_puts")
    table.put(puts)
    first = table.writes().count()
    table.put(puts)
    assert table.writes().count() == first == puts.dropDuplicates(["put_id"]).count()


def test_writes_with_distinct_ids_are_not_shuffled_by_id(spark, scratch):
    from tideflow.operators.cells import CellTable
    table = CellTable(spark, scratch + "/cells")
    table.create_if_absent()
    puts = spark.createDataFrame([(i, b"r", "f", "q", b"v", i) for i in (1, 1, 2)], table.schema)
    assert table.unstored(puts).count() == 2
    once = puts.where("put_id = 2")
    plan = table.unstored(once, distinct=True)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    table.put(once, distinct=True)
    table.put(once, distinct=True)
    assert [r["put_id"] for r in table.writes().collect()] == [2]
    assert [r["put_id"] for r in table.unstored(puts).collect()] == [1]


def test_each_cell_is_shuffled_with_one_version(spark):
    from tideflow.operators.cells import current_cells
    schema = "put_id BIGINT, row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"
    puts = spark.createDataFrame([(1, b"r", "f", "q", b"9", 5), (2, b"r", "f", "q", None, 5), (3, b"r", "f", "q", b"7", None),
                                  (4, None, "f", "q", b"4", 1)], schema)
    cells = current_cells(puts)
    partial = [line for line in cells._jdf.queryExecution().executedPlan().toString().split("\n") if "partial_" in line]
    assert len(partial) == 1 and partial[0].split("output=[")[1].count(",") == 3  # the cell and its latest write
    assert sorted((r["row_key"] or b"", r["value"], r["version"]) for r in cells.collect()) == [(b"", b"4", 1), (b"r", None, 5)]


def test_int_and_text_cells_read_back(spark):
    # One row with an int cell and a text cell, as in the classic put/get example.
    from pyspark.sql import functions as F
    from tideflow.functions.codec import int32_to_bytes, utf8_bytes
    from tideflow.operators.cells import current_cells, lookup
    rows = spark.createDataFrame(
        [(1, "row1", "c1", 123, None), (2, "row1", "c2", None, "Alice")],
        "put_id BIGINT, rk STRING, qualifier STRING, i INT, s STRING")
    puts = rows.select("put_id", utf8_bytes("rk").alias("row_key"), F.lit("cf_default").alias("family"),
                       "qualifier", F.coalesce(int32_to_bytes("i"), utf8_bytes("s")).alias("value"),
                       F.lit(1).cast("long").alias("version"))
    got = lookup(current_cells(puts), "cf_default", ["c1"], ["c2"]).first()
    assert got["c1"] == 123 and got["c2"] == "Alice"
    raw = {r["qualifier"]: bytes(r["value"]) for r in puts.collect()}
    assert raw["c1"] == b"\x00\x00\x00\x7b"
