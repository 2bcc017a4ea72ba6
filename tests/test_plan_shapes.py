"""Plan shapes the jobs rely on: no single-partition exchange, and self-joins reusing a shuffle."""

import pytest
from pyspark.sql import functions as F

from tideflow.operators.neighbours import with_neighbours
from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.sequence import running_max
from tideflow.plans import loose, sequences, topics

from tablepaths import tables


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sequences.first_followed_pair, sequences.next_run_prefixes, sequences.until_closed_runs,
    loose.key_count_changelog,
])
def test_no_single_partition_exchange(spark, job):
    # (The global sort's offsets table, one row per shuffle partition, is the one
    # place a single partition is used on purpose.)
    plan = _final_plan(job(spark, tables("sf0.001")))
    assert "SinglePartition" not in plan


def test_both_sides_of_a_pattern_join_share_one_shuffle(spark):
    plan = _final_plan(sequences.first_followed_pair(spark, tables("sf0.01")))
    assert "ReusedExchange" in plan


def test_scans_read_only_needed_columns(spark):
    df = topics.record_decode(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "headers" not in scan and "timestampType" not in scan


def test_rows_with_neighbours_are_numbered_where_they_are(spark):
    rows = spark.range(100).select(F.col("id").alias("n"), (F.col("id") % 7).alias("v")).repartition(5, "v")
    near = with_neighbours(rows, "n", ["v"], 1, 1, chunk_span=8, in_order=True).where("v <> 3 AND after_1 IS NOT NULL")
    at = near.select("n", "v", F.spark_partition_id().alias("part"))
    numbered = sorted_with_index(at, ["n"], "i", in_order=True).collect()
    assert [r["n"] for r in sorted(numbered, key=lambda r: r["i"])] == [n for n in range(99) if n % 7 != 3]
    assert [r["part"] for r in sorted(numbered, key=lambda r: r["i"])] == sorted(r["part"] for r in numbered)


def test_a_scan_over_the_chunks_of_neighbours_shuffles_no_row_again(spark):
    rows = spark.createDataFrame([(n, n % 5, n * 7 % 11) for n in range(40)], "n BIGINT, v INT, w INT")
    near = with_neighbours(rows, "n", ["v"], 1, 1, chunk_span=8, chunk_col="chunk")
    most = running_max(near, [], "n", "w", "most", inclusive=True, chunk_col="chunk")
    plan = most._jdf.queryExecution().executedPlan().toString().split("\n")
    assert sum("Exchange" in line for line in plan if line.lstrip().startswith(":")) == 1
    got = {r["n"]: (r["before_1"] and r["before_1"]["v"], r["after_1"] and r["after_1"]["v"], r["most"]) for r in most.collect()}
    assert got == {n: ((n - 1) % 5 if n else None, (n + 1) % 5 if n < 39 else None, max(m * 7 % 11 for m in range(n + 1)))
                   for n in range(40)}
