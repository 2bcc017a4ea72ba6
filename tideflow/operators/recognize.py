"""Row-pattern recognition of two adjacent rows within ordered partitions.

The DataFrame form of ``MATCH_RECOGNIZE (PARTITION BY p ORDER BY o PATTERN (A B)
DEFINE A AS ..., B AS ...)``: a match is a row satisfying A whose very next row
in its partition satisfies B. A and B rows are disjoint here, so matches never
overlap and skipping past the last row changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, sequence_ranks


def adjacent_pairs(df: DataFrame, partition: str, order: str, first: Column, second: Column,
                   measures: Sequence[str], chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Rows satisfying ``first`` directly followed by a row satisfying ``second``.

    ``order`` must be integral and unique within a partition; a null
    ``partition`` value forms its own partition. Returns the ``measures``
    columns of both rows, prefixed ``a_`` and ``b_``.
    """
    keyed = df.withColumn("_p_null", F.col(partition).isNull()).withColumn(
        "_p", F.coalesce(F.col(partition).cast("string"), F.lit("")))
    ranked = sequence_ranks(keyed, ["_p_null", "_p"], order,
                            {"first": first, "second": second}, chunk_span=chunk_span)
    a = ranked.where("is_first").select(
        "_p_null", "_p", (F.col("rank") + 1).alias("_r"), *[F.col(m).alias(f"a_{m}") for m in measures])
    b = ranked.where("is_second").select(
        "_p_null", "_p", F.col("rank").alias("_r"), *[F.col(m).alias(f"b_{m}") for m in measures])
    return a.join(b, ["_p_null", "_p", "_r"]).drop("_p_null", "_p", "_r")
