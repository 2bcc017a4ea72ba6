"""Dips in ordered values: a fall followed by a rise, of any length, without overlaps.

In pattern terms: a start row, one or more rows each lower than the one before, then one or
more each higher, both as long as possible; the search resumes after the last row of a match.

Rows are ranked once over all keys, and the ends of runs (rows after which the direction changes)
are ranked again, so a dip is three neighbouring run ends however long it is. Two dips touch when
one rises to the row from which the next one falls. Which of them are taken follows from the
nearest earlier dip that is taken in any case: one that touches no earlier dip, or that still
falls when it starts a row later. From there on every second dip is taken. No step hands a key
to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.neighbours import with_neighbours
from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, running_max


def find_dips(rows: DataFrame, partition: str, order: Sequence[str], value: str,
              chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Every dip of ``value`` as the rows ``first``, ``lowest`` and ``last`` and their number ``row_count``.

    Rows with one ``partition`` value (null is one) follow each other by ``order``, which is
    unique within it. ``value`` is never null.
    """
    every = F.struct(*rows.columns).alias("row")
    ranked = sorted_with_index(rows.select(every), [f"row.{c}" for c in (partition, *order)], "n")

    def way(one: str, next_one: str):  # -1, 0 or 1; null from one key to the next
        change = F.signum(F.col(f"{next_one}.{value}").cast("decimal(20,0)") - F.col(f"{one}.{value}"))
        return F.when(F.col(f"{one}.{partition}").eqNullSafe(F.col(f"{next_one}.{partition}"))
                      & F.col(one).isNotNull() & F.col(next_one).isNotNull(), change.cast("int"))

    steps = with_neighbours(ranked, "n", ["row"], 1, 1, chunk_span, in_order=True).select(
        "n", "row", F.col("after_1.row").alias("next"), way("before_1.row", "row").alias("way"), way("row", "after_1.row").alias("then"))
    # Only after a rise can a dip start a row later, so no other run end keeps its next row.
    ends = steps.where("then IS NULL OR way IS DISTINCT FROM then").select(
        "n", "row", F.when(F.col("way") == 1, F.col("next")).alias("next"), "way")
    ends = sorted_with_index(ends, ["n"], "i", in_order=True)

    around = with_neighbours(ends, "i", ["n", "row", "next", "way"], 2, 1, chunk_span, chunk_col="chunk")
    touches = F.coalesce((F.col("before_1.way") == 1) & (F.col("before_2.way") == -1), F.lit(False))
    dips = around.where("way = -1 AND after_1.way = 1").select(
        "chunk", "i", F.col("before_1").alias("top"), F.col("row").alias("lowest"), F.col("after_1").alias("end"), touches.alias("touches"),
        (~touches | (F.col("n") - F.col("before_1.n") > 1)).alias("sure"))
    dips = running_max(dips.withColumn("_sure", F.when(F.col("sure"), F.col("i"))), [], "i", "_sure", "_last_sure", chunk_col="chunk")
    # The lowest rows of two dips that touch are two run ends apart.
    one_before_taken = F.coalesce((F.col("i") - F.col("_last_sure")) % 4 == 2, F.lit(False))
    later = F.col("touches") & one_before_taken  # the top belongs to the dip before
    return dips.where(F.col("sure") | ~one_before_taken).select(
        F.when(later, F.col("top.next")).otherwise(F.col("top.row")).alias("first"), "lowest", F.col("end.row").alias("last"),
        (F.col("end.n") - F.col("top.n") + 1 - later.cast("int")).alias("row_count"))
