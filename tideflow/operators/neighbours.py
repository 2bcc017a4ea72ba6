"""Rows next to each row in a global order, without one task per key.

``lag`` and ``lead`` over a key put a hot key into one task. Here rows carry consecutive
positions (:func:`tideflow.operators.ordering.sorted_with_index`) and are cut into chunks of
equal length; the few rows at a border are copied into the chunk beside it, so each row finds its
neighbours in its own chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN


def with_neighbours(df: DataFrame, position: str, columns: Sequence[str], before: int = 1, after: int = 1,
                    chunk_span: int = DEFAULT_CHUNK_SPAN, chunk_col: str | None = None, in_order: bool = False) -> DataFrame:
    """Add ``before_1`` to ``before_<n>`` and ``after_1`` to ``after_<n>``: ``columns`` of the rows around each row.

    ``position`` is integral and consecutive; a neighbour that does not exist is null.
    ``chunk_span`` exceeds ``before`` and ``after``. ``chunk_col`` keeps the chunk of each row, for
    scans over the same chunks. With ``in_order``, the result is sorted by ``position`` from partition
    to partition, so that rows picked from it can be numbered without another sort.
    """
    at = F.col(position)
    homes = [F.floor((at + shift) / chunk_span) for shift in {0, before, -after}]
    chunk = Window.partitionBy("_chunk").orderBy(position)

    def neighbour(side, i: int):  # column by column: a struct would be shuffled next to the columns it is made of
        row = F.struct(*[side(c, i).over(chunk).alias(c) for c in columns])
        return F.when(side(position, i).over(chunk).isNotNull(), row)

    around = {f"before_{i}": neighbour(F.lag, i) for i in range(1, before + 1)}
    around |= {f"after_{i}": neighbour(F.lead, i) for i in range(1, after + 1)}
    dealt = df.withColumn("_chunk", F.explode(F.array_distinct(F.array(*homes))))
    if in_order:
        dealt = dealt.repartitionByRange("_chunk")
    found = dealt.withColumns(around).where(F.col("_chunk") == F.floor(at / chunk_span))
    return found.withColumnRenamed("_chunk", chunk_col) if chunk_col else found.drop("_chunk")
