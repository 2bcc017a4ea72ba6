"""Timelines of states: longest runs of successive rows with the same state.

Rows are ranked once over all keys and compared with the row before; the rows that begin a run are
ranked again, and a run reaches to the next beginning. Runs so cross every border between tasks,
and a hot key is spread over many of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.neighbours import with_neighbours
from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, running_max


def state_spans(rows: DataFrame, key: str, order: Sequence[str], state: str,
                chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """``key, span_no, state, started, ended, records`` of every run, counted from 0 per key.

    ``order`` begins with the time column and is unique within a key. A run ends when the next
    one of its key starts; the last one of each key is open. Nulls count as a key and a state.
    """
    time = order[0]
    ranked = sorted_with_index(rows.select(key, *order, state), [key, *order], "n")
    same_key = F.col("before_1").isNotNull() & F.col(f"before_1.{key}").eqNullSafe(F.col(key))
    begins = (with_neighbours(ranked, "n", [key, state], 1, 0, chunk_span, in_order=True).withColumn("_first", ~same_key)
              .where(F.col("_first") | ~F.col(f"before_1.{state}").eqNullSafe(F.col(state))))
    spans = sorted_with_index(begins.select(key, state, time, "n", "_first"), ["n"], "i", in_order=True)
    spans = with_neighbours(spans, "i", [time, "n", "_first"], 0, 1, chunk_span, chunk_col="chunk")
    spans = running_max(spans.withColumn("_own", F.when(F.col("_first"), F.col("i"))), [], "i", "_own", "_from", inclusive=True,
                        chunk_col="chunk")
    following = F.when(~F.col("after_1._first"), F.col(f"after_1.{time}"))
    return spans.select(
        key, (F.col("i") - F.col("_from")).alias("span_no"), state, F.col(time).alias("started"), following.alias("ended"),
        (F.coalesce("after_1.n", F.lit(ranked.count())) - F.col("n")).alias("records"))
