"""Delayed emission with one timer slot per key, in event time.

Rows pass through at their own time, except held rows: a held row sets a
deadline ``ts + delay`` for its key, and the key's single slot keeps the latest
held row. When the event-time watermark reaches a deadline, the slot's row is
emitted at the deadline. Timers of a key with the same deadline merge, so each
distinct ``(key, deadline)`` fires once, emitting the last held row (in input
order) with ``ts <= deadline``. A row may so be emitted several times or never.

In batch this is an as-of lookup. Held rows are first reduced to the last held
row per ``(key, ts)`` (a partial aggregate), then each deadline takes the
latest of those at or before it: a running maximum over one row per distinct
time and key, chunked like the other scans, so neither a hot key nor a busy
second is handled by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.sequence import running_max


def delayed_emit(rows: DataFrame, key: str, held: Column, delay_seconds: int,
                 tiebreak: Sequence[str] = (), time_col: str = "ts") -> DataFrame:
    """All rows with ``emit_ts`` and ``held``; held rows appear once per deadline that picks them.

    ``tiebreak`` orders rows with equal time (input order); ``time_col`` must be
    a timestamp.
    """
    flagged = rows.withColumn("_held", F.coalesce(held, F.lit(False)))
    passed = flagged.where(~F.col("_held")).drop("_held").withColumn("emit_ts", F.col(time_col)) \
        .withColumn("held", F.lit(False))

    holds = flagged.where(F.col("_held")).drop("_held")
    payload = [c for c in holds.columns]
    order = F.struct(F.unix_micros(time_col).alias("_t"), *[F.col(c) for c in tiebreak])
    last_at = holds.groupBy(key, F.unix_micros(time_col).alias("_t")).agg(
        F.max_by(F.struct(*payload), order).alias("_row"), F.max(order).alias("_order"))
    delay_us = delay_seconds * 1_000_000
    deadlines = holds.select(key, (F.unix_micros(time_col) + F.lit(delay_us)).alias("_t")).distinct()

    # One timeline per key: held-row summaries and deadlines, a deadline after
    # any held row of the same instant (ts <= deadline is inclusive).
    marks = last_at.select(key, (F.col("_t") * 2).alias("_pos"), F.col("_order"), "_row") \
        .unionByName(deadlines.select(key, (F.col("_t") * 2 + 1).alias("_pos"),
                                      F.lit(None).cast(last_at.schema["_order"].dataType).alias("_order"),
                                      F.lit(None).cast(last_at.schema["_row"].dataType).alias("_row")))
    marks = marks.withColumn("_pick", F.when(F.col("_order").isNotNull(), F.struct("_order", "_row")))
    scanned = running_max(marks.withColumn("_key_null", F.col(key).isNull())
                          .withColumn("_key", F.coalesce(F.col(key).cast("string"), F.lit(""))),
                          ["_key_null", "_key"], "_pos", "_pick", "_latest", inclusive=True,
                          chunk_span=2 * 3600 * 1_000_000)
    fired = scanned.where(F.col("_pos") % 2 == 1).select(
        F.col("_latest._row").alias("_row"),
        F.timestamp_micros(F.shiftright(F.col("_pos") - 1, 1)).alias("emit_ts"))
    fired = fired.select("_row.*", "emit_ts").withColumn("held", F.lit(True))
    return passed.unionByName(fired)
