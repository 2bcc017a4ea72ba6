"""Count changelogs on a stream, the same however events are batched.

Each micro-batch runs the batch plan over the events that are due, continuing the
counts kept as versioned state, so a hot key is still counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideflow.operators.changelog import COUNT_STATE, count_changelog, count_state
from tideflow.streaming.order import OrderedState
from tideflow.streaming.sinks import latest_counts, latest_version

EVENT = "key STRING, seq BIGINT, name STRING, counted BOOLEAN"


def count_changelog_batches(events: DataFrame, key: str, seq: str, work: str, counted: Column | None = None,
                            start: int = 1, available_now: bool = True) -> StreamingQuery:
    """Write the changes of a running count per ``key`` in ``seq`` order.

    ``seq`` counts up from ``start`` over all ``events``; only those where ``counted``
    holds are counted. When a bounded input has been read, :func:`finish_changelog`
    takes the events that still wait behind a gap.
    """
    base = work.rstrip("/")
    wanted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit("").alias("key"), F.col(seq).alias("seq"), F.col(key).alias("name"),
                            wanted.alias("counted"))
        _count(batch.sparkSession, base, rows, 2 * batch_id, start)

    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish_changelog(spark: SparkSession, work: str, start: int = 1) -> None:
    """Count the events held behind gaps in the sequence, at the end of a bounded input."""
    base = work.rstrip("/")
    version = OrderedState(spark, f"{base}/order", EVENT, "seq", start).closing_version()
    if version is not None:
        _count(spark, base, None, version, start)


def _count(spark: SparkSession, base: str, rows: DataFrame | None, version: int, start: int) -> None:
    due = OrderedState(spark, f"{base}/order", EVENT, "seq", start).release(rows, version).where("counted")
    prior = latest_version(spark, f"{base}/state", COUNT_STATE, before=version)
    count_changelog(due, "name", "seq", prior=prior).write.mode("overwrite").parquet(f"{base}/changes/batch={version}")
    count_state(due, "name", "seq", prior).write.mode("overwrite").parquet(f"{base}/state/v={version}")


def merge_count_batches(events: DataFrame, key: str, seq: str, work: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of counts per key current: each micro-batch adds its own counts to the version before it.

    Counts add up in any order, so events need none. A replayed batch rewrites its version.
    """
    base = work.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col(key).alias("key")).agg(F.count(key).alias("cnt"), F.max(seq).alias("seq"))
        current = latest_counts(batch.sparkSession, f"{base}/counts", before=batch_id)
        if current is not None:
            counts = counts.unionByName(current).groupBy("key").agg(F.sum("cnt").alias("cnt"), F.max("seq").alias("seq"))
        counts.write.mode("overwrite").parquet(f"{base}/counts/v={batch_id}")

    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
