"""Continuous "each A with the first B after it" per stream, using the batch join plan per micro-batch.

State, kept as versioned tables in the shared folder: the A events still
waiting for a B, and the events that arrived ahead of earlier ones of their
stream (:mod:`tideflow.streaming.order`). Each micro-batch takes the events
that are due, adds the waiting A events in front, and runs the ranking and
first-followed join plan of :mod:`tideflow.operators.patterns`: chunked, so one
stream's events are spread over many tasks. A events with no later B become
the new waiting set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideflow.operators import patterns as P
from tideflow.streaming.order import OrderedState
from tideflow.streaming.sinks import latest_version

EVENT = "key STRING, pos BIGINT, event_id BIGINT, value STRING"
MATCHES = "stream STRING, positions ARRAY<BIGINT>, event_ids ARRAY<BIGINT>, rendered STRING"


def first_followed_batches(events: DataFrame, work: str, first: Column, then: Column,
                           key: str = "stream", order: str = "pos", start: int = 0,
                           available_now: bool = True) -> StreamingQuery:
    """Run the continuous pairing over ``events`` (``key, order, event_id, value``) into ``work``.

    Each key's ``order`` counts up from ``start``. When a bounded input has been
    read, :func:`finish_pairs` takes the events that still wait behind a gap.
    """
    base = work.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(F.col(key).alias("key"), F.col(order).alias("pos"), "event_id", "value")
        _pair(batch.sparkSession, base, new, 2 * batch_id, first, then, start)

    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def finish_pairs(spark: SparkSession, work: str, first: Column, then: Column, start: int = 0) -> None:
    """Match the events held behind gaps in their order, at the end of a bounded input."""
    base = work.rstrip("/")
    version = OrderedState(spark, f"{base}/order", EVENT, "pos", start).closing_version()
    if version is not None:
        _pair(spark, base, None, version, first, then, start)


def _pair(spark: SparkSession, base: str, new: DataFrame | None, version: int, first: Column, then: Column,
          start: int) -> None:
    rows = OrderedState(spark, f"{base}/order", EVENT, "pos", start).release(new, version)
    waiting = latest_version(spark, f"{base}/waiting", EVENT, before=version)
    if waiting is not None:
        rows = rows.unionByName(waiting)
    ranked = P.rank_steps(rows, "key", "pos", {"a": first, "b": then}, ["pos", "event_id", "value"])
    matches = P.render_matches(P.first_followed(ranked, "a", "b"))
    matches.write.mode("overwrite").parquet(f"{base}/matches/batch={version}")
    totals = ranked.groupBy("key").agg(F.max("b_count").alias("_total"))
    still = ranked.where("is_a").join(totals, "key").where(F.col("b_count") == F.col("_total"))
    still.select("key", "pos", "event_id", "value").write.mode("overwrite").parquet(f"{base}/waiting/v={version}")


def read_matches(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(MATCHES).parquet(f"{work.rstrip('/')}/matches").select(
        "stream", "positions", "event_ids", "rendered")
