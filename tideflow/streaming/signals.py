"""Signal pair alerts on a stream, exactly as in batch, whatever the arrival order across partitions.

Every micro-batch runs two DataFrame steps inside ``foreachBatch``, with state
kept as versioned tables in the shared folder (batch ``b`` reads the newest
version before ``b`` and writes version ``b``, so a replayed batch changes
nothing):

1. Lateness, per topic partition in offset order: a record is late when its
   timestamp is more than the tolerated disorder before the largest timestamp
   at a lower offset. The largest timestamp is kept per partition, and the offsets
   seen as ranges, so that re-delivered copies are skipped. A record that arrives
   behind later ones is new; it is judged by the largest timestamp at its arrival.
2. Pairs, per group (first character of the value): every qualifying record
   except the last of its group in ``(timestamp, partition, offset)`` order
   starts a pair. So only each group's latest qualifying record is kept; a
   batch emits every candidate that is not its group's latest, including the
   previously kept record when a later one arrives.

Both steps are joins and partial aggregates; no key's records are gathered in
one place. Alerts are written per batch and published to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideflow.functions.codec import utf8_bytes, utf8_text
from tideflow.operators.sequence import running_max
from tideflow.sources.topics import TopicTarget, publish
from tideflow.streaming.seen import SeenNumbers
from tideflow.streaming.sinks import latest_version

PARTITION_STATE = "partition INT, max_ts_us BIGINT"
GROUP_STATE = "group_key STRING, ts_us BIGINT, partition INT, offset BIGINT, value STRING"
ALERTS = "partition INT, offset BIGINT, group_key STRING, value STRING, timestamp TIMESTAMP"


def _alerts_of_batch(recs: DataFrame, parts: DataFrame | None, groups: DataFrame | None,
                     disorder_ms: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    if parts is None:
        parts = recs.sparkSession.createDataFrame([], PARTITION_STATE)
    marked = running_max(recs.join(parts, "partition", "left"), ["partition"], "offset", "ts_us", "_batch_max")
    prior = F.greatest(F.col("_batch_max"), F.col("max_ts_us"))
    late = F.coalesce(F.col("ts_us") < prior - F.lit(disorder_ms * 1000), F.lit(False))
    qualifies = F.coalesce((F.length("value") >= 2) & (F.substring("value", 2, 1) == "a"), F.lit(False))
    fresh = marked.where(~late & qualifies).select(
        F.substring("value", 1, 1).alias("group_key"), "ts_us", "partition", "offset", "value")
    if groups is not None:
        fresh = fresh.unionByName(groups)
    order = F.struct("ts_us", "partition", "offset")
    latest = fresh.groupBy("group_key").agg(F.max(order).alias("_last"))
    ranked = fresh.join(latest, "group_key")
    alerts = ranked.where(order < F.col("_last")).select(
        "partition", "offset", "group_key", "value", F.timestamp_micros("ts_us").alias("timestamp"))
    kept = ranked.where(order == F.col("_last")).select(*[c.split(" ")[0] for c in GROUP_STATE.split(", ")])
    new_parts = parts.unionByName(recs.select("partition", F.col("ts_us").alias("max_ts_us"))).groupBy("partition").agg(
        F.max("max_ts_us").alias("max_ts_us"))
    return alerts, kept, new_parts


def signal_alert_stream(records: DataFrame, work: str, target: TopicTarget | None = None,
                        disorder_ms: int = 10, available_now: bool = True) -> StreamingQuery:
    """Run the alert stream over signal ``records``; alerts go to ``work/alerts`` and ``target``."""
    base = work.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = latest_version(spark, f"{base}/state/partitions", PARTITION_STATE, before=batch_id)
        groups = latest_version(spark, f"{base}/state/groups", GROUP_STATE, before=batch_id)
        seen = SeenNumbers(spark, f"{base}/state/offsets", "partition INT", "offset")
        new = batch.select("partition", "offset", F.unix_micros("timestamp").alias("ts_us"), utf8_text("value").alias("value"))
        seen.unseen(new, batch_id).write.mode("overwrite").parquet(f"{base}/records/v={batch_id}")
        recs = spark.read.schema(new.schema).parquet(f"{base}/records/v={batch_id}")
        seen.add(recs, batch_id)
        alerts, kept, new_parts = _alerts_of_batch(recs, parts, groups, disorder_ms)
        alerts.write.mode("overwrite").parquet(f"{base}/alerts/batch={batch_id}")
        written = spark.read.schema(ALERTS).parquet(f"{base}/alerts/batch={batch_id}")
        if target is not None:
            publish(written.select(utf8_bytes("value").alias("value"),
                                   F.col("partition").alias("src_partition"),
                                   F.col("offset").alias("src_offset"), "group_key",
                                   F.col("timestamp").alias("event_ts")), target, batch_id)
        kept.write.mode("overwrite").parquet(f"{base}/state/groups/v={batch_id}")
        new_parts.write.mode("overwrite").parquet(f"{base}/state/partitions/v={batch_id}")

    writer = records.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{work.rstrip('/')}/alerts").select(
        *[c.split(" ")[0] for c in ALERTS.split(", ")])
