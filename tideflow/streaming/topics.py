"""Streaming record routes: forward to another topic, and archive records once.

Both run ``foreachBatch`` with a checkpoint and remember what came as ranges of offsets
(:mod:`tideflow.streaming.seen`), so a copy delivered much later changes nothing. A micro-batch may
run again after a failure, so every batch write is idempotent: it replaces the output of its own
batch id and nothing else.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideflow.sources.topics import RECORD_KEYS, TopicTarget, publish
from tideflow.streaming.seen import SeenNumbers
from tideflow.streaming.sinks import versions

log = logging.getLogger("tideflow.routes")

PARTITION = "topic STRING, partition INT"


def forward(records: DataFrame, target: TopicTarget, checkpoint: str, keep_source: bool = True,
            available_now: bool = True) -> StreamingQuery:
    """Publish each record unchanged (key, value, headers) to ``target`` once, logging counts per batch.

    The offsets of sent records are kept beside ``checkpoint``. With ``keep_source`` a folder topic also
    keeps ``src_partition`` and ``src_offset`` beside each forwarded record.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        sent = SeenNumbers(batch.sparkSession, f"{checkpoint.rstrip('/')}-sent", PARTITION, "offset")
        count = Observation(f"forwarded_{batch_id}")
        cols = [F.col("key"), F.col("value"), F.col("headers")]
        if keep_source and target.path is not None:
            cols += [F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset")]
        publish(sent.unseen(batch, batch_id).select(*cols).observe(count, F.count(F.lit(1)).alias("records")), target, batch_id)
        sent.add(sent.unseen(batch.select(*RECORD_KEYS), batch_id), batch_id)
        log.info("batch %s forwarded %s records to %s", batch_id, count.get.get("records"), target.topic)

    return _start(records, send, checkpoint, available_now)


def archive(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each record once in the table at ``path``, a folder ``v=<batch>`` for each micro-batch.

    A folder that is complete is never written again, so other streams can read the archive.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = SeenNumbers(spark, f"{checkpoint.rstrip('/')}-seen", PARTITION, "offset")
        if batch_id not in versions(spark, path):
            seen.unseen(batch, batch_id).write.mode("overwrite").parquet(f"{path}/v={batch_id}")
        seen.add(spark.read.schema(batch.schema).parquet(f"{path}/v={batch_id}").select(*RECORD_KEYS), batch_id)

    return _start(records, keep, checkpoint, available_now)


def _start(records: DataFrame, step, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
