"""Topic cleanup: drop expired records, or keep the newest record per key, as each topic's policy says."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.sources.topics import RECORD_KEYS

KEPT = ["topic", "partition", "offset", "key", "value", "timestamp"]


def clean_topics(records: DataFrame, catalog: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The records that stay after a cleanup at ``now``, by default the latest record's time.

    ``catalog`` has one row per topic with ``cleanup_policy`` and ``retention_ms`` (-1 for ever).
    With ``delete``, records older than the retention go. With ``compact``, the record with the
    largest offset stays for each key of a partition; one without a value marks the key as deleted
    and goes as well, as do records without a key. Topics under no policy keep everything.

    Compaction is a partial aggregate, so only the newest record per key and task is shuffled.
    """
    now = now or records.agg(F.max("timestamp")).first()[0]
    policy = catalog.select(F.col("topic").alias("_topic"), "cleanup_policy", "retention_ms")
    ruled = records.select(KEPT).join(policy, F.col("topic") == F.col("_topic"), "left")

    compacted = F.coalesce(F.col("cleanup_policy") == "compact", F.lit(False))
    newest = (ruled.where(compacted & F.col("key").isNotNull()).groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("offset", "value", "timestamp"), "offset").alias("r"))
              .where("r.value IS NOT NULL").select("topic", "partition", "r.offset", "key", "r.value", "r.timestamp"))

    age_ms = (F.unix_micros(F.lit(now)) - F.unix_micros("timestamp")) / 1000
    expired = (F.col("cleanup_policy") == "delete") & (F.col("retention_ms") != -1) & (age_ms > F.col("retention_ms"))
    others = ruled.where(~compacted & ~F.coalesce(expired, F.lit(False))).select(KEPT).dropDuplicates(RECORD_KEYS)
    return others.unionByName(newest)
