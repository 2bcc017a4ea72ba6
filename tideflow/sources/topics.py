"""Topic records: the consumer row layout, distinct records, and publishing.

A record is identified by ``(topic, partition, offset)``; re-delivered copies
are identical rows and count once.

Publishing goes either to a message broker through Spark's ``kafka`` format
(``TopicTarget.kafka_options``), or to a folder that keeps the same row layout
in Parquet (``TopicTarget.path``). A folder topic writes each publish batch to
its own sub-folder and replaces it on retry, so a retried batch is never
written twice; it assigns no offsets. Extra columns (for example where a
record came from) are kept next to the record columns in folder topics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sources.tables import TOPIC_RECORD

RECORD_KEYS = ["topic", "partition", "offset"]
PUBLISHED = "key BINARY, value BINARY, topic STRING, partition INT, timestamp TIMESTAMP, " \
            "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record; copies share ``(topic, partition, offset)``."""
    return records.dropDuplicates(RECORD_KEYS)


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    return distinct_records(records.where(F.col("topic") == topic))


@dataclass(frozen=True)
class TopicTarget:
    """Where records are published: a broker topic, or a folder holding topics."""

    topic: str
    path: str | None = None
    kafka_options: dict = field(default_factory=dict)

    def folder(self) -> str:
        return f"{self.path.rstrip('/')}/topic={self.topic}"


def _outgoing(df: DataFrame, topic: str) -> DataFrame:
    cols = {c for c in df.columns}
    out = df
    if "key" not in cols:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    if "partition" not in cols:
        out = out.withColumn("partition", F.lit(None).cast("int"))
    if "headers" not in cols:
        out = out.withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    return out.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp())


def publish(df: DataFrame, target: TopicTarget, batch_id: int = 0) -> None:
    """Publish rows with ``value`` and optional ``key``, ``partition`` and ``headers``.

    An explicit ``partition`` routes the record to that partition.
    """
    out = _outgoing(df, target.topic)
    if target.path is None:
        cols = ["key", "value", "topic", "partition", "headers"]
        (out.select(*cols).write.format("kafka").options(**target.kafka_options)
            .option("topic", target.topic).save())
        return
    extra = [c for c in out.columns if c not in {"key", "value", "topic", "partition", "timestamp", "headers"}]
    (out.select("key", "value", "topic", "partition", "timestamp", "headers", *extra)
        .write.mode("overwrite").parquet(f"{target.folder()}/batch={batch_id}"))


def read_published(spark: SparkSession, target: TopicTarget) -> DataFrame:
    """Everything published to ``target``, from the earliest record."""
    if target.path is None:
        return (spark.read.format("kafka").options(**target.kafka_options)
                .option("subscribe", target.topic).option("startingOffsets", "earliest").load())
    return spark.read.parquet(target.folder()).drop("batch")


__all__ = ["TOPIC_RECORD", "RECORD_KEYS", "TopicTarget", "distinct_records", "publish",
           "read_published", "topic_records"]
