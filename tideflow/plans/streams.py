"""Streaming jobs: continuous pattern matching, line ingestion and ingestion-time stamps.

Each job reads its table as a stream of files, runs until the available input
is processed (``availableNow``), writes through an exactly-once file sink with
a checkpoint under the shared folder, and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.plans.ledger import HELD_AMOUNT, HOLD_SECONDS, bind_fields
from tideflow.plans.sequences import starts_with
from tideflow.plans.loose import typed_rows
from tideflow.session import fresh_dir
from tideflow.sources.tables import read_table_stream
from tideflow.streaming.changelog import count_changelog_batches, finish_changelog
from tideflow.streaming.delays import DelayedEmit
from tideflow.streaming.pairs import finish_pairs, first_followed_batches
from tideflow.streaming.pairs import read_matches as read_pairs
from tideflow.functions.tokens import split_tokens
from tideflow.operators.wordcount import window_counts


def run_to_sink(stream: DataFrame, work: str, mode: str = "append") -> str:
    """Run ``stream`` over the available input into Parquet under ``work``; return the sink path."""
    sink = f"{work}/sink"
    (stream.writeStream.format("parquet").outputMode(mode)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start(sink).awaitTermination())
    return sink


def stream_first_followed_pair(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each A event with the first later B of its stream, matched continuously over micro-batches.

    Every micro-batch runs the chunked join plan over its new events plus the
    A events still waiting (see :mod:`tideflow.streaming.pairs`), so a hot
    stream is spread over many tasks; waiting A events and events that arrived
    ahead of earlier ones are kept as versioned state, so neither a restart nor
    the order of arrival changes the matches.
    """
    base = work or fresh_dir(spark, "stream-pairs")
    events = read_table_stream(spark, folder, "seq_events", max_files_per_trigger)
    first_followed_batches(events, base, starts_with("a"), starts_with("b")).awaitTermination()
    finish_pairs(spark, base, starts_with("a"), starts_with("b"))
    return read_pairs(spark, base)


def stream_key_count_changelog(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The key-count changelog produced continuously from the keyed loose events.

    Each micro-batch runs the batch plan over its events, continuing the
    counts kept as versioned state, so a hot key is still counted by many
    tasks and a replayed batch writes the same changes again.
    """
    base = work or fresh_dir(spark, "stream-changelog")
    rows = typed_rows(read_table_stream(spark, folder, "loose_events", max_files_per_trigger))
    count_changelog_batches(rows, "key", "seq", base, counted=F.col("shape") == "keyed").awaitTermination()
    finish_changelog(spark, base)
    return spark.read.schema("seq BIGINT, action STRING, key STRING, cnt BIGINT").parquet(
        f"{base}/changes").select("seq", "action", "key", "cnt")


def stream_ledger_delayed_emit(spark: SparkSession, folder: str, work: str | None = None,
                               max_files_per_trigger: int | None = None, lateness_seconds: int = 60) -> DataFrame:
    """Ledger rows passed through as they arrive; rows of amount 200 wait three seconds of event time.

    Equals ``ledger_delayed_emit`` for any order of arrival, batches and restarts: a row later
    than ``lateness_seconds`` corrects what was emitted without it.
    """
    rows = bind_fields(read_table_stream(spark, folder, "ledger_csv", max_files_per_trigger)).drop("reason")
    job = DelayedEmit(spark, work or fresh_dir(spark, "stream-delays"),
                      "file STRING, line_no BIGINT, id BIGINT, type STRING, amount INT, ts TIMESTAMP",
                      key="type", held=F.col("amount") == HELD_AMOUNT, delay_seconds=HOLD_SECONDS,
                      source="file STRING", number="line_no", lateness_seconds=lateness_seconds)
    job.start(rows, taken=F.col("valid")).awaitTermination()
    job.finish()
    return job.result().select("id", "type", "amount", "ts", "emit_ts", "held")


def window_word_count_stream(spark: SparkSession, lines: DataFrame, work: str | None = None,
                             length: str = "5 seconds") -> DataFrame:
    """Split-token counts in tumbling windows of ``arrived``, run as a stream.

    ``lines`` is a streaming frame with ``arrived`` and ``line``. The watermark
    follows the latest arrival, so each window is emitted once, in append
    mode, when a later line closes it; the checkpoint keeps the open windows,
    so a restart counts nothing twice. Windows still open when the available
    input ends stay in the checkpoint until later lines close them.
    """
    base = work or fresh_dir(spark, "window-count")
    counts = window_counts(lines, "arrived", split_tokens("line"), length, watermark="0 seconds")
    sink = run_to_sink(counts, base)
    return spark.read.schema(
        "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT").parquet(sink)


def line_stream_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Socket lines landed in a table by an exactly-once stream, byte for byte."""
    base = work or fresh_dir(spark, "line-ingest")
    lines = read_table_stream(spark, folder, "text_lines").where(F.col("source").startswith("socket:"))
    sink = run_to_sink(lines.select("source", "line_no", "arrived", "line"), base)
    return spark.read.schema("source STRING, line_no INT, arrived TIMESTAMP, line STRING").parquet(sink)


def ingestion_stamp(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Socket lines stamped with their arrival time, which then serves as their event time.

    The stamp is the micro-batch's processing time, declared as the stream's
    event-time column (watermark), and each line gets the 5-second window of
    that time it falls in. Lines of one micro-batch share the stamp, so
    ``line_no`` keeps their arrival order.
    """
    base = work or fresh_dir(spark, "ingest-stamp")
    lines = read_table_stream(spark, folder, "text_lines").where(F.col("source").startswith("socket:"))
    stamped = (lines.select("source", "line_no", "line", F.current_timestamp().alias("ingested_at"))
               .withWatermark("ingested_at", "0 seconds")
               .withColumn("window_start", F.window("ingested_at", "5 seconds").start))
    sink = run_to_sink(stamped, base)
    return spark.read.schema(
        "source STRING, line_no INT, line STRING, ingested_at TIMESTAMP, window_start TIMESTAMP").parquet(sink)


# Equivalent SQL (DuckDB dialect): the ingested lines are exactly the socket lines.
LINE_STREAM_INGEST_SQL = """
SELECT source, line_no, arrived, line FROM text_lines WHERE starts_with(source, 'socket:')
"""
