"""Jobs over topic records as a consumer receives them (``topic_records``).

Topics: ``signals`` (short codes keyed by device), ``lines`` (text lines),
``greetings`` (4-byte int keys, values ``Hello NN``) and ``audit``. Copies of a
record share ``(topic, partition, offset)`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.codec import int32_from_bytes, utf8_bytes, utf8_text
from tideflow.functions.tokens import split_tokens
from tideflow.operators.cleanup import clean_topics
from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.sequence import running_max
from tideflow.operators.spans import state_spans
from tideflow.operators.wordcount import count_messages, count_tokens
from tideflow.session import fresh_dir
from tideflow.sources.tables import read_table, read_table_stream
from tideflow.sources.topics import (TOPIC_RECORD, TopicTarget, distinct_records, publish, read_published,
                                     topic_records)
from tideflow.streaming import topics as routes
from tideflow.streaming.signals import read_alerts, signal_alert_stream

GREETINGS = "greetings"
SIGNALS = "signals"
LINES = "lines"
AUDIT = "audit"
# Tolerated disorder of signal timestamps, in milliseconds.
SIGNAL_DISORDER_MS = 10


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def record_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and values decoded: 4-byte ints for greeting keys, UTF-8 text otherwise."""
    recs = distinct_records(_records(spark, folder))
    greeting = F.col("topic") == GREETINGS
    return recs.select(
        "topic", "partition", "offset",
        F.when(greeting, int32_from_bytes("key")).alias("key_int"),
        F.when(~greeting, utf8_text("key")).alias("key_text"),
        utf8_text("value").alias("value_text"))


def greeting_text(n) -> F.Column:
    """``Hello `` and the number, zero-padded to two characters; null for a null number."""
    return F.when(n.isNotNull(), F.concat(F.lit("Hello "), F.format_string("%02d", n)))


def greeting_check(spark: SparkSession, folder: str) -> DataFrame:
    """Greeting records decoded, with whether each value matches its key."""
    recs = topic_records(_records(spark, folder), GREETINGS)
    decoded = recs.select("partition", "offset", int32_from_bytes("key").alias("key_int"),
                          utf8_text("value").alias("value"))
    return decoded.withColumn(
        "matches", F.coalesce(F.col("value") == greeting_text(F.col("key_int")), F.lit(False)))


def even_halves_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Even greeting keys, sorted ascending and halved, with their 0-based position."""
    recs = topic_records(_records(spark, folder), GREETINGS)
    xs = recs.select("partition", "offset", int32_from_bytes("key").alias("x")).where(
        F.col("x").isNotNull() & (F.col("x") % 2 == 0))
    indexed = sorted_with_index(xs, ["x", "partition", "offset"], "n")
    return indexed.select("n", F.expr("x div 2").cast("int").alias("half")).sortWithinPartitions("n")


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct records, re-delivered copies, offset range and missing offsets.

    Counted in two levels, first per record then per partition, each a
    partial aggregate, so no partition's records are gathered in one place.
    """
    per_record = _records(spark, folder).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"))
    summary = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("_n") - 1).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    return summary.withColumn(
        "missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))


def record_header_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every header of every record, with its position in the record's list."""
    recs = distinct_records(_records(spark, folder))
    return recs.select("topic", "partition", "offset", F.posexplode("headers").alias("idx", "h")).select(
        "topic", "partition", "offset", F.col("idx").cast("int").alias("idx"),
        F.col("h.key").alias("header_key"), F.col("h.value").alias("header_value"))


def catalog_checked(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records flagged ``known`` (topic in the catalog) and ``partition_ok``."""
    cat = catalog.select("topic", F.col("partitions").alias("_partitions"), F.lit(True).alias("_known"))
    joined = records.join(cat, "topic", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    ok = known & (F.col("partition") >= 0) & (F.col("partition") < F.col("_partitions"))
    return joined.select("topic", "partition", "offset", known.alias("known"),
                         F.coalesce(ok, F.lit(False)).alias("partition_ok"))


def record_catalog_check(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Records validated against the topic catalog; failing records are also written to a
    quarantine table, and all records are returned with their flags."""
    checked = catalog_checked(distinct_records(_records(spark, folder)), read_table(spark, folder, "topic_catalog"))
    target = quarantine or fresh_dir(spark, "quarantine")
    checked.where(~F.col("partition_ok")).write.mode("overwrite").parquet(target)
    return checked


def with_signal_watermark(recs: DataFrame, disorder_ms: int = SIGNAL_DISORDER_MS) -> DataFrame:
    """Add ``watermark`` (largest timestamp at a lower offset of the partition, less the
    disorder) and ``late`` (timestamp before the watermark).

    ``recs`` are the records of one topic; re-delivered copies (same partition
    and offset) are kept once, inside the same shuffle as the scan.
    """
    # The timestamp travels as microseconds only, so the running scan and its
    # per-chunk summary shuffle identical rows and share one exchange.
    micros = recs.withColumn("_ts_us", F.unix_micros("timestamp")).drop("timestamp")
    marked = running_max(micros, ["partition"], "offset", "_ts_us", "_max_us", distinct_order=True) \
        .withColumn("timestamp", F.timestamp_micros("_ts_us"))
    wm = F.timestamp_micros(F.col("_max_us") - F.lit(disorder_ms * 1000))
    return marked.withColumn("watermark", wm).withColumn(
        "late", F.coalesce(F.col("timestamp") < F.col("watermark"), F.lit(False))).drop("_ts_us", "_max_us")


def signal_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Signal records marked late against a watermark with 10 ms tolerated disorder."""
    recs = _records(spark, folder).where(F.col("topic") == SIGNALS).select("partition", "offset", "timestamp")
    return with_signal_watermark(recs).select("partition", "offset", "timestamp", "watermark", "late")


def signal_pairs(signals: DataFrame) -> DataFrame:
    """Qualifying signals (second character 'a') that are followed by another in their group.

    Groups are the first character of the value; within a group, records are
    ordered by ``(timestamp, partition, offset)``. Every qualifying record but
    the last of its group starts a pair, so the job only needs each group's
    last qualifying record: a partial aggregate, whatever the group's size.
    """
    q = signals.where((F.length("value") >= 2) & (F.substring("value", 2, 1) == "a"))
    order = F.struct("timestamp", "partition", "offset")
    q = q.withColumn("group_key", F.substring("value", 1, 1)).withColumn("_order", order)
    last = q.groupBy("group_key").agg(F.max("_order").alias("_last"))
    return q.join(last, "group_key").where(F.col("_order") < F.col("_last")).select(
        "partition", "offset", "group_key", "value", "timestamp")


def signal_pair_alerts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The pair alerts computed over the whole topic in one batch."""
    recs = _records(spark, folder).where(F.col("topic") == SIGNALS)
    marked = with_signal_watermark(recs).where(~F.col("late"))
    signals = marked.select("partition", "offset", "timestamp", utf8_text("value").alias("value")).where(
        F.col("value").isNotNull())
    return signal_pairs(signals)


def signal_pair_alerts(spark: SparkSession, folder: str, work: str | None = None,
                       target: TopicTarget | None = None) -> DataFrame:
    """The first record of each pair of successive 'a'-state signals per unit, late records
    dropped, computed continuously from the ``signals`` topic from its earliest record.

    Each micro-batch publishes its alerts to ``signals-out`` (a folder topic
    under the shared folder unless ``target`` is given); state and alerts are
    versioned per batch, so a restart neither loses nor repeats alerts.
    Returns every alert written.
    """
    base = work or fresh_dir(spark, "signal-alerts")
    dest = target or TopicTarget("signals-out", path=f"{base}/topics")
    stream = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == SIGNALS)
    signal_alert_stream(stream, base, dest).awaitTermination()
    return read_alerts(spark, base)


def device_state_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's timeline of states (second character of its signals): from when until when."""
    signals = topic_records(_records(spark, folder), SIGNALS).select(
        F.col("key").alias("device"), "timestamp", "partition", "offset", F.substring(utf8_text("value"), 2, 1).alias("state"))
    return state_spans(signals.where("device IS NOT NULL AND state <> ''"), "device", ["timestamp", "partition", "offset"], "state")


def topic_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """What each topic keeps once its cleanup policy has been applied."""
    return clean_topics(_records(spark, folder), read_table(spark, folder, "topic_catalog"))


def running_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final running count per split token over the ``lines`` topic, in one batch."""
    recs = topic_records(_records(spark, folder), LINES)
    counts = count_tokens(recs, split_tokens(utf8_text("value"))).withColumnRenamed("count", "cnt")
    return count_messages(counts)


def running_word_count(spark: SparkSession, folder: str, work: str | None = None,
                       target: TopicTarget | None = None) -> DataFrame:
    """A running count per split token over the ``lines`` topic, consumed from the earliest
    record; every micro-batch publishes its updated counts as ``word: n`` keyed by word to
    ``counts-out``. Returns the latest published count per word.

    Records are first kept once each, so that re-delivered copies count once; what is remembered
    of them are ranges of offsets. The counts live in the checkpoint, so a restart neither loses
    nor repeats counts, and each batch's publish replaces its own earlier attempt.
    """
    base = work or fresh_dir(spark, "running-count")
    dest = target or TopicTarget("counts-out", path=f"{base}/topics")
    arrived = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == LINES)
    routes.archive(arrived, f"{base}/lines", f"{base}/lines-checkpoint").awaitTermination()
    recs = spark.readStream.schema(TOPIC_RECORD).parquet(f"{base}/lines")
    counts = count_tokens(recs, split_tokens(utf8_text("value"))).withColumnRenamed("count", "cnt")
    updates = count_messages(counts)

    def send(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(utf8_bytes("word").alias("key"), utf8_bytes("message").alias("value")),
                dest, batch_id)

    (updates.writeStream.outputMode("update").foreachBatch(send)
        .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
        .start().awaitTermination())
    published = read_published(spark, dest).select(
        utf8_text("key").alias("word"), utf8_text("value").alias("message"))
    cnt = F.substring_index("message", ": ", -1).cast("long")
    latest = published.groupBy("word").agg(F.max_by("message", cnt).alias("message"), F.max(cnt).alias("cnt"))
    return latest.select("word", "cnt", "message")


def lines_publish(spark: SparkSession, folder: str, target: TopicTarget | None = None) -> DataFrame:
    """Socket lines published as keyless records, then read back from the earliest record."""
    lines = read_table(spark, folder, "text_lines").where(F.col("source").startswith("socket:"))
    dest = target or TopicTarget("lines-out", path=fresh_dir(spark, "topics"))
    publish(lines.select(utf8_bytes("line").alias("value")), dest)
    return read_published(spark, dest).select(utf8_text("value").alias("value_text"), "key")


def routed_publish(spark: SparkSession, folder: str, target: TopicTarget | None = None) -> DataFrame:
    """Greetings republished with their own key and an explicit partition, read back."""
    recs = topic_records(_records(spark, folder), GREETINGS)
    dest = target or TopicTarget("greetings-routed", path=fresh_dir(spark, "topics"))
    source = F.array(
        F.struct(F.lit("src-partition").alias("key"), utf8_bytes(F.col("partition").cast("string")).alias("value")),
        F.struct(F.lit("src-offset").alias("key"), utf8_bytes(F.col("offset").cast("string")).alias("value")))
    publish(recs.select("key", "value", "partition", source.alias("headers")), dest)
    back = read_published(spark, dest)

    def header(name: str):
        return utf8_text(F.filter("headers", lambda h: h["key"] == name)[0]["value"])

    return back.select(header("src-partition").cast("int").alias("src_partition"),
                       header("src-offset").cast("long").alias("src_offset"),
                       "key", "value", "partition")


def topic_route_forward(spark: SparkSession, folder: str, target: str = "audit-forward",
                        work: str | None = None) -> DataFrame:
    """The ``audit`` topic forwarded unchanged by a streaming route, read back from the target."""
    base = work or fresh_dir(spark, "route")
    dest = TopicTarget(target, path=f"{base}/topics")
    stream = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == AUDIT)
    routes.forward(stream, dest, f"{base}/checkpoint").awaitTermination()
    return read_published(spark, dest).select("src_partition", "src_offset", "key", "value", "headers")


def topic_archive(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All topics consumed from the earliest record and merged once each into an archive."""
    base = work or fresh_dir(spark, "archive")
    stream = read_table_stream(spark, folder, "topic_records")
    routes.archive(stream, f"{base}/archive", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(TOPIC_RECORD).parquet(f"{base}/archive").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over ``topic_records`` and ``topic_catalog``.

_DISTINCT = """
WITH r AS (
  SELECT * FROM topic_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

_INT_KEY = """CASE WHEN octet_length(key) = 4 THEN
  CAST(CASE WHEN ('0x' || hex(key))::BIGINT >= 2147483648 THEN ('0x' || hex(key))::BIGINT - 4294967296
            ELSE ('0x' || hex(key))::BIGINT END AS INTEGER) END"""

RECORD_DECODE_SQL = _DISTINCT + f"""
SELECT topic, "partition", "offset",
       CASE WHEN topic = 'greetings' THEN {_INT_KEY} END AS key_int,
       CASE WHEN topic <> 'greetings' THEN decode(key) END AS key_text,
       decode(value) AS value_text
FROM r
"""

GREETING_CHECK_SQL = _DISTINCT + f""",
g AS (SELECT "partition", "offset", {_INT_KEY} AS key_int, decode(value) AS value FROM r WHERE topic = 'greetings')
SELECT "partition", "offset", key_int, value,
       coalesce(value = 'Hello ' || CASE WHEN key_int BETWEEN 0 AND 9 THEN '0' ELSE '' END || key_int::VARCHAR,
                false) AS matches
FROM g
"""

EVEN_HALVES_SORTED_SQL = _DISTINCT + f""",
g AS (SELECT {_INT_KEY} AS x FROM r WHERE topic = 'greetings')
SELECT row_number() OVER (ORDER BY x) - 1 AS n, CAST(x // 2 AS INTEGER) AS half
FROM g WHERE x IS NOT NULL AND x % 2 = 0
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS copies,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM topic_records GROUP BY topic, "partition"
"""

RECORD_HEADER_LIST_SQL = _DISTINCT + """
SELECT topic, "partition", "offset", CAST(i - 1 AS INTEGER) AS idx,
       headers[i].key AS header_key, headers[i].value AS header_value
FROM r, range(1, coalesce(len(headers), 0) + 1) t(i)
"""

RECORD_CATALOG_CHECK_SQL = _DISTINCT + """
SELECT r.topic, r."partition", r."offset", c.topic IS NOT NULL AS known,
       coalesce(c.topic IS NOT NULL AND r."partition" >= 0 AND r."partition" < c.partitions, false) AS partition_ok
FROM r LEFT JOIN topic_catalog c ON c.topic = r.topic
"""

SIGNAL_LATE_FLAGS_SQL = _DISTINCT + """,
s AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MILLISECOND AS watermark
  FROM r WHERE topic = 'signals'
)
SELECT "partition", "offset", "timestamp", watermark, coalesce("timestamp" < watermark, false) AS late FROM s
"""

SIGNAL_PAIR_ALERTS_SQL = _DISTINCT + """,
s AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS value,
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MILLISECOND AS wm
  FROM r WHERE topic = 'signals'
),
q AS (
  SELECT *, substr(value, 1, 1) AS group_key FROM s
  WHERE value IS NOT NULL AND NOT coalesce("timestamp" < wm, false)
    AND length(value) >= 2 AND substr(value, 2, 1) = 'a'
),
n AS (
  SELECT *, lead("offset") OVER (PARTITION BY group_key ORDER BY "timestamp", "partition", "offset") AS nxt FROM q
)
SELECT "partition", "offset", group_key, value, "timestamp" FROM n WHERE nxt IS NOT NULL
"""

RUNNING_WORD_COUNT_SQL = _DISTINCT + """,
l AS (SELECT decode(value) AS line FROM r WHERE topic = 'lines' AND value IS NOT NULL),
t AS (
  SELECT unnest(CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_][\\s\\S]*[A-Za-z0-9_]')
                     THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                     ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END) AS word
  FROM l
)
SELECT word, count(*) AS cnt, word || ': ' || count(*)::VARCHAR AS message FROM t GROUP BY word
"""

LINES_PUBLISH_SQL = """
SELECT line AS value_text, NULL::BLOB AS key FROM text_lines WHERE starts_with(source, 'socket:')
"""

ROUTED_PUBLISH_SQL = _DISTINCT + """
SELECT "partition" AS src_partition, "offset" AS src_offset, key, value, "partition"
FROM r WHERE topic = 'greetings'
"""

TOPIC_ROUTE_FORWARD_SQL = _DISTINCT + """
SELECT "partition" AS src_partition, "offset" AS src_offset, key, value, headers
FROM r WHERE topic = 'audit'
"""

TOPIC_ARCHIVE_SQL = _DISTINCT + """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, headers FROM r
"""

DEVICE_STATE_SPANS_SQL = _DISTINCT + """,
s AS (
  SELECT key AS device, substr(decode(value), 2, 1) AS state, "timestamp" AS t, "partition" AS p, "offset" AS o
  FROM r WHERE topic = 'signals' AND key IS NOT NULL AND length(decode(value)) >= 2
),
d AS (
  SELECT *, coalesce(state <> lag(state) OVER w, true) AS begins FROM s WINDOW w AS (PARTITION BY device ORDER BY t, p, o)
),
n AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY device ORDER BY t, p, o) - 1 AS span_no FROM d
),
g AS (SELECT device, span_no, any_value(state) AS state, min(t) AS started, count(*) AS records FROM n GROUP BY device, span_no)
SELECT device, span_no::BIGINT AS span_no, state, started,
       lead(started) OVER (PARTITION BY device ORDER BY span_no) AS ended, records
FROM g
"""

TOPIC_CLEANUP_SQL = _DISTINCT + """,
c AS (SELECT r.*, cleanup_policy, retention_ms, (SELECT max("timestamp") FROM r) AS now
      FROM r LEFT JOIN topic_catalog USING (topic))
SELECT topic, "partition", "offset", key, value, "timestamp" FROM c
WHERE CASE WHEN cleanup_policy = 'delete' THEN retention_ms = -1 OR "timestamp" >= now - to_milliseconds(retention_ms)
           WHEN cleanup_policy = 'compact' THEN key IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
             SELECT 1 FROM r later WHERE later.topic = c.topic AND later."partition" = c."partition"
             AND later.key = c.key AND later."offset" > c."offset")
           ELSE true END
"""
