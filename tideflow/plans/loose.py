"""Jobs over loose events: name-to-text maps typed into rows, key counts and changelogs.

``loose_events`` rows carry a ``fields`` map. Shape ``keyed`` maps hold ``id``
and ``key``; shape ``typed`` maps hold ``type``, ``name`` and ``ts`` (epoch
milliseconds). Integers are an optional '-' and decimal digits that fit the
type; anything else, or a missing entry, is null. Text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.records import entry, fields_map, millis_timestamp, render_fields, typed_integer
from tideflow.operators.changelog import apply_changelog, count_changelog
from tideflow.operators.recognize import adjacent_pairs
from tideflow.operators.sequence import running_max
from tideflow.session import fresh_dir
from tideflow.streaming.changelog import merge_count_batches
from tideflow.streaming.sinks import latest_counts
from tideflow.sources.tables import read_table, read_table_stream


def typed_rows(loose: DataFrame) -> DataFrame:
    """Every loose event as ``seq, shape, id, key, type, name, ts``, whatever its shape."""
    f = F.col("fields")
    return loose.select(
        "seq", "shape",
        typed_integer(entry(f, "id"), "bigint").alias("id"),
        entry(f, "key").alias("key"),
        typed_integer(entry(f, "type"), "int").alias("type"),
        entry(f, "name").alias("name"),
        millis_timestamp(typed_integer(entry(f, "ts"), "bigint")).alias("ts"),
    )


def keyed_events(loose: DataFrame) -> DataFrame:
    return typed_rows(loose.where(F.col("shape") == "keyed")).select("seq", "id", "key")


def loose_map_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Loose maps typed into rows with an explicit schema; extra names are ignored."""
    return typed_rows(read_table(spark, folder, "loose_events"))


def keyed_row_filter(spark: SparkSession, folder: str, view: str = "keyed_events") -> DataFrame:
    """Keyed events with key exactly 'a', queried in SQL and printed as ``{id=…, key=…}``."""
    keyed_events(read_table(spark, folder, "loose_events")).createOrReplaceTempView(view)
    kept = spark.sql(f"SELECT seq, id, key FROM {view} WHERE key = 'a'")
    return kept.select("seq", "id", "key",
                       render_fields(("id", F.col("id")), ("key", F.col("key"))).alias("rendered"))


def keyed_row_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keyed events turned back into name-to-text maps in column order (``id``, ``key``).

    The inverse of typing: a typed row becomes the loose map a consumer of
    name-to-value events expects; a null field keeps its name with a null value.
    """
    keyed = keyed_events(read_table(spark, folder, "loose_events"))
    return keyed.select("seq", fields_map(("id", F.col("id")), ("key", F.col("key"))).alias("fields"))


def key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events per key; the null key forms a group whose count is 0."""
    keyed = keyed_events(read_table(spark, folder, "loose_events"))
    return keyed.groupBy("key").agg(F.count("key").alias("cnt"))


def key_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The insert/delete changelog of the running count per key, one change pair per event."""
    keyed = keyed_events(read_table(spark, folder, "loose_events"))
    return count_changelog(keyed, "key", "seq")


def changelog_merge(spark: SparkSession, folder: str, work: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of counts per key, kept current by every micro-batch of keyed events.

    A batch merges its counts into a new version of the table; a replayed batch
    rewrites the same version. Returns the newest version.
    """
    base = work or fresh_dir(spark, "changelog-merge")
    loose = read_table_stream(spark, folder, "loose_events", max_files_per_trigger).where(F.col("shape") == "keyed")
    merge_count_batches(keyed_events(loose), "key", "seq", base).awaitTermination()
    table = latest_counts(spark, f"{base}/counts")
    if table is None:
        return spark.createDataFrame([], "key STRING, cnt BIGINT")
    return table.select("key", "cnt")


def changelog_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts table computed by applying the whole changelog in one batch."""
    keyed = keyed_events(read_table(spark, folder, "loose_events"))
    return apply_changelog(count_changelog(keyed, "key", "seq")).select("key", "cnt")


def in_time_typed(loose: DataFrame) -> DataFrame:
    """Typed events in event-time order, with late rows removed.

    Taken in ``seq`` order, a row is late when its ``ts`` is not greater than
    every earlier ``ts`` (a watermark that advances at every row). Rows without
    ``ts`` are ignored. The kept rows therefore have strictly rising ``ts``.
    """
    typed = typed_rows(loose.where(F.col("shape") == "typed")).where(F.col("ts").isNotNull())
    typed = typed.withColumn("ts_ms", F.unix_millis("ts"))
    marked = running_max(typed, [], "seq", "ts_ms", "_watermark")
    return marked.where(F.col("_watermark").isNull() | (F.col("ts_ms") > F.col("_watermark"))).drop("_watermark")


def adjacent_row_recognize(spark: SparkSession, folder: str) -> DataFrame:
    """Within each type in event-time order, a row named 'a' directly followed by one named 'b'."""
    kept = in_time_typed(read_table(spark, folder, "loose_events"))
    pairs = adjacent_pairs(kept, "type", "ts_ms", F.col("name") == "a", F.col("name") == "b",
                           ["type", "name", "ts", "seq"])
    return pairs.select(
        F.col("a_type").alias("aType"), F.col("b_type").alias("bType"),
        F.col("a_name").alias("a"), F.col("b_name").alias("b"),
        F.col("a_ts").alias("aTs"), F.col("b_ts").alias("bTs"),
        F.col("a_seq").alias("a_seq"), F.col("b_seq").alias("b_seq"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over ``loose_events``.

_KEYED = """
WITH k AS (
  SELECT seq,
         CASE WHEN regexp_full_match(fields['id'], '-?[0-9]+') THEN TRY_CAST(fields['id'] AS BIGINT) END AS id,
         fields['key'] AS key
  FROM loose_events WHERE shape = 'keyed'
)"""

KEYED_ROW_MAPS_SQL = _KEYED + """
SELECT seq, map(['id', 'key'], [CAST(id AS VARCHAR), key]) AS fields FROM k
"""

KEY_COUNT_SQL = _KEYED + """
SELECT key, count(key) AS cnt FROM k GROUP BY key
"""

KEYED_ROW_FILTER_SQL = _KEYED + """
SELECT seq, id, key, '{id=' || coalesce(CAST(id AS VARCHAR), 'null') || ', key=' || key || '}' AS rendered
FROM k WHERE key = 'a'
"""

KEY_COUNT_CHANGELOG_SQL = _KEYED + """,
r AS (
  SELECT seq, key, row_number() OVER (PARTITION BY key ORDER BY seq) AS n FROM k
)
SELECT seq, 'DEL' AS action, key, n - 1 AS cnt FROM r WHERE key IS NOT NULL AND n > 1
UNION ALL
SELECT seq, 'INS', key, n FROM r WHERE key IS NOT NULL
UNION ALL
SELECT seq, 'INS', key, 0 FROM r WHERE key IS NULL AND n = 1
"""

CHANGELOG_MERGE_SQL = KEY_COUNT_SQL

LOOSE_MAP_TO_ROWS_SQL = """
SELECT seq, shape,
       CASE WHEN regexp_full_match(fields['id'], '-?[0-9]+') THEN TRY_CAST(fields['id'] AS BIGINT) END AS id,
       fields['key'] AS key,
       CASE WHEN regexp_full_match(fields['type'], '-?[0-9]+') THEN TRY_CAST(fields['type'] AS INTEGER) END AS type,
       fields['name'] AS name,
       CASE WHEN regexp_full_match(fields['ts'], '-?[0-9]+')
            THEN timezone('UTC', make_timestamp(TRY_CAST(fields['ts'] AS BIGINT) * 1000)) END AS ts
FROM loose_events
"""

ADJACENT_ROW_RECOGNIZE_SQL = """
WITH t AS (
  SELECT seq,
         CASE WHEN regexp_full_match(fields['type'], '-?[0-9]+') THEN TRY_CAST(fields['type'] AS INTEGER) END AS type,
         fields['name'] AS name,
         CASE WHEN regexp_full_match(fields['ts'], '-?[0-9]+') THEN TRY_CAST(fields['ts'] AS BIGINT) END AS ms
  FROM loose_events WHERE shape = 'typed'
),
w AS (
  SELECT *, max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM t WHERE ms IS NOT NULL
),
kept AS (SELECT * FROM w WHERE wm IS NULL OR ms > wm),
n AS (
  SELECT *, lead(seq) OVER p AS nseq, lead(name) OVER p AS nname, lead(ms) OVER p AS nms,
         lead(type) OVER p AS ntype
  FROM kept WINDOW p AS (PARTITION BY type ORDER BY ms, seq)
)
SELECT type AS aType, ntype AS bType, name AS a, nname AS b,
       timezone('UTC', make_timestamp(ms * 1000)) AS aTs, timezone('UTC', make_timestamp(nms * 1000)) AS bTs,
       seq AS a_seq, nseq AS b_seq
FROM n WHERE name = 'a' AND nname = 'b'
"""
