"""Explicit schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred, so a changed file fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tideflow.sources.streams import StreamSource

HEADERS = "ARRAY<STRUCT<key: STRING, value: BINARY>>"
TOPIC_RECORD = (
    f"key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    f"timestamp TIMESTAMP, timestampType INT, headers {HEADERS}"
)

SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "seq_events": "event_id BIGINT, stream STRING, pos BIGINT, ts TIMESTAMP, value STRING",
    "ledger_csv": "file STRING, line_no BIGINT, line STRING",
    "text_lines": "line_id BIGINT, source STRING, line_no INT, arrived TIMESTAMP, line STRING",
    "loose_events": "seq BIGINT, shape STRING, arrived TIMESTAMP, fields MAP<STRING, STRING>",
    "dir_listings": (
        "snap_no INT, taken TIMESTAMP, file_id STRING, path STRING, owner STRING, "
        "length BIGINT, modified TIMESTAMP"
    ),
    "fs_events": (
        "txid BIGINT, seq_in_tx INT, kind STRING, path STRING, owner STRING, src_path STRING, "
        "dst_path STRING, length BIGINT, event_time TIMESTAMP"
    ),
    "cell_puts": (
        "put_id BIGINT, row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"
    ),
    "inbox_files": "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
    "topic_catalog": (
        "topic STRING, partitions INT, replicas INT, cleanup_policy STRING, retention_ms BIGINT"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, tables: str | Mapping[str, StreamSource], name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: of its files in a folder, or of the source given for it.

    A table in a folder is one file or a folder of part files. The path is a pattern, which
    the file source accepts for either; a plain path to a single file it does not.
    """
    if isinstance(tables, Mapping):
        return tables[name].read(spark, SCHEMAS[name])
    options = {"path": f"{table_path(tables, name)[:-1]}[t]"}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return StreamSource("parquet", options).read(spark, SCHEMAS[name])
