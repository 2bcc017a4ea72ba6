"""Jobs over file-system events, file listings and a watched landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators.fsevents import listing_changes as derive_changes
from tideflow.operators.fsevents import project_events
from tideflow.operators.inventory import files_at_end
from tideflow.session import fresh_dir
from tideflow.sources.folders import (COPIED_SCHEMA, FILE_SCHEMA, copy_files, direct_children, first_versions,
                                      read_folder)
from tideflow.sources.tables import read_table, read_table_stream
from tideflow.streaming.sinks import latest_version, merge_new_rows, read_merged, versions

EVENT_LOG_SCHEMA = ("txid BIGINT, seq_in_tx INT, kind STRING, path STRING, owner STRING, "
                    "src_path STRING, dst_path STRING")

LANDING = "file:/landing/inbox/"


def fs_event_log(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The file-system event log in the order of its transactions, one row per event, reduced to
    the fields its kind carries.

    The last transaction taken is stored beside the log. A later run reads only what comes after
    it, whatever files the events lie in, and adds that to the log; a run that was cut short is
    done again in place.
    """
    base = work or fresh_dir(spark, "fs-events")
    events, done = read_table(spark, folder, "fs_events"), versions(spark, f"{base}/last")
    last = latest_version(spark, f"{base}/last", "txid BIGINT").first()["txid"] if done else None
    if last is not None:
        events = events.where(F.col("txid") > last)
    run, order = len(done), ["txid", "seq_in_tx"]
    project_events(events.dropDuplicates(order)).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("overwrite").parquet(f"{base}/log/run={run}")
    log = read_merged(spark, f"{base}/log", EVENT_LOG_SCHEMA)
    log.agg(F.max("txid").alias("txid")).write.mode("overwrite").parquet(f"{base}/last/v={run}")
    return log


def fs_event_log_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The same log computed in one batch."""
    events = read_table(spark, folder, "fs_events").dropDuplicates(["txid", "seq_in_tx"])
    return project_events(events)


def file_inventory_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The files that exist at the end of the event log, with owner and length, renames followed."""
    return files_at_end(read_table(spark, folder, "fs_events"))


def listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Create, unlink, rename and close events between successive listings of a file tree."""
    return derive_changes(read_table(spark, folder, "dir_listings"))


def taken_inbox_files(files: DataFrame) -> DataFrame:
    """What a watcher of the landing folder takes: direct children not hidden, first version per path."""
    return first_versions(direct_children(files, LANDING))


def inbox_file_scan(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Each landing-folder file taken once, at its first version, by a watching stream.

    Taken paths are kept in a table next to the stream's checkpoint, so a later
    version of a taken path, in the same or a later batch, is not taken again.
    Source rows are only read.
    """
    base = work or fresh_dir(spark, "inbox-scan")
    files = direct_children(read_table_stream(spark, folder, "inbox_files"), LANDING)
    merge_new_rows(files, ["path"], f"{base}/taken", f"{base}/checkpoint",
                   earliest="modificationTime").awaitTermination()
    return read_merged(spark, f"{base}/taken", FILE_SCHEMA).select(
        "path", "modificationTime", "length", "content")


def inbox_file_copy(spark: SparkSession, folder: str, outbox: str | None = None,
                    work: str | None = None) -> DataFrame:
    """Landing-folder files copied once each to an outbox under their own names, then read back.

    A watching stream takes each path's first version. Every micro-batch logs the paths that it
    copied in a table beside the checkpoint, and takes no path that the log holds, so neither a
    restart nor a later version copies a path twice, also when the outbox has been emptied since.
    """
    base = work or fresh_dir(spark, "inbox-copy")
    target = outbox or f"{base}/outbox"

    def copy_batch(batch: DataFrame, batch_id: int) -> None:
        session, done = batch.sparkSession, versions(spark, f"{base}/copied")
        if batch_id in done:
            return
        files = first_versions(batch)
        if done:
            copied = session.read.schema(f"{COPIED_SCHEMA}, v INT").parquet(f"{base}/copied").where(F.col("v") < batch_id)
            files = files.join(copied.select("path"), "path", "left_anti")
        copy_files(files, target).write.mode("overwrite").parquet(f"{base}/copied/v={batch_id}")

    files = direct_children(read_table_stream(spark, folder, "inbox_files"), LANDING)
    (files.writeStream.foreachBatch(copy_batch).option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination())
    return read_folder(spark, target)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).

FS_EVENT_LOG_SQL = """
SELECT txid, seq_in_tx, kind,
       CASE WHEN kind IN ('CREATE', 'CLOSE', 'UNLINK') THEN path END AS path,
       CASE WHEN kind = 'CREATE' THEN owner END AS owner,
       CASE WHEN kind = 'RENAME' THEN src_path END AS src_path,
       CASE WHEN kind = 'RENAME' THEN dst_path END AS dst_path
FROM (SELECT DISTINCT * FROM fs_events)
"""

LISTING_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT snap_no, file_id, path, owner, length, modified FROM dir_listings),
s AS (SELECT DISTINCT snap_no AS s FROM l WHERE snap_no > (SELECT min(snap_no) FROM l))
SELECT s.s AS snap_no, 'CREATE' AS kind, n.file_id, n.path, n.owner, NULL AS src_path, NULL AS dst_path
FROM s JOIN l n ON n.snap_no = s.s
WHERE NOT EXISTS (SELECT 1 FROM l o WHERE o.snap_no = s.s - 1 AND o.file_id = n.file_id)
UNION ALL
SELECT s.s, 'UNLINK', o.file_id, o.path, NULL, NULL, NULL
FROM s JOIN l o ON o.snap_no = s.s - 1
WHERE NOT EXISTS (SELECT 1 FROM l n WHERE n.snap_no = s.s AND n.file_id = o.file_id)
UNION ALL
SELECT s.s, 'RENAME', n.file_id, NULL, NULL, o.path, n.path
FROM s JOIN l n ON n.snap_no = s.s JOIN l o ON o.snap_no = s.s - 1 AND o.file_id = n.file_id
WHERE o.path <> n.path
UNION ALL
SELECT s.s, 'CLOSE', n.file_id, n.path, NULL, NULL, NULL
FROM s JOIN l n ON n.snap_no = s.s JOIN l o ON o.snap_no = s.s - 1 AND o.file_id = n.file_id
WHERE o.length <> n.length OR o.modified <> n.modified
"""

_TAKEN = """
WITH d AS (
  SELECT * FROM inbox_files
  WHERE starts_with(path, 'file:/landing/inbox/')
    AND NOT contains(substr(path, length('file:/landing/inbox/') + 1), '/')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
)
SELECT path, arg_min(modificationTime, modificationTime) AS modificationTime,
       arg_min(length, modificationTime) AS length, arg_min(content, modificationTime) AS content
FROM d GROUP BY path"""

INBOX_FILE_SCAN_SQL = _TAKEN

INBOX_FILE_COPY_SQL = f"""
SELECT regexp_extract(path, '[^/]*$') AS name, content, length FROM ({_TAKEN})
"""
