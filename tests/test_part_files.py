"""Streamed jobs over tables that are folders of part files, whatever order the files are read in."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tablepaths import tables
from tideflow.plans import files, ledger, loose, sequences, streams, text, topics
from tideflow.sources.tables import read_table

TABLES = ["seq_events", "loose_events", "text_lines", "topic_records", "fs_events", "inbox_files", "ledger_csv"]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The small tables, dealt over four part files each without regard to order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        df = read_table(spark, tables("sf0.001"), name)
        df.repartition(4, F.xxhash64(*[c for c, t in df.dtypes if not t.startswith(("map", "array"))])).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


ONE_BATCH = [
    streams.stream_first_followed_pair, streams.stream_key_count_changelog, streams.line_stream_ingest,
    loose.changelog_merge, topics.topic_archive, topics.topic_route_forward, topics.running_word_count,
    topics.signal_pair_alerts, files.fs_event_log, files.inbox_file_scan, files.inbox_file_copy,
]


@pytest.mark.parametrize("job", ONE_BATCH, ids=lambda j: j.__name__)
def test_part_files_give_what_one_file_gives(spark, parts, job):
    got = rows_of_spark(job(spark, parts))
    assert got and got == rows_of_spark(job(spark, tables("sf0.001")))


def test_every_line_gets_an_ingestion_stamp(spark, parts):
    assert streams.ingestion_stamp(spark, parts).count() == text.socket_lines(spark, parts).count()


@pytest.mark.parametrize("job, batch", [
    (streams.stream_first_followed_pair, sequences.first_followed_pair),
    (streams.stream_key_count_changelog, loose.key_count_changelog),
    (loose.changelog_merge, loose.changelog_merge_batch),
    (streams.stream_ledger_delayed_emit, ledger.ledger_delayed_emit),
], ids=["pairs", "changelog", "merge", "delays"])
def test_one_file_per_batch_in_any_order(spark, parts, job, batch):
    assert rows_of_spark(job(spark, parts, max_files_per_trigger=1)) == rows_of_spark(batch(spark, parts))
