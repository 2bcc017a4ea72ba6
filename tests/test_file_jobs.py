import pytest

from tideflow.plans import files as Fi

from tablepaths import tables
from oracle import assert_same

CASES = [
    ("fs_event_log", Fi.FS_EVENT_LOG_SQL),
    ("listing_changes", Fi.LISTING_CHANGES_SQL),
    ("inbox_file_scan", Fi.INBOX_FILE_SCAN_SQL),
    ("inbox_file_copy", Fi.INBOX_FILE_COPY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_sql(spark, name, sql, scale):
    folder = tables(scale)
    assert_same(getattr(Fi, name)(spark, folder), folder, sql)


def test_copy_twice_writes_once_and_keeps_hidden_prefixes(spark, scratch):
    from tideflow.sources.folders import copy_files, read_folder
    files = spark.createDataFrame(
        [("file:/in/_tmp name.txt", b"x"), ("file:/in/café.log", b""), ("file:/in/a.txt", b"a\r\nb")],
        "path STRING, content BINARY")
    out = scratch + "/outbox"
    first = {r["name"]: r["copied"] for r in copy_files(files, out).collect()}
    again = {r["name"]: r["copied"] for r in copy_files(files, out).collect()}
    assert all(first.values()) and not any(again.values())
    back = {r["name"]: bytes(r["content"]) for r in read_folder(spark, out).collect()}
    assert back == {"_tmp name.txt": b"x", "café.log": b"", "a.txt": b"a\r\nb"}


def test_a_path_is_never_copied_twice(spark, scratch):
    import datetime as dt
    import os
    from tideflow.sources.tables import SCHEMAS
    at = dt.datetime(2026, 3, 2)

    def arrive(*files):
        rows = [(f"file:/landing/inbox/{name}", at + dt.timedelta(hours=hour), len(text), text) for name, hour, text in files]
        spark.createDataFrame(rows, SCHEMAS["inbox_files"]).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox_files.parquet")
        found = Fi.inbox_file_copy(spark, scratch, outbox=f"{scratch}/out", work=f"{scratch}/work")
        return {r["name"]: bytes(r["content"]) for r in found.collect()}

    assert arrive(("a.txt", 2, b"second"), ("a.txt", 1, b"first"), ("b.txt", 1, b"b")) == {"a.txt": b"first", "b.txt": b"b"}
    for name in os.listdir(f"{scratch}/out"):  # whoever reads the outbox takes the files away
        os.remove(f"{scratch}/out/{name}")
    assert arrive(("a.txt", 3, b"third"), ("c.txt", 1, b"c")) == {"c.txt": b"c"}
    assert sorted(n for n in os.listdir(f"{scratch}/out") if not n.endswith(".crc")) == ["c.txt"]
    assert os.listdir(f"{scratch}/out-staging") == []


def test_event_log_resumes_after_the_last_transaction(spark, scratch):
    from oracle import rows_of_spark
    from tideflow.sources.tables import read_table
    events = read_table(spark, tables("odd"), "fs_events")
    for upto in (400, 400, 900, 5000):
        new = events.where(f"txid <= {upto}").repartition(3)  # in no order, earlier ones once more
        new.write.mode("overwrite").parquet(f"{scratch}/fs_events.parquet")
        log = Fi.fs_event_log(spark, scratch, work=f"{scratch}/work")
        assert rows_of_spark(log) == rows_of_spark(Fi.fs_event_log_batch(spark, scratch))
    first = spark.read.parquet(f"{scratch}/work/log/run=0").selectExpr("spark_partition_id() AS p", "txid").collect()
    assert [r.txid for r in first] == sorted(r.txid for r in first)
    assert spark.read.parquet(f"{scratch}/work/log/run=1").count() == 0
