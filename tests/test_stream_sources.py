"""Streamed jobs on sources of several formats, and records delivered again much later."""

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tablepaths import tables
from tideflow.plans import streams, text, topics
from tideflow.sources.streams import StreamSource
from tideflow.sources.tables import SCHEMAS, read_table


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # JSON writes milliseconds by default


def _source(spark, scratch, table, fmt):
    rows = read_table(spark, tables("odd"), table)
    path = f"{scratch}/{table}"
    if fmt == "text":
        rows.select(F.to_json(F.struct("*"), {"timestampFormat": MICROSECONDS}).alias("value")).write.text(path)
        row = f"""from_json(value, '{SCHEMAS[table]}', map('timestampFormat', "{MICROSECONDS}"))"""
        return {table: StreamSource("text", {"path": path}, {c: f"{row}.{c}" for c in rows.columns})}
    rows.write.format(fmt).option("timestampFormat", MICROSECONDS).save(path)
    return {table: StreamSource(fmt, {"path": path, "maxFilesPerTrigger": "1", "timestampFormat": MICROSECONDS})}


@pytest.mark.parametrize("fmt", ["parquet", "json", "text"])
def test_jobs_give_the_same_rows_from_every_format(spark, scratch, fmt):
    folder = tables("odd")
    lines = streams.line_stream_ingest(spark, _source(spark, scratch, "text_lines", fmt))
    assert rows_of_spark(lines) == rows_of_spark(text.socket_lines(spark, folder).select("source", "line_no", "arrived", "line"))
    counts = topics.running_word_count(spark, _source(spark, scratch, "topic_records", fmt))
    assert rows_of_spark(counts) == rows_of_spark(topics.running_word_count_batch(spark, folder))


def test_columns_take_other_names_and_missing_ones_are_null(spark, scratch):
    spark.createDataFrame([("one",), ("two",)], "value STRING").write.text(f"{scratch}/in")
    source = StreamSource("text", {"path": f"{scratch}/in"}, {"line": "upper(value)", "source": "'socket:test'"})
    got = streams.line_stream_ingest(spark, {"text_lines": source}).collect()
    assert sorted(tuple(r) for r in got) == [("socket:test", None, None, "ONE"), ("socket:test", None, None, "TWO")]


def test_copies_in_later_batches_change_nothing(spark, scratch):
    records = read_table(spark, tables("odd"), "topic_records")
    path = f"{scratch}/topic_records.parquet"
    jobs = (topics.topic_archive, topics.topic_route_forward, topics.running_word_count)

    def run():
        return [rows_of_spark(job(spark, scratch, work=f"{scratch}/{job.__name__}")) for job in jobs]

    records.where("offset % 3 <> 1").coalesce(1).write.parquet(path)
    run()
    records.coalesce(1).write.mode("append").parquet(path)
    every = run()
    assert every == [rows_of_spark(job(spark, tables("odd"))) for job in jobs]
    records.where("offset % 2 = 0").coalesce(1).write.mode("append").parquet(path)
    assert run() == every
