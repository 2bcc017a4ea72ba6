import os
import shutil

from pyspark.sql import functions as F

from tideflow.plans import loose, sequences, streams, text

from tablepaths import tables
from oracle import rows_of_spark


def _split_table(spark, src_folder, name, out_folder, order_col, parts):
    """Copy one table into several files of rising ``order_col``, one micro-batch each."""
    from tideflow.sources.tables import read_table
    df = read_table(spark, src_folder, name)
    bounds = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order_col) <= edges[i + 1])
        tmp = os.path.join(out_folder, f"_part{i}")
        df.where(cond).coalesce(1).write.parquet(tmp)
        (part,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        shutil.copy(os.path.join(tmp, part), os.path.join(out_folder, f"{i:03d}-{name}.parquet"))


def test_registered_stream_pairs_equal_batch(spark):
    folder = tables("odd")
    assert rows_of_spark(streams.stream_first_followed_pair(spark, folder)) == \
        rows_of_spark(sequences.first_followed_pair(spark, folder))


def test_line_ingest_keeps_every_line_once(spark):
    folder = tables("odd")
    got = rows_of_spark(streams.line_stream_ingest(spark, folder))
    want = rows_of_spark(text.socket_lines(spark, folder).select("source", "line_no", "arrived", "line"))
    assert got == want


def test_ingestion_stamp_is_shared_per_batch(spark):
    out = streams.ingestion_stamp(spark, tables("sf0.001"))
    assert out.count() == text.socket_lines(spark, tables("sf0.001")).count()
    assert out.select("ingested_at").distinct().count() == 1


def test_merge_new_rows_keeps_each_key_once_across_restarts(spark, scratch):
    from tideflow.streaming.sinks import merge_new_rows, read_merged
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    schema = "k BIGINT, v STRING"
    work = os.path.join(scratch, "work")

    def add(name, rows):
        tmp = os.path.join(scratch, "tmp-" + name)
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        (part,) = [p for p in os.listdir(tmp) if p.endswith(".parquet")]
        shutil.copy(os.path.join(tmp, part), os.path.join(src, name + ".parquet"))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
        merge_new_rows(stream, ["k"], work + "/t", work + "/cp").awaitTermination()

    add("a", [(1, "x"), (2, "y"), (2, "y")])
    run()
    add("b", [(2, "y"), (3, "z")])
    run()
    run()
    got = sorted(tuple(r) for r in read_merged(spark, work + "/t", schema).collect())
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def _timer_stream(spark, scratch, batches):
    """Stream the given row batches (one file each) through the timer stream; return rows."""
    import datetime as dt
    from tideflow.streaming.timers import delayed_emit_stream
    schema = "id BIGINT, type STRING, amount INT, ts TIMESTAMP"
    src = os.path.join(scratch, "timer-src")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"b={i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src).drop("b")
    out = delayed_emit_stream(stream, "type", F.col("amount") == 200, 3, tiebreak=["id"])
    sink = streams.run_to_sink(out, os.path.join(scratch, "timer-work"))
    marker = dt.datetime(2000, 1, 2)
    return [r for r in spark.read.parquet(sink).collect() if r["ts"] < marker]


def test_timer_stream_matches_the_nine_row_example(spark, scratch):
    import datetime as dt
    # Rows 1..9 cycle through types a, b, c with amount 100 * i at second i; the
    # later marker rows of every type move the watermark past all deadlines.
    rows = [(i, "abc"[(i - 1) % 3], 100 * i, dt.datetime(2000, 1, 1, 0, 0, i)) for i in range(1, 10)]
    markers = [(100 + j, t, 1, dt.datetime(2000, 1, 2, 0, 0, j)) for j, t in enumerate("abc")]
    got = _timer_stream(spark, scratch, [rows[:4], rows[4:], markers, [(200, "a", 1, dt.datetime(2000, 1, 3))]])
    ordered = sorted(got, key=lambda r: (r["emit_ts"], r["held"]))
    assert [r["id"] for r in ordered] == [1, 3, 4, 5, 2, 6, 7, 8, 9]
    assert [r["emit_ts"] for r in ordered if r["held"]] == [dt.datetime(2000, 1, 1, 0, 0, 5)]


def test_timer_stream_slot_keeps_latest_held_row(spark, scratch):
    import datetime as dt
    rows = [(1, "k", 200, dt.datetime(2000, 1, 1, 0, 0, 1)), (2, "k", 200, dt.datetime(2000, 1, 1, 0, 0, 2))]
    later = [(3, "k", 1, dt.datetime(2000, 1, 2)), (4, "k", 1, dt.datetime(2000, 1, 3))]
    got = _timer_stream(spark, scratch, [rows, later[:1], later[1:]])
    assert sorted((r["emit_ts"].second, r["id"]) for r in got if r["held"]) == [(4, 2), (5, 2)]


def test_pattern_stream_pairs_per_first_character(spark, scratch):
    import datetime as dt
    from tideflow.operators.pattern_spec import Pattern
    from tideflow.streaming.patterns import match_stream
    # Signal-like values keyed by their first character, arriving out of order across files.
    values = "xa1 ya1 xb2 xa3 x ya2 xa4".split()
    rows = [(i, v, dt.datetime(2000, 1, 1, 0, 0, i)) for i, v in enumerate(values)]
    schema = "offset BIGINT, value STRING, ts TIMESTAMP"
    src = os.path.join(scratch, "sig")
    order = [[rows[1], rows[0], rows[3]], [rows[2], rows[5], rows[4], rows[6]],
             [(99, "xz", dt.datetime(2000, 1, 2)), (98, "yz", dt.datetime(2000, 1, 2))],
             [(97, "q", dt.datetime(2000, 1, 3))]]
    for i, part in enumerate(order):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(src, f"b={i}"))
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(src)
              .drop("b").withColumn("unit", F.substring("value", 1, 1)))
    pattern = Pattern.begin("pair", F.substring("value", 2, 1) == "a").times(2)
    out = match_stream(stream, pattern, "unit", "ts", ["offset"], ["value"], watermark="5 seconds")
    sink = streams.run_to_sink(out, os.path.join(scratch, "work"))
    firsts = sorted(r["value"][0] for r in spark.read.parquet(sink).collect())
    assert firsts == ["xa1", "xa3", "ya1"]


def test_signal_alerts_stream_equals_batch_across_batches_and_restart(spark, scratch):
    from tideflow.plans import topics
    from tideflow.sources.tables import SCHEMAS
    from tideflow.streaming.signals import read_alerts, signal_alert_stream
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _split_table(spark, tables("sf0.01"), "topic_records", staged, "offset", 4)
    later = os.path.join(scratch, "later")
    os.makedirs(later)
    for name in sorted(os.listdir(staged))[2:]:
        shutil.move(os.path.join(staged, name), os.path.join(later, name))
    work = os.path.join(scratch, "work")

    def run():
        src = (spark.readStream.format("parquet").schema(SCHEMAS["topic_records"])
               .option("pathGlobFilter", "*-topic_records.parquet").option("maxFilesPerTrigger", "1")
               .load(staged).where(F.col("topic") == "signals"))
        signal_alert_stream(src, work).awaitTermination()

    run()
    for name in sorted(os.listdir(later)):
        shutil.move(os.path.join(later, name), os.path.join(staged, name))
    run()
    got = rows_of_spark(read_alerts(spark, work))
    want = rows_of_spark(topics.signal_pair_alerts_batch(spark, tables("sf0.01")))
    assert got == want


def test_batched_pairs_equal_batch_across_batches_and_restart(spark, scratch):
    from tideflow.streaming.pairs import finish_pairs, first_followed_batches, read_matches
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    _split_table(spark, tables("sf0.01"), "seq_events", staged, "pos", 5)
    later = os.path.join(scratch, "later")
    os.makedirs(later)
    for name in sorted(os.listdir(staged))[3:]:
        shutil.move(os.path.join(staged, name), os.path.join(later, name))
    work = os.path.join(scratch, "work")

    def run():
        src = (spark.readStream.format("parquet")
               .schema("event_id BIGINT, stream STRING, pos BIGINT, ts TIMESTAMP, value STRING")
               .option("pathGlobFilter", "*-seq_events.parquet").option("maxFilesPerTrigger", "1").load(staged))
        first_followed_batches(src, work, sequences.starts_with("a"), sequences.starts_with("b")).awaitTermination()

    run()
    for name in sorted(os.listdir(later)):
        shutil.move(os.path.join(later, name), os.path.join(staged, name))
    run()
    finish_pairs(spark, work, sequences.starts_with("a"), sequences.starts_with("b"))
    assert rows_of_spark(read_matches(spark, work)) == \
        rows_of_spark(sequences.first_followed_pair(spark, tables("sf0.01")))
