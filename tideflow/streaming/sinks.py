"""Idempotent ``foreachBatch`` sinks: keep new rows once, and read versioned tables.

A micro-batch can run again after a failure with the same batch id. The sink
writes only the output of their own batch id, replacing an earlier attempt, so a
replayed batch leaves the target as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _start(stream: DataFrame, fn: Callable, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_new_rows(stream: DataFrame, keys: Sequence[str], path: str, checkpoint: str,
                   earliest: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each key's row once in the table at ``path``.

    Within a batch, a key's row is its copy (or, with ``earliest``, the row with
    the smallest ``earliest`` value); rows whose key the table already holds
    are dropped. Each batch writes its own folder ``batch=<id>``.
    """
    keys = list(keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if earliest:
            others = [c for c in batch.columns if c not in keys]
            rows = batch.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(earliest)).alias("_r")) \
                .select(*keys, "_r.*").select(*batch.columns)
        else:
            rows = batch.dropDuplicates(keys)
        try:
            held = spark.read.parquet(path).where(F.col("batch") != batch_id).select(*keys)
            rows = rows.join(held, keys, "left_anti")
        except AnalysisException:
            pass
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return _start(stream, merge, checkpoint, available_now)


def read_merged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows a :func:`merge_new_rows` table holds (without the batch folder column)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in spark.createDataFrame([], schema).schema.fields])


def versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions ``v=<n>`` of a versioned table, oldest first."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version ``v=<n>`` (with ``n < before``) of a versioned table, or None."""
    done = [v for v in versions(spark, path) if before is None or v < before]
    if not done:
        return None
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/v={done[-1]}")


def latest_counts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a counts table (``key, cnt, seq``), or None."""
    return latest_version(spark, path, "key STRING, cnt BIGINT, seq BIGINT", before)
