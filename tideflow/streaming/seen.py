"""Tell records that came before from new ones, remembering ranges instead of records.

A source that numbers its records (topic offsets, line numbers) delivers some of them again,
perhaps much later and in any order. What came is kept as ranges of numbers without a gap, so
the state grows with the gaps that are left, not with the records. Versions work as in
:mod:`tideflow.streaming.sinks`: version ``v`` starts from the newest one before it, so a
micro-batch that runs again finds the same records new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, running_max
from tideflow.streaming.sinks import latest_version


class SeenNumbers:
    """The numbers seen per key, as ranges under ``path``.

    ``keys`` declares the key columns (``topic STRING, partition INT``) and ``number`` names the
    integral column that is unique within a key; neither is ever null.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, number: str):
        self.spark, self.path, self.number = spark, path.rstrip("/"), number
        self.schema = f"{keys}, first BIGINT, last BIGINT"
        self.keys = [field.split()[0] for field in keys.split(", ")]

    def unseen(self, rows: DataFrame, version: int) -> DataFrame:
        """The rows whose number is in no earlier version, one for each number."""
        ranges = latest_version(self.spark, self.path, self.schema, before=version)
        if ranges is None:
            return rows.dropDuplicates([*self.keys, self.number])
        # One timeline per key: a row looks up the last range that starts at or before its number.
        number = F.col(self.number).cast("bigint")
        marks = rows.withColumns({"_at": 2 * number + 1, "_range": F.lit(None).cast("struct<first: bigint, last: bigint>")})
        marks = marks.unionByName(ranges.select(
            *self.keys, (2 * F.col("first")).alias("_at"), F.struct("first", "last").alias("_range")), allowMissingColumns=True)
        found = running_max(marks, self.keys, "_at", "_range", "_near", distinct_order=True, chunk_span=2 * DEFAULT_CHUNK_SPAN)
        new = F.col("_near").isNull() | (F.col("_near.last") < number)
        return found.where(F.col("_range").isNull() & new).select(rows.columns)

    def add(self, rows: DataFrame, version: int) -> None:
        """Write ``version``: the ranges so far joined with the numbers of ``rows``, which are new and distinct."""
        number = F.col(self.number).cast("bigint")
        near = Window.partitionBy(*self.keys, "_chunk").orderBy("_n")
        ranges = (rows.select(*self.keys, number.alias("_n"), F.floor(number / DEFAULT_CHUNK_SPAN).alias("_chunk"))
                  .withColumn("_run", F.col("_n") - F.row_number().over(near))
                  .groupBy(*self.keys, "_chunk", "_run").agg(F.min("_n").alias("first"), F.max("_n").alias("last"))
                  .drop("_chunk", "_run"))
        before = latest_version(self.spark, self.path, self.schema, before=version)
        if before is not None:
            ranges = ranges.unionByName(before)
        # Few rows are left here: one per gap and chunk.
        order = Window.partitionBy(*self.keys).orderBy("first")
        starts = F.col("first") > F.coalesce(F.lag("last").over(order) + 1, F.col("first") - 1)
        (ranges.withColumn("_start", starts.cast("int")).withColumn("_run", F.sum("_start").over(order))
         .groupBy(*self.keys, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")
         .write.mode("overwrite").parquet(f"{self.path}/v={version}"))
