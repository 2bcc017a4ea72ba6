"""Hand a stream's events to batch plans in order, in whatever order they arrive.

Order numbers without gaps tell when an event is due: one that arrives ahead of another is
held in the state until the gap closes. Numbers that never come are passed over when the
input ends. State and results are folders by version: micro-batch ``b`` writes version
``2 b``, and the end of input the odd version after the last one, so a batch that runs
again replaces its own output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.operators.sequence import sequence_ranks
from tideflow.streaming.sinks import latest_version, versions

LAST = "key STRING, last BIGINT"


class OrderedState:
    """The events held back and the last number released per key, under ``path``.

    Events have a non-null ``key``, an integral ``order`` column that is unique within it,
    and the columns of ``schema``. ``first`` is the number that every key starts with.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, order: str, first: int):
        self.spark, self.path, self.schema, self.order, self.first = spark, path, schema, order, first

    def release(self, arrived: DataFrame | None, version: int) -> DataFrame:
        """The events now due, each after all earlier ones of its key; ``arrived`` is None at the end of input."""
        split = latest_version(self.spark, f"{self.path}/split", f"{self.schema}, _due BOOLEAN", before=version)
        last = latest_version(self.spark, f"{self.path}/last", LAST, before=version)
        if last is None:
            last = self.spark.createDataFrame([], LAST)
        held = self.spark.createDataFrame([], self.schema) if split is None else split.where("NOT _due").drop("_due")
        rows = held if arrived is None else arrived.select(held.columns).unionByName(held)
        rows = (rows.dropDuplicates(["key", self.order]).join(last, "key", "left")
                .where(F.col("last").isNull() | (F.col(self.order) > F.col("last"))))
        place = F.coalesce("last", F.lit(self.first - 1)) + F.col("_place")
        due = F.lit(True) if arrived is None else F.col(self.order) == place
        path = f"{self.path}/split/v={version}"
        (sequence_ranks(rows, ["key"], self.order, rank_col="_place").withColumn("_due", due)
         .select(*held.columns, "_due").write.mode("overwrite").parquet(path))
        split = self.spark.read.schema(f"{self.schema}, _due BOOLEAN").parquet(path)
        ready = split.where("_due").drop("_due")
        (ready.select("key", F.col(self.order).alias("last")).unionByName(last).groupBy("key")
         .agg(F.max("last").alias("last")).write.mode("overwrite").parquet(f"{self.path}/last/v={version}"))
        return ready

    def closing_version(self) -> int | None:
        """The version that the end of input writes, or None if nothing came since the last end."""
        done = versions(self.spark, f"{self.path}/last")
        return done[-1] + 1 if done and done[-1] % 2 == 0 else None
