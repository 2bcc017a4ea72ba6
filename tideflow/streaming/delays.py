"""Delayed emission on a stream, with the rows of the batch plan however its input arrives.

Rows pass through at once, except held rows: they wait for their deadline in one slot per key,
as in :mod:`tideflow.operators.timers`. A deadline fires once the latest time seen, less the
allowed lateness, reaches it, and at the end of a bounded input.

The allowed lateness decides when a row comes out, never which one. A held row can only change
what its key emits within one delay after it, so a late one is put among its neighbours in time,
and their deadlines are worked out again. Of all rows held for a deadline the last in order is
right, so what is emitted later for the same deadline takes the place of what was emitted before.

State and output are folders by version (:mod:`tideflow.streaming.sinks`): micro-batch ``b`` writes
version ``2 b`` and the end of input the odd version after the last one, so a batch that runs
again after a failure replaces its own output only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideflow.operators.timers import delayed_emit
from tideflow.streaming.seen import SeenNumbers
from tideflow.streaming.sinks import latest_version, versions


class DelayedEmit:
    """Delayed emission of rows with the columns of ``schema`` into the folder ``work``.

    ``key`` has a slot each; ``source`` declares the columns that, with ``number``, identify a row
    and break ties in time. Rows of which ``held`` is true wait ``delay_seconds``.
    """

    def __init__(self, spark: SparkSession, work: str, schema: str, key: str, held: Column, delay_seconds: int,
                 source: str, number: str, time_col: str = "ts", lateness_seconds: int = 0):
        self.spark, self.work, self.schema, self.key, self.held = spark, work.rstrip("/"), schema, key, held
        self.delay, self.time, self.lateness = delay_seconds, time_col, lateness_seconds
        self.seen = SeenNumbers(spark, f"{self.work}/seen", source, number)
        self.order = [time_col, *self.seen.keys, number]
        self.emitted = f"{schema}, emit_ts TIMESTAMP, due BOOLEAN"

    def start(self, rows: DataFrame, taken: Column | None = None, available_now: bool = True) -> StreamingQuery:
        """Run over a stream of ``rows``; those of which ``taken`` is not true only count as seen."""
        taken = F.lit(True) if taken is None else F.coalesce(taken, F.lit(False))

        def step(batch: DataFrame, batch_id: int) -> None:
            self._take(batch.withColumn("taken", taken), 2 * batch_id)

        writer = rows.writeStream.foreachBatch(step).option("checkpointLocation", f"{self.work}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def finish(self) -> None:
        """Fire the deadlines still pending, at the end of a bounded input. Rows that come later still count."""
        done = versions(self.spark, f"{self.work}/waiting")
        if done and done[-1] % 2 == 0:
            self._write(self._pending(done[-1] + 1).withColumn("due", F.lit(True)), "waiting", done[-1] + 1)

    def result(self) -> DataFrame:
        """Everything emitted so far, corrections applied: the rows with ``emit_ts`` and ``held``."""
        passed = self._read("new", f"{self.schema}, slice BIGINT, taken BOOLEAN").where("taken AND slice IS NULL").drop("slice", "taken")
        fired = self._latest(self._read("waiting", self.emitted).where("due").drop("due"))
        return passed.withColumns({"emit_ts": F.col(self.time), "held": F.lit(False)}).unionByName(fired.withColumn("held", F.lit(True)))

    def _take(self, batch: DataFrame, version: int) -> None:
        """``new`` keeps the rows that came first, held ones with the slice of time they fall in; ``waiting`` what
        deadlines emit, due or not."""
        held = F.col("taken") & F.coalesce(self.held, F.lit(False))
        rows = self.seen.unseen(batch, version).withColumn("slice", F.when(held, F.floor(F.unix_seconds(self.time) / self.delay)))
        self._write(rows, "new", version)
        new = self.spark.read.schema(f"{self.schema}, slice BIGINT, taken BOOLEAN").parquet(f"{self.work}/new/v={version}")
        self.seen.add(new, version)

        came = new.where("taken").agg(F.max(self.time).alias("latest"), F.min("slice").alias("low"), F.max("slice").alias("high")).first()
        clock = latest_version(self.spark, f"{self.work}/clock", "latest TIMESTAMP", before=version)
        latest = max(filter(None, [came.latest, clock and clock.first().latest]), default=None)
        self._write(self.spark.createDataFrame([(latest,)], "latest TIMESTAMP"), "clock", version)

        waiting = self._pending(version).drop("due")
        if came.low is not None:
            waiting = self._latest(waiting.unionByName(self._picks(version, came.low, came.high)))
        reached = F.lit(latest).cast("timestamp") - F.expr(f"INTERVAL {self.lateness} SECONDS")
        self._write(waiting.withColumn("due", F.coalesce(F.col("emit_ts") <= reached, F.lit(False))), "waiting", version)

    def _pending(self, version: int) -> DataFrame:
        before = latest_version(self.spark, f"{self.work}/waiting", self.emitted, before=version)
        return self.spark.createDataFrame([], self.emitted) if before is None else before.where("NOT due")

    def _picks(self, version: int, low: int, high: int) -> DataFrame:
        """What the deadlines near the new held rows emit, as far as it differs from before."""
        held = self._read("new", f"{self.schema}, slice BIGINT, v INT").where(
            F.col("slice").between(low - 1, high + 1) & (F.col("v") <= version))
        new = held.where(F.col("v") == version)
        near = new.select(self.key, F.explode(F.array(*[F.col("slice") + i for i in (-1, 0, 1)])).alias("slice")).distinct()
        around = held.join(near, [self.key, "slice"], "left_semi").drop("slice")
        picks = delayed_emit(around, self.key, F.lit(True), self.delay, self.order[1:], self.time).where("held").drop("held")
        own = new.select(self.key, (F.col(self.time) + F.expr(f"INTERVAL {self.delay} SECONDS")).alias("emit_ts")).distinct()
        return picks.join(own.withColumn("_own", F.lit(True)), [self.key, "emit_ts"], "left") \
            .where((F.col("v") == version) | F.col("_own")).select(*around.drop("v").columns, "emit_ts")

    def _latest(self, emitted: DataFrame) -> DataFrame:
        """For each key and deadline the row that is last in order."""
        rows = emitted.groupBy(self.key, "emit_ts").agg(
            F.max_by(F.struct(*[c for c in emitted.columns if c not in (self.key, "emit_ts")]), F.struct(*self.order)).alias("_row"))
        return rows.select(self.key, "emit_ts", "_row.*").select(emitted.columns)

    def _read(self, name: str, schema: str) -> DataFrame:
        columns = [field.split()[0] for field in schema.split(", ")]
        return self.spark.read.schema(schema).parquet(f"{self.work}/{name}").select(columns)

    def _write(self, rows: DataFrame, name: str, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.work}/{name}/v={version}")
