"""A wide-column cell table kept as a log of versioned cell writes.

A cell is ``(row_key, family, qualifier)``. The table keeps every written
version (Parquet, partitioned by family and sorted by row key, so a family and
a row-key range can be read without the rest); the current view takes, per
cell, the write with the largest version, ties going to the later write.
Writes carry an id, and a write whose id is already stored is skipped, so a
retried load is idempotent.

The current view is a ``max`` aggregate, which Spark combines map-side: a
cell written millions of times still reaches the final aggregation as one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.functions.codec import int32_from_bytes, utf8_text

CELL = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"


def current_cells(puts: DataFrame, tiebreak: Column | None = None) -> DataFrame:
    """Per cell the winning write: largest ``version``, then largest ``tiebreak`` (default ``put_id``)."""
    tie = tiebreak if tiebreak is not None else F.col("put_id")
    win = puts.groupBy(*CELL).agg(F.max(F.struct("version", tie.alias("tie"), "value")).alias("_w"))
    return win.select(*CELL, F.col("_w.value").alias("value"), F.col("_w.version").alias("version"))


def cell_versions(puts: DataFrame) -> DataFrame:
    """Every stored write of every cell, with ``current`` marking the one the current view shows.

    The winner per cell is a partial aggregate joined back on the cell, so a
    cell written very often is not gathered in one task.
    """
    writes = puts.dropDuplicates(["put_id"])
    order = F.struct(F.col("version"), F.col("put_id"))
    winners = writes.groupBy(*CELL).agg(F.max(order).alias("_win"))
    return writes.join(winners, CELL).select(
        *CELL, "version", "put_id", "value", (order == F.col("_win")).alias("current"))


class CellTable:
    """A cell table stored under ``path``; writes are known by ids of ``id_type``, later ones being larger."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "BIGINT"):
        self.schema = f"put_id {id_type}, {CELL_SCHEMA}"
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("errorifexists").partitionBy("family").parquet(self.path)

    def writes(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def unstored(self, puts: DataFrame, distinct: bool = False) -> DataFrame:
        """Those of ``puts`` that are not stored yet, one for each id.

        ``distinct`` says that no two of them share an id, which saves a shuffle by id.
        """
        fresh = puts.select("put_id", *CELL, "value", "version")
        if not distinct:
            fresh = fresh.dropDuplicates(["put_id"])
        return fresh.join(self.writes().select("put_id"), "put_id", "left_anti")

    def put(self, puts: DataFrame, distinct: bool = False) -> None:
        """Store writes ``put_id, row_key, family, qualifier, value, version`` not stored yet.

        ``distinct`` is as in :meth:`unstored`.
        """
        self.create_if_absent()
        (self.unstored(puts, distinct).repartitionByRange("family", "row_key").sortWithinPartitions("family", "row_key")
              .write.mode("append").partitionBy("family").parquet(self.path))

    def current(self) -> DataFrame:
        return current_cells(self.writes())


def lookup(cells: DataFrame, family: str, int_qualifiers: Sequence[str] = (),
           text_qualifiers: Sequence[str] = ()) -> DataFrame:
    """Chosen qualifiers of one family, one row per row key that has any of them.

    Int qualifiers decode as 4-byte big-endian ints (null unless exactly 4
    bytes); text qualifiers decode as UTF-8.
    """
    names = list(int_qualifiers) + list(text_qualifiers)
    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(names))
    wide = chosen.groupBy("row_key").pivot("qualifier", names).agg(F.first("value"))
    cols = [int32_from_bytes(q).alias(q) for q in int_qualifiers]
    cols += [utf8_text(q).alias(q) for q in text_qualifiers]
    return wide.select("row_key", *cols)
