"""A global sort with a 0-based position per row, computed by many tasks.

``row_number()`` over an unpartitioned window would pull every row into one
task. Instead the rows are range-partitioned and sorted, each row gets its
index within its partition, and each partition's offset is the number of rows
in the partitions before it. That per-partition table has one row per
partition, so it is broadcast with a size bound fixed by the partition count.
The tagged rows are checkpointed to the shared checkpoint folder, so that both
uses of the range partitioning see the same partition boundaries, also after a
lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideflow.session import shared_root

_ROW_BITS = (1 << 33) - 1


def sorted_with_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "n",
                      partitions: int | None = None, in_order: bool = False) -> DataFrame:
    """``df`` sorted by ``order`` (ascending, unique keys advised) plus a 0-based ``index_col``.

    ``in_order`` says that ``df`` is sorted by ``order`` already, within and from partition to
    partition; the rows then stay where they are.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df if in_order else df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))))
    shared_root(spark)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_part")
    return indexed.withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_part", "_local", "_offset")
