"""Custom reductions per key, for reductions Spark has no built-in for.

``reduce_by_key`` applies a Python reduction (a function from a pandas Series
to one value) through grouped-aggregate pandas UDFs. A grouped pandas
aggregate gathers its whole group, so the reduction runs in two levels: first
per key and salt bucket (rows spread by a hash of a row column), then per key
over the partial results. This is exact for associative and commutative
reductions and bounds each group to about 1/``buckets`` of the key's rows.
Prefer built-in aggregates whenever one exists: they combine map-side and
stay in generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.session import ship_package


def reduce_by_key(df: DataFrame, keys: Sequence[str], column: str, reducer: Callable[[pd.Series], object],
                  return_type: str, buckets: int = 64, spread_by: Sequence[str] | None = None,
                  out_col: str = "reduced") -> DataFrame:
    """``keys`` and ``out_col = reducer(column values of the key)``, computed in two levels.

    ``spread_by`` names columns whose hash picks a row's bucket (default: all
    columns). ``reducer`` must be associative and commutative, and must accept
    a Series of its own results.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    spread = [F.col(c) for c in (spread_by or df.columns)]

    @F.pandas_udf(return_type)
    def reduce_values(values: pd.Series) -> object:
        return reducer(values)

    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    partial = salted.groupBy(*keys, "_bucket").agg(reduce_values(F.col(column)).alias("_partial"))
    return partial.groupBy(*keys).agg(reduce_values(F.col("_partial")).alias(out_col))
