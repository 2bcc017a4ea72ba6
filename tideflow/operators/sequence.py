"""Positions and running counts within ordered keys, without one task per key.

Most sequence questions ("the next event", "the first B after this A", "the k-th
B after it") reduce to ordinals: the 1-based rank of a row within its key and,
for each step predicate, how many rows up to and including it satisfy the
predicate. Once those ordinals exist, every question is an equi-join on
``(key, ordinal)``, and such joins spread evenly over tasks however skewed the
keys are.

A plain ``Window.partitionBy(key)`` would put a hot key, which may hold a third
of all rows, into a single task. Here the order column is cut into chunks of at
most ``chunk_span`` consecutive order values, so a window partition holds at
most ``chunk_span`` rows whatever the key. Counts of earlier chunks are carried
in from a per-chunk summary, which has one row per chunk and is tiny next to
the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SPAN = 1 << 18


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def sequence_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    flags: Mapping[str, Column] | None = None,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    rank_col: str = "rank",
    chunk_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` and, per flag, ``is_<name>`` and ``<name>_count``.

    ``order`` must be a non-null integral column that is unique within each
    key (the rank of tied rows would otherwise be arbitrary). Keys must be
    non-null; give a nullable key a non-null stand-in first.

    ``<name>_count`` counts the rows of the key up to and including this row
    whose flag holds; a null predicate counts as false. At most 31 flags.

    ``chunk_col`` replaces the default chunks (``order // chunk_span``) with a
    column of the caller, ordered consistently with ``order``: every row of an
    earlier chunk comes first.
    """
    keys = list(keys)
    flags = dict(flags or {})
    names = list(flags)
    cols = [c for c in df.columns]
    # All step flags travel through the shuffle as one bitmask, so that plans
    # asking for different steps of the same ranking shuffle identical rows and
    # Spark can reuse one exchange for all of them.
    mask = F.lit(0)
    for i, name in enumerate(names):
        mask = mask + _flag(flags[name]) * F.lit(1 << i)
    base = df.withColumn("_mask", mask.cast("int"))
    if chunk_col is None:
        base = base.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_span)).cast("long"))
    else:
        base = base.withColumn("_chunk", F.col(chunk_col))

    def bit(i: int):
        return F.col("_mask").bitwiseAND(F.lit(1 << i))

    w_local = Window.partitionBy(*keys, "_chunk").orderBy(order)
    running = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local_rank", F.row_number().over(w_local))
    for i, name in enumerate(names):
        local = local.withColumn(f"_local_{name}", F.sum(F.sign(bit(i))).over(running))

    summary = base.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.sign(bit(i))).alias(f"_n_{name}") for i, name in enumerate(names)],
    )
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        "_chunk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_carry"),
        *[F.coalesce(F.sum(f"_n_{name}").over(earlier), F.lit(0)).alias(f"_carry_{name}")
          for name in names],
    )
    joined = local.join(carry, keys + ["_chunk"], "inner")
    out = [F.col(c) for c in cols]
    out += [(bit(i) != 0).alias(f"is_{name}") for i, name in enumerate(names)]
    out.append((F.col("_local_rank") + F.col("_carry")).cast("long").alias(rank_col))
    out += [(F.col(f"_local_{name}") + F.col(f"_carry_{name}")).cast("long").alias(f"{name}_count")
            for name in names]
    return joined.select(*out)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out_col: str,
    inclusive: bool = False,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    distinct_order: bool = False,
    chunk_col: str | None = None,
) -> DataFrame:
    """Add the largest ``value`` of earlier rows (or up to this row) in order.

    ``order`` must be non-null and integral. With no ``keys`` the scan runs over the whole input; the chunking still
    spreads the rows over many tasks, and only the per-chunk maxima meet in
    one small window. Nulls are ignored; rows with no earlier value get null.

    With ``distinct_order``, rows repeating a ``(keys, order)`` pair are copies
    and are kept once. Copies fall in the same chunk, so they are removed
    inside the shuffle that the scan needs anyway.

    ``chunk_col`` replaces the default chunks as in :func:`sequence_ranks`; rows that are
    already partitioned by it are not shuffled again.
    """
    keys = list(keys)
    cols = list(df.columns)
    base = df.withColumn("_chunk", F.col(chunk_col) if chunk_col else F.floor(F.col(order) / F.lit(chunk_span)).cast("long"))
    if distinct_order:
        base = base.repartition(*keys, "_chunk").dropDuplicates([*keys, "_chunk", order])
    w_local = Window.partitionBy(*keys, "_chunk").orderBy(order)
    frame = w_local.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = base.withColumn("_local_max", F.max(value).over(frame))
    summary = base.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    w_chunks = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_chunk")
    carry = summary.select(
        *keys, "_chunk",
        F.max("_chunk_max").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_max"),
    )
    joined = local.join(carry, keys + ["_chunk"], "inner")
    both = F.greatest(F.col("_local_max"), F.col("_carry_max"))
    return joined.select(*[F.col(c) for c in cols], both.alias(out_col))
