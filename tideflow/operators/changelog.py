"""Insert/delete changelogs of running counts, and applying them by upsert.

``count_changelog`` turns a sequence of keyed events into the changes a
continuously maintained ``count(key) GROUP BY key`` makes: for each event, the
key's old count is deleted (if the key had one) and the new count inserted. A
null key is grouped but never counted, so its row appears once with count 0.

The running count is the event's rank within its key, computed with chunked
ordinals (see :mod:`tideflow.operators.sequence`), so a key holding a large
share of all events does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, sequence_ranks

INSERT = "INS"
DELETE = "DEL"


COUNT_STATE = "_null_key BOOLEAN, _key STRING, prior BIGINT, last_seq BIGINT"


def count_changelog(events: DataFrame, key: str, seq: str, chunk_span: int = DEFAULT_CHUNK_SPAN,
                    prior: DataFrame | None = None) -> DataFrame:
    """Changes ``seq, action, key, cnt`` of a running count per ``key`` in ``seq`` order.

    ``seq`` must be an integral column, unique over all events. ``prior`` (as
    returned by :func:`count_state`) continues counts from earlier events:
    events at or before a key's ``last_seq`` are already counted and skipped.
    """
    keyed = events.select(
        F.col(seq).alias("seq"), F.col(key).alias("key"),
        F.col(key).isNull().alias("_null_key"), F.coalesce(F.col(key), F.lit("")).alias("_key"))
    if prior is not None:
        keyed = keyed.join(prior, ["_null_key", "_key"], "left").where(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))).drop("last_seq")
    else:
        keyed = keyed.withColumn("prior", F.lit(None).cast("long"))
    ranked = sequence_ranks(keyed, ["_null_key", "_key"], "seq", chunk_span=chunk_span, rank_col="_r")
    n = F.coalesce(F.col("prior"), F.lit(0)) + F.col("_r")
    change = F.struct(F.lit(DELETE).alias("action"), (n - 1).alias("cnt"))
    insert = F.struct(F.lit(INSERT).alias("action"), n.alias("cnt"))
    empty = F.array().cast("array<struct<action:string,cnt:bigint>>")
    changes = (
        F.when(F.col("_null_key"),
               F.when(F.col("prior").isNull() & (F.col("_r") == 1),
                      F.array(F.struct(F.lit(INSERT).alias("action"), F.lit(0).cast("long").alias("cnt"))))
               .otherwise(empty))
        .when(n == 1, F.array(insert))
        .otherwise(F.array(change, insert))
    )
    return ranked.select("seq", "key", F.inline(changes)).select("seq", "action", "key", "cnt")


def count_state(events: DataFrame, key: str, seq: str, prior: DataFrame | None = None) -> DataFrame:
    """Per key the count and last sequence number after ``events`` (continuing ``prior``).

    The null key keeps count 0, since nulls are not counted. A partial
    aggregate per key.
    """
    keyed = events.select(F.col(seq).alias("seq"), F.col(key).isNull().alias("_null_key"),
                          F.coalesce(F.col(key), F.lit("")).alias("_key"))
    counted = keyed.groupBy("_null_key", "_key").agg(
        F.when(F.first("_null_key"), F.lit(0)).otherwise(F.count(F.lit(1))).cast("long").alias("prior"),
        F.max("seq").alias("last_seq"))
    if prior is None:
        return counted
    both = counted.unionByName(prior)
    return both.groupBy("_null_key", "_key").agg(
        F.sum("prior").alias("prior"), F.max("last_seq").alias("last_seq"))


def apply_changelog(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Apply changes ``seq, action, key, cnt`` by upsert; return ``key, cnt, seq``.

    Within a key the change that comes last in ``(seq, DEL before INS)`` order
    decides: an insert leaves its count, a delete leaves no row. ``current`` is
    an earlier result of this function (with its ``seq``); changes at or before
    a key's recorded ``seq`` are already applied, so replaying a batch changes
    nothing. The per-key latest change is a partial aggregate, so no key's
    changes are gathered in one place.
    """
    order = F.struct(F.col("seq"), (F.col("action") == F.lit(INSERT)).alias("ins"))
    staged = changes.select("key", "seq", "action", "cnt", order.alias("_order"))
    if current is not None:
        staged = staged.unionByName(current.select(
            "key", "seq", F.lit(INSERT).alias("action"), "cnt",
            F.struct(F.col("seq"), F.lit(True).alias("ins")).alias("_order")))
    latest = staged.groupBy("key").agg(
        F.max_by(F.struct("seq", "action", "cnt"), F.col("_order")).alias("_last"))
    return latest.where(F.col("_last.action") == F.lit(INSERT)).select(
        "key", F.col("_last.cnt").alias("cnt"), F.col("_last.seq").alias("seq"))
