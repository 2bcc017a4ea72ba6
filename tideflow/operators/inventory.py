"""The files that exist after a log of file-system events, computed without replaying it in order.

A *stay* is the time a file spends at one path: it begins with a CREATE or the arrival of a
RENAME and ends with the next event that removes, replaces or moves the file. Three questions
remain, each answered for all paths at once:

1. *Did a rename move a file?* That depends on what happened last at its source, which may be
   another rename. Renames point at those events; in every round each takes over what is known of
   the rename it points at, or the pointer of that one. A chain so halves with each round.
2. *What happened to the file during a stay?* Later events look up the stay they fall in.
3. *What did the file bring along?* Stays that began with a rename inherit owner and length from
   the stay before, again by doubling pointers.

Paths are only ever scanned in chunks (:func:`tideflow.operators.sequence.running_max`), so a
path that takes a large share of the events is spread over tasks. Each round is stored, so a lost
executor costs that round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideflow.operators.ordering import sorted_with_index
from tideflow.operators.sequence import running_max
from tideflow.session import fresh_dir

ENDS = ("UNLINK", "LEAVE")  # after these a path holds no file
BEGINS = ("CREATE", "ARRIVE")  # a rename is LEAVE at its source and ARRIVE at its target


def files_at_end(events: DataFrame) -> DataFrame:
    """``path, owner, length`` of every file left.

    ``events`` has ``txid, seq_in_tx`` (their order; rows sharing both are copies), ``kind, path,
    src_path, dst_path, owner`` and ``length``. Events without a path, and those that name a path
    without a file, change nothing.
    """
    marks = _marks(events)
    moved = _moves(marks)
    marks = marks.join(moved, "n", "left").where("kind <> 'ARRIVE' OR moved").drop("moved")
    stays = _inherited(_stays(marks))
    last = marks.where(F.col("kind").isin(*BEGINS, *ENDS)).groupBy("path").agg(F.max_by("kind", "n").alias("kind"), F.max("n").alias("n"))
    return last.where(F.col("kind").isin(*BEGINS)).join(stays, "n").select("path", "owner.owner", "length.length")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marks(events: DataFrame) -> DataFrame:
    """What each event does at each path it names, numbered in the order of the log."""
    known = events.dropDuplicates(["txid", "seq_in_tx"])
    here = F.struct("kind", "path")
    rename = F.when(F.col("src_path") != F.col("dst_path"), F.array(
        F.struct(F.lit("LEAVE").alias("kind"), F.col("src_path").alias("path")),
        F.struct(F.lit("ARRIVE").alias("kind"), F.col("dst_path").alias("path"))))
    single = F.when(F.col("path").isNotNull() & F.col("kind").isin("CREATE", "UNLINK", "CLOSE", "TRUNCATE", "METADATA"), F.array(here))
    ordered = sorted_with_index(known.select(
        "txid", "seq_in_tx", F.when(F.col("kind") == "RENAME", rename).otherwise(single).alias("marks"), "owner", "length")
        .where("marks IS NOT NULL"), ["txid", "seq_in_tx"], "n")
    return _stored(ordered.select("n", F.explode("marks").alias("m"), "owner", "length").select("n", "m.*", "owner", "length"), "file-marks")


def _before(marks: DataFrame, which: tuple[str, ...]) -> DataFrame:
    """``marks`` with ``before``: number and kind of the last mark of ``which`` earlier at the same path."""
    turn = F.when(F.col("kind").isin(*which), F.struct("n", "kind"))
    return running_max(marks.withColumn("_turn", turn), ["path"], "n", "_turn", "before").drop("_turn")


def _moves(marks: DataFrame) -> DataFrame:
    """``n, moved`` for every rename: whether there was a file to move."""
    looked = _before(marks.where(F.col("kind").isin(*BEGINS, *ENDS)).select("n", "path", "kind"), (*BEGINS, *ENDS))
    # At a path there is a file (true), none (false), or the rename that arrived last decides (null and its number).
    holds = (F.when(F.col("before").isNull() | F.col("before.kind").isin(*ENDS), F.lit(False))
             .when(F.col("before.kind") == "CREATE", F.lit(True)))
    asks = F.when(F.col("before.kind") == "ARRIVE", F.col("before.n"))
    sides = looked.where("kind IN ('LEAVE', 'ARRIVE')").select("n", "kind", F.struct(holds.alias("holds"), asks.alias("asks")).alias("side"))
    renames = sides.groupBy("n").agg(F.any_value(F.when(F.col("kind") == "LEAVE", F.col("side")), True).alias("source"),
                                     F.any_value(F.when(F.col("kind") == "ARRIVE", F.col("side")), True).alias("target"))
    while True:
        renames = _stored(renames, "file-renames")
        if renames.where("source.asks IS NOT NULL OR target.asks IS NOT NULL").isEmpty():
            return renames.select("n", F.col("source.holds").alias("moved"))
        # After a rename its target holds a file if one was moved there or it held one before.
        after = F.when(F.col("source.holds") | F.col("target.holds"), F.struct(F.lit(True).alias("holds"), F.lit(None).cast("bigint").alias("asks"))) \
            .when(F.col("target.holds") == F.lit(False), F.col("source")).when(F.col("source.holds") == F.lit(False), F.col("target"))
        answers = renames.select(F.col("n").alias("asked"), after.alias("answer")).where("answer IS NOT NULL")
        for side in ("source", "target"):
            renames = (renames.join(answers, F.col(f"{side}.asks") == F.col("asked"), "left")
                       .withColumn(side, F.coalesce("answer", side)).drop("asked", "answer"))


def _stays(marks: DataFrame) -> DataFrame:
    """Each stay by the number it begins with: what it sets, and the stay that the file came from.

    ``owner`` and ``length`` are structs; one that is null is not set here.
    """
    looked = _before(marks, (*BEGINS, *ENDS))
    inside = looked.where(F.col("before.kind").isin(*BEGINS))
    given = inside.where("kind IN ('CLOSE', 'TRUNCATE', 'METADATA')").groupBy(F.col("before.n").alias("n")).agg(
        F.max(F.when((F.col("kind") == "METADATA") & F.col("owner").isNotNull(), F.struct("n", "owner"))).alias("o"),
        F.max(F.when((F.col("kind") != "METADATA") & F.col("length").isNotNull(), F.struct("n", "length"))).alias("l"))
    came_from = inside.where("kind = 'LEAVE'").select("n", F.col("before.n").alias("earlier"))
    created = F.col("kind") == "CREATE"
    return (looked.where(F.col("kind").isin(*BEGINS)).select("n", "kind", "owner").join(given, "n", "left").join(came_from, "n", "left")
            .select("n", F.when(~created, F.col("earlier")).alias("earlier"),
                    F.coalesce(F.when(F.col("o").isNotNull(), F.struct("o.owner")), F.when(created, F.struct("owner"))).alias("owner"),
                    F.coalesce(F.when(F.col("l").isNotNull(), F.struct("l.length")),
                               F.when(created, F.struct(F.lit(None).cast("bigint").alias("length")))).alias("length")))


def _inherited(stays: DataFrame) -> DataFrame:
    """``stays`` with every owner and length filled in from the stays before."""
    while True:
        stays = _stored(stays, "file-stays")
        open_ = F.col("earlier").isNotNull() & (F.col("owner").isNull() | F.col("length").isNull())
        if stays.where(open_).isEmpty():
            return stays
        past = stays.select(F.col("n").alias("p_n"), *[F.col(c).alias(f"p_{c}") for c in ("earlier", "owner", "length")])
        stays = stays.join(past, F.when(open_, F.col("earlier")) == F.col("p_n"), "left").select(
            "n", F.when(F.col("p_n").isNotNull(), F.col("p_earlier")).otherwise(F.col("earlier")).alias("earlier"),
            F.coalesce("owner", "p_owner").alias("owner"), F.coalesce("length", "p_length").alias("length"))
