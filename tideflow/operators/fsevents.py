"""File-system events: projecting an event log, and deriving events from listings.

Each event kind carries its own fields: CREATE the path and owner, RENAME the
source and target paths, CLOSE and UNLINK the path; every other kind only its
kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_FIELDS = {
    "path": ["CREATE", "CLOSE", "UNLINK"],
    "owner": ["CREATE"],
    "src_path": ["RENAME"],
    "dst_path": ["RENAME"],
}


def project_events(events: DataFrame) -> DataFrame:
    """``txid, seq_in_tx, kind`` and only the fields the kind carries (others null)."""
    cols = [F.when(F.col("kind").isin(kinds), F.col(name)).alias(name) for name, kinds in EVENT_FIELDS.items()]
    return events.select("txid", "seq_in_tx", "kind", *cols)


def listing_changes(listings: DataFrame, snap: str = "snap_no", file_id: str = "file_id") -> DataFrame:
    """Events between each snapshot and the one before it, matched on ``file_id``.

    A file only in the newer listing is a CREATE (path and owner), one only in
    the older an UNLINK (old path), one whose path changed a RENAME (old and new
    path), one whose length or modification time changed a CLOSE (new path).
    A file both moved and changed gives both. The comparison is one full outer
    join of each listing with the listing before it, keyed by snapshot and id.
    """
    rows = listings.dropDuplicates([snap, file_id])
    snaps = rows.select(F.col(snap).alias("s")).distinct()
    pairs = snaps.join(snaps.select((F.col("s") + 1).alias("s")), "s")
    new = rows.select(F.col(snap).alias("s"), F.col(file_id).alias("file_id"),
                      F.col("path").alias("n_path"), F.col("owner").alias("n_owner"),
                      F.col("length").alias("n_length"), F.col("modified").alias("n_modified"))
    old = rows.select((F.col(snap) + 1).alias("s"), F.col(file_id).alias("file_id"),
                      F.col("path").alias("o_path"), F.col("length").alias("o_length"),
                      F.col("modified").alias("o_modified"))
    both = new.join(old, ["s", "file_id"], "full_outer").join(pairs, "s")
    null = F.lit(None).cast("string")

    def event(kind, path, owner, src, dst):
        return F.struct(F.lit(kind).alias("kind"), path.alias("path"), owner.alias("owner"),
                        src.alias("src_path"), dst.alias("dst_path"))

    n_path, o_path = F.col("n_path"), F.col("o_path")
    in_both = n_path.isNotNull() & o_path.isNotNull()
    changed = (F.col("n_length") != F.col("o_length")) | (F.col("n_modified") != F.col("o_modified"))
    events = F.array(
        F.when(o_path.isNull(), event("CREATE", n_path, F.col("n_owner"), null, null)),
        F.when(n_path.isNull(), event("UNLINK", o_path, null, null, null)),
        F.when(in_both & (n_path != o_path), event("RENAME", null, null, o_path, n_path)),
        F.when(in_both & changed, event("CLOSE", n_path, null, null, null)),
    )
    out = both.select(F.col("s").cast("int").alias("snap_no"), "file_id",
                      F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
    return out.select("snap_no", F.col("e.kind").alias("kind"), "file_id", F.col("e.path").alias("path"),
                      F.col("e.owner").alias("owner"), F.col("e.src_path").alias("src_path"),
                      F.col("e.dst_path").alias("dst_path"))
