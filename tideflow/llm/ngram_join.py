"""Groups of texts whose sets of word n-grams overlap, found by keys that linked texts share.

Think of documents as rows and of n-grams as columns of a 0/1 matrix. No matrix is formed;
rows that agree on a whole block of columns are found by a join and compared set by set:

* Rows with equal sets are one row, whatever their ids; it has a number of its own.
* Two sets of sizes a and b that reach the threshold differ in at most
  H = (1 - t) / (1 + t) * (a + b) n-grams. Columns are dealt by hash into more than H
  blocks, so such a pair agrees on all columns of some block that is not empty. Only
  pairs that agree on a block are compared; all others fall below the bound. The
  number of blocks depends on the size class; a set also takes part in the class above
  when a partner may lie there. A set left with too few filled blocks is dealt again
  with another seed, and so is its partner.
* Large sets would need a key for every fifth n-gram. They get a fixed number instead, made
  from the least hashes in bins of their n-grams: any two linked sets share one of them but
  for a chance of ``MISSED``, far below that of two n-grams with one hash.
* For the remaining pairs the overlap is counted over all columns, after the sizes
  alone could not rule the pair out.

Links only matter here for what they connect, so the rows that agree on a block are first
compared with the smallest of them, their hub. Two rows that link although they are not
both linked to the hub must differ from it in much the same n-grams; only such pairs between
components that are still apart are compared afterwards. That keeps a
group of g near copies at about g comparisons, not g squared, and no link between components
is lost.

An empty or null text has no n-grams and links with nothing. Texts shorter than ``words``
words form one n-gram. Texts are grouped apart from their ids (``text_groups``); only where
groups are named by ids (``similar_texts``) do different texts with one id end in the same
component, and rows without an id get none.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import slices, stored, utf8, workers_ready
from .components import components
from .hashing import Spans, mix

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.arange(64, dtype=np.uint64) * _STEP
GROWTH = 1.5  # of the size classes
MISSED = 1e-15  # chance that two large linked sets share no key
PARITY_WORDS = 16  # of 64 bits, in the parities of a set
_PARTED = " + ".join(f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS))


def ngram_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; A-Z count as a-z."""
    out: list[np.ndarray] = []
    start = 0
    while start < len(texts):  # about a megabyte of text at a time
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size < 1 << 20:
            size += len(texts[end])
            end += 1
        out += _sets(texts[start:end], words)
        start = end
    return out


def _sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    raw = b" " + b" ".join(texts).lower() + b" "
    data = np.frombuffer(raw, np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    hashes = Spans(data).hashes(starts, ends)
    edges = np.searchsorted(starts, 1 + np.cumsum([0, *(len(t) + 1 for t in texts)]))
    grams = hashes.copy()
    for i in range(1, words):
        grams = mix(grams * _STEP + np.uint64(i))
        grams[:len(grams) - i] += hashes[i:]
    none, out = np.zeros(0, np.uint64), []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(grams[a:b - words + 1]))
        elif b > a:  # all its words as one gram, told apart from longer ones by their number
            whole = hashes[a:a + 1].copy()
            for i in range(1, b - a):
                whole = mix(whole * _STEP + np.uint64(i)) + hashes[a + i]
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(none)
    return out


@lru_cache(maxsize=None)
def _size_class(level: int, percent: int) -> tuple[int, int, int]:
    """Smallest size, first size above, and number of column blocks of a size class."""
    low = 1
    for _ in range(level):
        low = max(low + 1, int(low * GROWTH))
    high = max(low + 1, int(low * GROWTH))
    differ = most_apart(high - 1, high - 1, percent)
    blocks = differ + 1
    while differ and blocks - _spare(blocks, high - 1) <= differ:
        blocks += 1
    return low, high, blocks


def _spare(blocks: int, size: int) -> float:
    """Blocks that may stay empty, with a margin."""
    empty = blocks * math.exp(-size / blocks)
    return empty + 2 * math.sqrt(empty)


def most_apart(a: int, b: int, percent: int) -> int:
    """How many n-grams may be in only one of two sets that reach the threshold."""
    return (100 - percent) * (a + b) // (100 + percent)


@lru_cache(maxsize=None)
def _bands(percent: int) -> tuple[int, int]:
    """How many least hashes make one key, and how many keys leave a chance of ``MISSED`` that linked sets share none."""
    rows = max(1, int(math.log(0.5) / math.log(percent / 100)))
    return rows, math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))


def band_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a large set, from the least hashes in bins of its n-grams.

    Two sets have the same least hash in a bin as often as their overlap is a share of their union.
    Large sets are dealt once, smaller ones several times into fewer bins, so that hardly any stays
    empty; near the limit, where a partner may lie on the other side, sets are dealt both ways.
    """
    rows, bands = _bands(percent)
    limit = 6 * rows * bands
    few = max(1, bands * (100 + percent) * percent // (1200 * (100 - percent)))  # of the smallest sets that come here
    out = []
    if len(grams) * 100 >= limit * percent:
        out.append(_least(grams, rows * bands, 1))
    if len(grams) * percent <= limit * 100:
        out.append(_least(grams, few, -(-rows * bands // few))[:rows * bands])
    keys = np.arange(bands, dtype=np.uint64)[None, :]
    least = np.stack(out).reshape(len(out), bands, rows)
    for i in range(rows):
        keys = mix(keys * _STEP + least[:, :, i])
    return keys.ravel()


def _least(grams: np.ndarray, bins: int, deals: int) -> np.ndarray:
    """The least hash in each bin, for several ways to deal the n-grams."""
    edges = (np.arange(bins, dtype=np.uint64) << np.uint64(32)) // np.uint64(bins) << np.uint64(32)
    out = []
    for seed in range(deals):
        shuffled = mix(grams + _SEEDS[seed])
        shuffled.sort()
        out.append(shuffled[np.minimum(np.searchsorted(shuffled, edges), len(shuffled) - 1)])
    return np.concatenate(out)


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """One key for each filled column block of a set, in each size class it takes part in."""
    size, level, out = len(grams), 0, []
    if not size:
        return grams
    while _size_class(level, percent)[1] <= size:
        level += 1
    while True:
        low, high, blocks = _size_class(level, percent)
        if low * percent > size * 100:
            return np.concatenate(out) if out else grams[:0]
        if blocks > _bands(percent)[1]:  # this and all larger classes use the same keys
            return np.concatenate([*out, band_keys(grams, percent)])
        differ = most_apart(size, min(high - 1, size * 100 // percent), percent)
        if differ:  # otherwise only equal sets link, and those are one row
            for seed in range(len(_SEEDS)):
                shuffled = mix(grams + _SEEDS[seed])
                block = ((shuffled >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                block = block.astype(np.int64)
                held = np.zeros(blocks, np.uint64)
                np.add.at(held, block, mix(shuffled))
                filled = np.flatnonzero(np.bincount(block, minlength=blocks))
                out.append(mix(held[filled] + mix((filled + (seed << 24) + (level << 32)).astype(np.uint64))))
                if len(filled) > differ:
                    break
        level += 1


def parities(grams: np.ndarray) -> np.ndarray:
    """For each of the hash buckets, one bit: whether it holds an odd number of n-grams.

    The parities of two sets differ in at most as many bits as the sets have n-grams apart.
    """
    bits = np.bincount((mix(grams) >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold; sizes are compared first."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    both = np.concatenate([a, b])
    both.sort()
    overlap = int((both[1:] == both[:-1]).sum())
    return 100 * overlap >= percent * (len(a) + len(b) - overlap)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when ``100 * overlap >= percent * union`` of their distinct word
    n-grams; ``component_id`` is the smallest id reachable over links.
    """
    rows = stored(text_groups(docs, id_col, text_col, words, percent, among=F.col(id_col).isNotNull()), "ngram-groups")
    held = rows.where("group IS NOT NULL").select("doc_id", "group").distinct()
    least = held.groupBy("doc_id").agg(F.min("group").alias("a"), F.count("*").alias("n")).where("n > 1")
    same_id = stored(held.join(least, "doc_id").where("group <> a").select("a", F.col("group").alias("b")), "ngram-same-id")
    if not same_id.isEmpty():
        rows = (rows.join(components(same_id).withColumnRenamed("node", "group"), "group", "left")
                .withColumn("group", F.coalesce("component", "group")))
    names = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """128 bits that only rows with the same id and text share."""
    text = F.concat(F.lit("="), F.col(text_col).cast("string"))
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("-")), F.coalesce(text, F.lit("")))))


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                among: Column | None = None) -> DataFrame:
    """``row_key, doc_id, n_shingles, group`` for every row of ``docs``.

    ``group`` is a number that the texts reachable over links share, whatever their ids. It is
    null for texts without words and for rows outside ``among``, which link nothing.
    """
    spark = workers_ready(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        row_key(id_col, text_col).alias("row_key"),
                        (among if among is not None else F.lit(True)).alias("among"))

    def keyed(batches):
        for b in slices(batches):
            sets = ngram_sets(utf8(b["text"]), words)
            keys = [block_keys(s, percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["row_key"], b["among"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                          pa.array(np.concatenate(keys).view(np.int64) if keys else [], pa.int64()))],
                names=["doc_id", "row_key", "among", "n_shingles", "same", "keys"])

    rows = stored(texts.mapInArrow(keyed, "doc_id BIGINT, row_key BINARY, among BOOLEAN, n_shingles BIGINT, same BINARY, "
                                          "keys ARRAY<BIGINT>").withColumn("node", F.monotonically_increasing_id()),
                  "ngram-keys")
    # One row stands for each set; ``copies`` tells how often its id and text are repeated.
    classes = stored(rows.where("n_shingles > 0 AND among").groupBy("same", "row_key")
                     .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
                     .groupBy("same").agg(F.min(F.struct("node", "row_key", "copies")).alias("c"))
                     .select("same", "c.*"), "ngram-classes")
    keys = (rows.where(F.size("keys") > 0).select("node", "keys").join(classes, "node", "left_semi")
            .select("node", F.explode("keys").alias("key")))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(keys.join(hubs, "key").distinct(), "ngram-shared")

    first = shared.where("hub <> node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    compared = stored(_compared(texts, classes, first, words, percent), "ngram-compared")
    links = compared.where("linked").select("a", "b")
    joined = components(links)
    # Sets x and y that link differ in at most H n-grams, and so do their differences from the
    # hub. Were these disjoint, both sets would be close enough to link to the hub. Otherwise
    # they share all but H of the larger one, hence one of the first H + 1 in any common
    # order; with the rarest first, few other rows have them too.
    # Only hubs whose rows are still apart need it.
    pairs = (compared.select(F.col("a").alias("hub"), F.col("b").alias("node"), "most", F.size("marks").alias("differ"), "parity", "marks")
             .join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component"))
    mixed = pairs.groupBy("hub").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("hub")
    marks = pairs.join(mixed, "hub", "left_semi").select("hub", "node", "most", "differ", F.explode("marks").alias("mark"))
    often = marks.groupBy("hub", "mark").agg(F.count("*").alias("often")).where("often > 1")
    pair = Window.partitionBy("hub", "node")
    # N-grams that no other row has come first in the order; they are only counted.
    place = F.col("differ") - F.count("*").over(pair) + F.row_number().over(pair.orderBy("often", "mark"))
    marked = (marks.join(often, ["hub", "mark"]).withColumn("place", place).where("place <= most + 1").select("hub", "node", "mark")
              .join(pairs.drop("marks"), ["hub", "node"]))
    apart = (marked.groupBy("hub", "mark").agg(F.min("part").alias("lo"), F.max("part").alias("hi"))
             .where("lo < hi").select("hub", "mark"))
    marked = stored(marked.join(apart, ["hub", "mark"]), "ngram-apart")
    second = (marked.alias("x").join(marked.alias("y"), F.expr(
        "x.hub = y.hub AND x.mark = y.mark AND x.node < y.node AND x.part <> y.part "
        # Two lower bounds of the number of n-grams that part them.
        f"AND abs(x.differ - y.differ) <= least(x.most, y.most) AND {_PARTED} <= least(x.most, y.most)"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(first, ["a", "b"], "left_anti"))
    second = stored(second, "ngram-second")
    if not second.isEmpty():
        more = _compared(texts, classes, second, words, percent).where("linked").select("a", "b")
        joined = components(joined.select(F.col("component").alias("a"), F.col("node").alias("b")).unionAll(more))
    groups = (classes.select("same", "node").join(joined, "node", "left")
              .select("same", F.coalesce("component", "node").alias("group")))
    return (rows.select("row_key", "doc_id", "n_shingles", "among", "same").join(groups, "same", "left")
            .select("row_key", "doc_id", "n_shingles", F.when(F.col("among"), F.col("group")).alias("group")))


def with_group(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
               percent: int = 80) -> DataFrame:
    """``docs`` with the number of each text's group in column ``name``, null for texts without words."""
    groups = text_groups(docs, id_col, text_col, words, percent).select("row_key", F.col("group").alias(name)).distinct()
    return (docs.withColumn("row_key", row_key(id_col, text_col)).join(stored(groups, "text-groups"), "row_key", "left")
            .drop("row_key"))


def _digest(grams: np.ndarray) -> bytes:
    """128 bits that two different sets do not share."""
    return np.array([mix(grams).sum(), mix(grams ^ _STEP).sum()], np.uint64).tobytes()


def _compared(texts: DataFrame, classes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs(a, b)`` with ``linked``, ``marks``, the n-grams in one of both sets, their ``parity``, and ``most``,
    how many may be in only one of ``b`` and a set that it links to."""
    def sets(batches):
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [b["node"], b["copies"], pa.array([s.tobytes() for s in ngram_sets(utf8(b["text"]), words)], pa.binary())],
                names=["node", "copies", "grams"])

    def check(batches):
        for b in slices(batches):
            x, y = ([np.frombuffer(v, np.uint64) for v in b[c].to_pylist()] for c in ("x", "y"))
            found = [np.setxor1d(p, q, assume_unique=True) for p, q in zip(x, y)]
            yield pa.RecordBatch.from_arrays(
                [b["a"], b["b"], pa.array([linked(p, q, percent) for p, q in zip(x, y)], pa.bool_()),
                 pa.array([most_apart(len(q), len(q) * 100 // percent, percent) for q in y], pa.int64()),
                 pa.array([m.view(np.int64) for m in found], pa.list_(pa.int64())),
                 pa.array([parities(m) for m in found], pa.list_(pa.int64()))],
                names=["a", "b", "linked", "most", "marks", "parity"])

    needed = classes.join(pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct(), "node", "left_semi")
    grams = stored(texts.select("row_key", "text").join(needed.select("row_key", "node", "copies"), "row_key")
                   .select("node", "copies", "text").mapInArrow(sets, "node BIGINT, copies BIGINT, grams BINARY"), "ngram-sets")
    grams = grams.where("copies = 1").unionAll(grams.where("copies > 1").dropDuplicates(["node"]))
    return (pairs.join(grams.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
            .join(grams.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .select("a", "b", "x", "y").mapInArrow(check, "a BIGINT, b BIGINT, linked BOOLEAN, most BIGINT, marks ARRAY<BIGINT>, parity ARRAY<BIGINT>"))
