"""Removal of every passage of at least ``length`` bytes that occurs more than once.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere else,
in the same text or another. Matches never cross texts, overlaps count, and strings are
judged on the input, not on what is left.

1. *Bring equal strings together.* Each string of ``length`` bytes is named by the
   smallest hash of the short grams inside it, so equal strings share a name wherever
   they stand. Neighbouring strings mostly share it too and form a run. Names that occur
   once are done: nothing in their runs repeats.
2. *Runs with one content.* When all runs of a name hold the same bytes, all of them repeat.
3. *Other runs* go to a Burrows-Wheeler transform, name by name, each distinct content
   once. Its intervals are extended backwards breadth-first: the borders whose
   neighbours share 0 characters lead to those that share 1, then 2, and so on. The
   expansion stops at ``length``; whatever border has no value by then lies between
   equal strings.
4. A name whose distinct contents are too long for one transform (``bucket_bytes``) has its
   strings counted one by one with an ordinary distributed aggregate, to the same result.

Runs are tied to the text they stand in by a hash of that text, so repeated rows, repeated
ids and rows without an id are each cleaned. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, utf8, workers_ready
from .hashing import Spans

GRAM = 24  # bytes of the grams that name a string
LONGEST_RUN = 1024
TEXT_BUFFER = 1 << 17  # bytes hashed at a time; the arrays then stay in the processor's cache
BUFFER = 1 << 17  # symbols after which a transform takes no further name


def string_names(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring gram hashes."""
    least, size = grams, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def runs(texts: list[bytes], length: int):
    """Runs of neighbouring strings with one name: text number, first string, strings, name, content hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    spans = Spans(data)
    grams = spans.windows(min(GRAM, length))
    names = string_names(grams, len(grams) - (len(data) - length))
    inside = np.zeros(len(data) + 1, np.int32)
    full = sizes >= length
    np.add.at(inside, begins[full], 1)
    np.add.at(inside, ends[full] - length + 1, -1)
    inside = np.cumsum(inside[:len(names)]) > 0
    first = inside.copy()
    # A run ends when its name changes or the gram that gave it leaves the string, so two
    # equal strings of one text are never in the same run.
    first[1:] &= (names[1:] != names[:-1]) | (grams[:len(names) - 1] == names[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(names))
    owner = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(stops, ends[owner] - length + 1)
    if len(starts) and (stops - starts).max() > LONGEST_RUN:
        parts = -(-(stops - starts) // LONGEST_RUN)
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, last, owner = np.repeat(starts, parts) + step * LONGEST_RUN, np.repeat(stops, parts), np.repeat(owner, parts)
        stops = np.minimum(starts + LONGEST_RUN, last)
    content = spans.hashes(starts, stops + length - 1)
    return owner, starts - begins[owner], stops - starts, names[starts], content


def repeated_strings(contents: list[bytes], length: int) -> list[np.ndarray]:
    """Where in each of ``contents`` a string of ``length`` bytes starts that starts elsewhere too."""
    sizes = np.array([len(c) for c in contents])
    raw = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    used = np.bincount(raw, minlength=256) > 0
    text = np.cumsum(used)[raw]
    text[ends] = 0  # separators, part of no string that counts
    order, known, first = _rotations(text, length)
    alone = _borders(text[order - 1], first, known, length)
    repeats = np.zeros(len(text), bool)
    repeats[order] = ~(alone & np.roll(alone, -1))
    return [np.flatnonzero(repeats[e - n:e - length + 1]) if n >= length else np.zeros(0, np.int64)
            for e, n in zip(ends.tolist(), sizes.tolist())]


def _rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, int, np.ndarray]:
    """Start positions of all rotations, ordered by their first ``depth`` symbols or more.

    Also the number of symbols that fit one integer, and for each rank whether it differs
    from the one above in fewer symbols (1), exactly in the last of them (2), or not (0).
    """
    n = len(text)
    at, place, symbol = np.arange(n), int(n).bit_length(), max(1, int(text.max()).bit_length())
    if 3 * place > 63:
        raise ValueError(f"{n} symbols are too many for one transform")
    held = known = max(1, min(depth, (63 - place) // symbol))
    packed = np.zeros(n, np.int64)
    for i in range(held):
        packed = (packed << symbol) | np.roll(text, -i)
    keys = (packed << place) | at
    while True:
        keys.sort()  # the position rides in the low bits, so sorting values is enough
        order = keys & ((1 << place) - 1)
        new = np.ones(n, bool)
        new[1:] = (keys[1:] ^ keys[:-1]) >> place != 0
        if known >= depth or new.all():
            break
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        keys = (rank << 2 * place) | (np.roll(rank, -known) << place) | at
        known *= 2
    packed = packed[order]
    differ = packed[1:] ^ packed[:-1]
    first = np.ones(n, np.int8)
    first[1:] = np.where(differ == 0, 0, np.where(differ < 1 << symbol, 2, 1))
    return order, held, first


def _borders(before: np.ndarray, first: np.ndarray, shared: int, length: int) -> np.ndarray:
    """For each rank, whether it shares fewer than ``length`` symbols with the rank above it.

    ``before`` is the transform: the symbol in front of each rank. Where a border of value v
    parts two occurrences of a symbol that no earlier border parts, extending both sides
    backwards by that symbol gives a border of value v + 1.
    """
    n = len(before)
    place = int(n).bit_length()
    by_symbol = np.sort((before << place) | np.arange(n))
    ranks = by_symbol & ((1 << place) - 1)
    extended = np.empty(n, np.int64)
    extended[ranks] = np.arange(n)
    above = np.full(n, n)  # the rank above with the same symbol, n if none
    same = by_symbol[1:] >> place == by_symbol[:-1] >> place
    above[ranks[1:][same]] = ranks[:-1][same]
    above[before == 0] = n
    found = first > 0
    last = np.flatnonzero(first == 2)
    while len(last) and shared < length:
        borders = np.append(np.flatnonzero(found), n)
        size = borders[np.searchsorted(borders, last, side="right")] - last
        border = np.repeat(last, size)
        inner = np.arange(len(border)) - np.repeat(np.cumsum(size) - size, size) + border
        reached = extended[inner[above[inner] < border]]
        last = np.unique(reached[~found[reached]])
        found[last] = True
        shared += 1
    return found


def _spans(at: np.ndarray) -> list[dict]:
    """Rising whole numbers as ranges."""
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > 1) + 1
    return [{"from": int(p[0]), "to": int(p[-1]) + 1} for p in np.split(at, cut)]


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, bucket_bytes: int = 1 << 20,
                    as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept BINARY`` (the bytes that stay) and ``removed``, the maximal removed byte ranges.

    With ``as_text``, ``kept`` is a string, less the pieces of characters that a cut went through.
    Columns of ``docs`` with these names are replaced.
    """
    spark = workers_ready(docs.sparkSession)
    docs = docs.drop("kept", "removed")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("own"), text.cast("binary").alias("raw"))
    span = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
    spans = "ARRAY<STRUCT<`from`: INT, `to`: INT>>"

    def named(batches):
        for b in batches:
            raws, at = utf8(b["raw"]), 0
            while at < len(raws):
                end, size = at + 1, len(raws[at])
                while end < len(raws) and size < TEXT_BUFFER:
                    size += len(raws[end])
                    end += 1
                owner, start, strings, name, content = runs(raws[at:end], length)
                yield pa.RecordBatch.from_arrays(
                    [b["own"].take(pa.array(owner + at)), pa.array(start, pa.int32()), pa.array(strings, pa.int32()),
                     pa.array(name.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["own", "start", "strings", "name", "content"])
                at = end

    found = stored(texts.mapInArrow(named, "own BIGINT, start INT, strings INT, name BIGINT, content BIGINT"),
                   "repeat-runs")
    names = (found.groupBy("name").agg(F.count("*").alias("n"), F.min("content").alias("lo"), F.max("content").alias("hi"))
             .where("n > 1").select("name", F.expr("lo = hi").alias("alike")))
    shared = stored(found.join(names, "name").groupBy("own", "start", "strings", "name", "content", "alike")
                    .agg(F.count("*").alias("n")), "repeat-shared")

    unlike = shared.where("NOT alike").groupBy("name", "content").agg(
        F.sum("n").alias("n"), F.min(F.struct("own", "start", "strings")).alias("at"))
    unlike = stored(unlike, "repeat-contents")
    crowded = unlike.groupBy("name").agg(F.sum(F.col("at.strings") + length).alias("size")).where(F.col("size") > bucket_bytes)
    wanted = (unlike.join(crowded, "name", "left")
              .select("at.*", "name", "content", F.col("size").isNotNull().alias("crowded"))
              .groupBy("own").agg(F.collect_list(F.struct("start", "strings", "name", "content", "crowded")).alias("runs")))

    def cut_out(batches):
        for b in batches:
            for raw, wanted in zip(utf8(b["raw"]), b["runs"].to_pylist()):
                yield pa.RecordBatch.from_pylist(
                    [{"name": r["name"], "content": r["content"], "crowded": r["crowded"],
                      "part": raw[r["start"]:r["start"] + r["strings"] + length - 1]} for r in wanted], schema=part_schema)

    part_schema = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("crowded", pa.bool_()), ("part", pa.binary())])
    parts = stored(texts.join(wanted, "own").select("raw", "runs")
                   .mapInArrow(cut_out, "name BIGINT, content BIGINT, crowded BOOLEAN, part BINARY"), "repeat-parts")

    def transformed(batches):
        def hits(held):
            at = repeated_strings([h[2] for h in held], length)
            rows = [(n, c, _spans(a)) for (n, c, _), a in zip(held, at) if len(a)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], span)], names=["name", "content", "hits"])

        held, size = [], 0
        for b in batches:
            for row in zip(*(b[c].to_pylist() for c in ("name", "content", "part"))):
                if held and row[:2] == held[-1][:2]:
                    continue  # cut out of another copy of the same text
                if held and size > BUFFER and row[0] != held[-1][0]:
                    yield hits(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield hits(held)

    def strings_of(batches):
        for b in batches:
            for name, content, part in zip(*(b[c].to_pylist() for c in ("name", "content", "part"))):
                hashes = Spans(part).windows(length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), name)), pa.array(np.full(len(hashes), content)),
                     pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes)],
                    names=["name", "content", "at", "string"])

    def ranged(batches):
        for b in batches:
            yield b.set_column(2, "hits", pa.array([_spans(np.sort(a)) for a in b["hits"].to_pylist()], span))

    columns = f"name BIGINT, content BIGINT, hits {spans}"
    by_transform = (parts.where("NOT crowded").repartition("name").sortWithinPartitions("name", "content")
                    .mapInArrow(transformed, columns))
    strings = (parts.where("crowded").dropDuplicates(["name", "content"])
               .mapInArrow(strings_of, "name BIGINT, content BIGINT, at INT, string BIGINT"))
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    by_count = (strings.join(twice, "string").groupBy("name", "content").agg(F.collect_list("at").alias("hits"))
                .mapInArrow(ranged, columns))
    partly = unlike.select("name", "content", (F.col("n") > 1).alias("whole")).join(
        by_transform.unionAll(by_count), ["name", "content"], "left")
    everything = F.array(F.struct(F.lit(0).alias("from"), F.col("strings").alias("to")))
    marks = (shared.join(partly, ["name", "content"], "left")
             .select("own", "start", F.when(F.col("alike") | F.col("whole"), everything).otherwise(F.col("hits")).alias("hits"))
             .where("hits IS NOT NULL")
             .select("own", F.explode("hits").alias("h"), "start")
             .select("own", F.struct((F.col("start") + F.col("h.from")).alias("from"),
                                     (F.col("start") + F.col("h.to") + (length - 1)).alias("to")).alias("mark"))
             .groupBy("own").agg(F.sort_array(F.collect_list("mark")).alias("marks")))

    def removed(batches):
        for b in batches:
            kept, gone = [], []
            for raw, marks in zip(utf8(b["raw"]), b["marks"]):
                ranges = marks.values.flatten() if marks.is_valid else ((), ())
                left, out = _remove(raw, zip(*(np.asarray(r).tolist() for r in ranges)))
                kept.append(left)
                gone.append(out)
            at = b.schema.names.index("raw")
            b = b.set_column(at, "kept", pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text
                             else pa.array(kept, pa.binary()))
            yield b.set_column(at + 1, "removed", pa.array(gone, span))

    rest = [c for c in docs.columns if c != text_col]
    joined = (docs.withColumn(text_col, text.cast("binary")).select(
        F.xxhash64(text).alias("__own"), F.struct(*rest).alias("row") if rest else F.struct(F.lit(0)).alias("row"),
        F.col(text_col).alias("raw")).join(marks.withColumnRenamed("own", "__own"), "__own", "left"))
    row_type = dict(joined.dtypes)["row"]
    done = joined.select("row", "raw", "marks").mapInArrow(removed, f"row {row_type}, kept {'STRING' if as_text else 'BINARY'}, removed {spans}")
    return done.select(*(F.col("row")[c].alias(c) for c in rest), "kept", "removed")


def _remove(raw: bytes, ranges: Iterable[tuple[int, int]]) -> tuple[bytes, list[dict]]:
    """``raw`` without the sorted ``ranges``, and those ranges joined where they touch."""
    joined: list[list[int]] = []
    for a, b in ranges:
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], b)
        else:
            joined.append([a, b])
    kept, at = [], 0
    for a, b in joined:
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]), [{"from": a, "to": b} for a, b in joined]
