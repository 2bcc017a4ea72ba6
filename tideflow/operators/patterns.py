"""Join plans for fixed-shape event-sequence patterns.

Input is a *ranked* frame from :func:`rank_steps`: one row per event with
``key``, the capture struct ``ev``, ``rank`` (position in the key) and, per
step letter ``s``, ``is_s`` and ``s_count`` (how many ``s`` events up to and
including this one). Every plan below turns "next", "first after" and "k-th
after" into equi-joins on ``(key, ordinal)``:

* the event right after ``x`` has ``rank = x.rank + 1``;
* the first ``s`` event after ``x`` has ``s_count = x.s_count + 1`` (when ``x``
  itself is not an ``s`` event);
* the ``s`` events between two rows are those whose ordinal lies between the
  two rows' ``s_count``.

Ordinals are unique per key, so these joins hash evenly across tasks even when
one key holds a large share of all events. Each plan returns ``key`` and
``cap``, the captured events in capture order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideflow.operators.sequence import DEFAULT_CHUNK_SPAN, sequence_ranks

PAIR_BLOCK = 1024  # events of one step that travel together where every pair is a match
RUN_BLOCK = 2048  # possible ends of a run that are dealt with in one row
RUN_STARTS = 64  # neighbouring starts of runs that share that row; divides RUN_BLOCK


def rank_steps(
    df: DataFrame,
    key: str,
    order: str,
    steps: Mapping[str, Column],
    capture: Sequence[str],
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Rank events within ``key`` by ``order`` and flag each step predicate."""
    keyed = df.withColumnRenamed(key, "key") if key != "key" else df
    ranked = sequence_ranks(keyed, ["key"], order, steps, chunk_span=chunk_span)
    return ranked.withColumn("ev", F.struct(*[F.col(c) for c in capture]))


def render_matches(matches: DataFrame, key: str = "stream") -> DataFrame:
    """Matches as ``key, positions, event_ids, rendered`` (values joined by spaces).

    Plans deliver captures either as ``cap`` (an array of capture structs) or,
    for long runs, as one array per captured field (``cap_pos``, ...).
    """
    if "cap" in matches.columns:
        return matches.select(
            F.col("key").alias(key),
            F.transform("cap", lambda c: c["pos"]).alias("positions"),
            F.transform("cap", lambda c: c["event_id"]).alias("event_ids"),
            F.array_join(F.transform("cap", lambda c: c["value"]), " ").alias("rendered"),
        )
    return matches.select(
        F.col("key").alias(key), F.col("cap_pos").alias("positions"), F.col("cap_event_id").alias("event_ids"),
        F.array_join("cap_value", " ").alias("rendered"))


def _step(ranked: DataFrame, s: str) -> DataFrame:
    return ranked.where(F.col(f"is_{s}"))


def _totals(ranked: DataFrame, s: str) -> DataFrame:
    """Number of ``s`` events per key (partial aggregation, one row per key)."""
    return ranked.groupBy("key").agg(F.max(f"{s}_count").alias(f"_total_{s}"))


def _first_after(rows: DataFrame, ranked: DataFrame, s: str, count_col: str, out: str,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Join each row to the first ``s`` event after the point where ``count_col`` was taken."""
    left = rows.withColumn("_o", F.col(count_col) + 1)
    target = _step(ranked, s).select(
        "key", F.col(f"{s}_count").alias("_o"), F.col("ev").alias(out), *keep)
    return left.join(target, ["key", "_o"]).drop("_o")


def next_event(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a`` directly followed by ``b``."""
    xs = _step(ranked, a).select("key", (F.col("rank") + 1).alias("_r"), F.col("ev").alias("x"))
    ys = _step(ranked, b).select("key", F.col("rank").alias("_r"), F.col("ev").alias("y"))
    return xs.join(ys, ["key", "_r"]).select("key", F.array("x", "y").alias("cap"))


def not_next(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a`` whose next event exists and is not ``b``; captures only ``a``."""
    xs = _step(ranked, a).select("key", (F.col("rank") + 1).alias("_r"), F.col("ev").alias("x"))
    nxt = ranked.select("key", F.col("rank").alias("_r"), F.col(f"is_{b}").alias("_nb"))
    return xs.join(nxt, ["key", "_r"]).where(~F.col("_nb")).select("key", F.array("x").alias("cap"))


def not_next_optional_next(ranked: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """Pattern ``a, notNext b, next c optional``.

    The optional tail may be absent, and its absence also drops the negation
    before it, so every ``a`` matches alone; an ``a`` directly followed by a
    ``c`` also matches with it.
    """
    singles = _step(ranked, a).select("key", F.array("ev").alias("cap"))
    pairs = next_event(ranked, a, c)
    return singles.unionByName(pairs)


def first_followed(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a`` paired with the first ``b`` after it (several ``a`` may share a ``b``)."""
    xs = _step(ranked, a).select("key", F.col(f"{b}_count").alias("_cb"), F.col("ev").alias("x"))
    return _first_after(xs, ranked, b, "_cb", "y").select("key", F.array("x", "y").alias("cap"))


def followed_chain(ranked: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """``a``, the first ``b`` after it, then the first ``c`` after that ``b``."""
    xs = _step(ranked, a).select("key", F.col(f"{b}_count").alias("_cb"), F.col("ev").alias("x"))
    xy = _first_after(xs, ranked, b, "_cb", "y", keep=[F.col(f"{c}_count").alias("_cc")])
    xyz = _first_after(xy, ranked, c, "_cc", "z")
    return xyz.select("key", F.array("x", "y", "z").alias("cap"))


def not_followed_between(ranked: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """``a`` and the first ``c`` after it, with no ``b`` in between."""
    xs = _step(ranked, a).select(
        "key", F.col(f"{c}_count").alias("_cc"), F.col(f"{b}_count").alias("_cb_x"),
        F.col("ev").alias("x"))
    xz = _first_after(xs, ranked, c, "_cc", "z", keep=[F.col(f"{b}_count").alias("_cb_z")])
    return xz.where(F.col("_cb_z") == F.col("_cb_x")).select("key", F.array("x", "z").alias("cap"))


def _fields(ranked: DataFrame) -> list[str]:
    return list(ranked.schema["ev"].dataType.names)


def _field_of_ev(name: str):
    return lambda r: r["ev"][name]


def _expand(anchors: DataFrame, lo: str, hi: str, ranked: DataFrame, s: str) -> DataFrame:
    """For each distinct ``(key, lo, hi)``, the ``s`` events with ordinals lo..hi, in order.

    The ordinals are exploded and joined back on ``(key, ordinal)``, so the work
    is spread by ordinal rather than by key; only one run's events meet in a
    group, and that run is itself one output row. The run comes back as one
    array per captured field (``run_<field>``).
    """
    fields = _fields(ranked)
    runs = anchors.select("key", F.col(lo).alias("_lo"), F.col(hi).alias("_hi")).distinct()
    elems = runs.select("key", "_lo", "_hi", F.explode(F.sequence("_lo", "_hi")).alias("_o"))
    target = _step(ranked, s).select("key", F.col(f"{s}_count").alias("_o"), "ev")
    joined = elems.join(target, ["key", "_o"])
    grouped = joined.groupBy("key", "_lo", "_hi").agg(
        F.array_sort(F.collect_list(F.struct("_o", "ev"))).alias("_run"))
    return grouped.select(
        "key", F.col("_lo").alias(lo), F.col("_hi").alias(hi),
        *[F.transform("_run", _field_of_ev(f)).alias(f"run_{f}") for f in fields])


def _prefixes(rows: DataFrame, fields: list[str], min_k: int = 1, max_k: int | None = None) -> DataFrame:
    """One match per prefix length k of the run: ``[x] + run[1..k]``, one array per field."""
    size = F.size(f"run_{fields[0]}")
    top = size if max_k is None else F.least(size, F.lit(max_k))
    emitted = rows.where(top >= min_k).select(
        "key", "x", *[f"run_{f}" for f in fields], F.explode(F.sequence(F.lit(min_k), top)).alias("_k"))
    return emitted.select(
        "key", *[F.concat(F.array(F.col("x")[f]), F.slice(f"run_{f}", F.lit(1), F.col("_k"))).alias(f"cap_{f}")
                 for f in fields])


def _with_runs(xs: DataFrame, ranked: DataFrame, s: str, min_k: int = 1,
               max_k: int | None = None) -> DataFrame:
    """``xs`` has ``key, x, _lo, _hi``; attach the ``s`` run and emit every prefix."""
    valid = xs.where(F.col("_lo") <= F.col("_hi"))
    runs = _expand(valid, "_lo", "_hi", ranked, s)
    return _prefixes(valid.join(runs, ["key", "_lo", "_hi"]), _fields(ranked), min_k, max_k)


def any_followed(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """Every ``a`` with every later ``b``: the output grows with their product per key.

    Events travel in blocks of at most ``PAIR_BLOCK``, and pairs are formed only once a block of
    ``a`` has met one of ``b``, so the shuffle grows with pairs of blocks, not of events.
    """
    def blocks(step: str, row, name: str) -> DataFrame:
        return _step(ranked, step).groupBy("key", F.floor((F.col(f"{step}_count") - 1) / PAIR_BLOCK).alias(f"_{name}_block")).agg(
            F.collect_list(row).alias(name))

    later = F.struct(F.col(f"{b}_count").alias("after"), F.col("ev").alias("x"))
    xs = blocks(a, later, "xs").join(_totals(ranked, b), "key").where(F.array_min("xs.after") < F.col(f"_total_{b}"))
    first = F.floor(F.array_min("xs.after") / PAIR_BLOCK)
    last = F.floor((F.col(f"_total_{b}") - 1) / PAIR_BLOCK)
    met = xs.select("key", "xs", F.explode(F.sequence(first, last)).alias("_ys_block")).join(
        blocks(b, F.struct(F.col(f"{b}_count").alias("at"), F.col("ev").alias("y")), "ys"), ["key", "_ys_block"])
    return (met.select("key", "ys", F.explode("xs").alias("a")).select("key", "a", F.explode("ys").alias("b"))
            .where("b.at > a.after").select("key", F.array("a.x", "b.y").alias("cap")))


def next_then_loop(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a, next b oneOrMore``: ``a`` directly followed by ``b``, then every later ``b``.

    The captured events grow with the cube of a key's events. So the prefixes are formed last, in
    many tasks: neighbouring starts meet one block of ends in one row, with a single copy of the
    ``b`` events up to there. Spark does not foresee how many rows ``explode`` makes and would
    broadcast them through the driver, hence the merge join.
    """
    fields = _fields(ranked)
    xs = _step(ranked, a).select("key", (F.col("rank") + 1).alias("_r"), F.col("ev").alias("x"))
    ys = _step(ranked, b).select("key", F.col("rank").alias("_r"), F.col(f"{b}_count").alias("lo"))
    starts = xs.join(ys, ["key", "_r"]).groupBy("key", F.floor((F.col("lo") - 1) / RUN_STARTS).alias("_group")).agg(
        F.collect_list(F.struct("lo", "x")).alias("_starts"))
    blocks = _step(ranked, b).groupBy("key", F.floor((F.col(f"{b}_count") - 1) / RUN_BLOCK).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(f"{b}_count").alias("o"), "ev"))).alias("_events"))

    first = F.floor(F.col("_group") * RUN_STARTS / RUN_BLOCK)
    last = F.floor((F.col(f"_total_{b}") - 1) / RUN_BLOCK)
    ends = starts.join(_totals(ranked, b), "key").select(
        "key", "_group", "_starts", first.alias("_first"), F.explode(F.sequence(first, last)).alias("_end"))
    parts = ends.select("key", "_group", "_starts", "_end", F.explode(F.sequence("_first", "_end")).alias("_block"))
    rows = parts.hint("merge").join(blocks, ["key", "_block"]).select(
        "key", "_group", "_end", F.when(F.col("_block") == F.col("_end"), F.col("_starts")).alias("_starts"),
        F.struct("_block", "_events").alias("_part"))
    tasks = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes here become many matches
    runs = rows.repartition(tasks, "key", "_group", "_end").groupBy("key", "_group", "_end").agg(
        F.first("_starts", ignorenulls=True).alias("_starts"),
        F.flatten(F.transform(F.array_sort(F.collect_list("_part")), lambda p: p["_events"])).alias("_run"))

    offset = F.col("_run")[0]["o"] - 1
    each = runs.select("key", "_starts", offset.alias("_offset"), F.size("_run").alias("_n"),
                       F.greatest(F.col("_end") * RUN_BLOCK - offset, F.lit(0)).alias("_done"),
                       *[F.transform("_run", _field_of_ev(f)).alias(f"run_{f}") for f in fields])
    run = ["key", *[f"run_{f}" for f in fields]]
    begun = each.select(*run, "_offset", "_n", "_done", F.explode("_starts").alias("_s")).select(
        *run, "_n", "_done", F.col("_s.x").alias("x"), (F.col("_s.lo") - F.col("_offset")).cast("int").alias("_from"))
    matches = begun.select(*run, "x", "_from", F.explode(
        F.sequence(F.greatest(F.col("_from"), F.col("_done") + 1).cast("int"), F.col("_n"))).alias("_to"))
    return matches.select("key", *[
        F.concat(F.array(F.col("x")[f]), F.slice(f"run_{f}", F.col("_from"), F.col("_to") - F.col("_from") + 1))
        .alias(f"cap_{f}") for f in fields])


def _run_ends(ranked: DataFrame, b: str) -> DataFrame:
    """For each ``b`` event, the ordinal of the last ``b`` of its unbroken run.

    In a run of adjacent ``b`` events, ``rank - b_count`` is constant, so it
    names the run.
    """
    ys = _step(ranked, b).select(
        "key", F.col(f"{b}_count").alias("_lo"), (F.col("rank") - F.col(f"{b}_count")).alias("_run_id"))
    ends = ys.groupBy("key", "_run_id").agg(F.max("_lo").alias("_hi"))
    return ys.join(ends, ["key", "_run_id"]).select("key", "_lo", "_hi")


def next_then_consecutive(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a, next b oneOrMore consecutive``: ``a`` then an unbroken run of ``b`` right after it."""
    xs = _step(ranked, a).select("key", (F.col("rank") + 1).alias("_r"), F.col("ev").alias("x"))
    ys = _step(ranked, b).select("key", F.col("rank").alias("_r"), F.col(f"{b}_count").alias("_lo"))
    xy = xs.join(ys, ["key", "_r"]).join(_run_ends(ranked, b), ["key", "_lo"])
    return _with_runs(xy.select("key", "x", "_lo", "_hi"), ranked, b)


def followed_then_consecutive(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a, followedBy b oneOrMore consecutive``: the first ``b`` after ``a`` and its unbroken run."""
    xs = _step(ranked, a).select("key", (F.col(f"{b}_count") + 1).alias("_lo"), F.col("ev").alias("x"))
    xy = xs.join(_run_ends(ranked, b), ["key", "_lo"])
    return _with_runs(xy.select("key", "x", "_lo", "_hi"), ranked, b)


def followed_times(ranked: DataFrame, a: str, b: str, low: int, high: int) -> DataFrame:
    """``a, followedBy b times(low, high)``: the first k ``b`` after ``a``, for each k in range."""
    totals = _totals(ranked, b)
    xs = _step(ranked, a).select("key", (F.col(f"{b}_count") + 1).alias("_lo"), F.col("ev").alias("x"))
    xs = xs.join(totals, "key").select(
        "key", "x", "_lo", F.least(F.col(f"_total_{b}"), F.col("_lo") + high - 1).alias("_hi"))
    return _with_runs(xs, ranked, b, min_k=low, max_k=high)


def greedy_times_then(ranked: DataFrame, a: str, b: str, low: int, high: int) -> DataFrame:
    """``a times(low, high) greedy, followedBy b``.

    Greedy stops a candidate from passing over another ``a`` while it waits for
    ``b``, so a run can only end at the last ``a`` before a ``b``; the k
    adjacent ``a`` events (by ``a`` ordinal) ending there form the loop.
    """
    xs = _step(ranked, a).select(
        "key", F.col(f"{a}_count").alias("_ca"), F.col(f"{b}_count").alias("_cb"), F.col("ev").alias("x"))
    xy = _first_after(xs, ranked, b, "_cb", "y", keep=[F.col(f"{a}_count").alias("_ca_y")])
    ends = xy.where(F.col("_ca_y") == F.col("_ca")).select(
        "key", "y", F.greatest(F.col("_ca") - (high - 1), F.lit(1)).alias("_lo"), F.col("_ca").alias("_hi"))
    loops = _expand(ends, "_lo", "_hi", ranked, a)
    fields = _fields(ranked)
    size = F.size(f"run_{fields[0]}")
    rows = ends.join(loops, ["key", "_lo", "_hi"]).where(size >= low)
    emitted = rows.select("key", "y", *[f"run_{f}" for f in fields],
                          F.explode(F.sequence(F.lit(low), size)).alias("_k"))
    return emitted.select("key", *[
        F.concat(F.slice(f"run_{f}", size - F.col("_k") + 1, F.col("_k")), F.array(F.col("y")[f])).alias(f"cap_{f}")
        for f in fields])


def followed_loop_until(ranked: DataFrame, a: str, b: str, c: str) -> DataFrame:
    """``a, followedBy b oneOrMore until c``.

    The loop starts at the first ``b`` after ``a``; the first ``c`` after that
    start closes it and is not captured. Each loop length is a match.
    """
    totals = _totals(ranked, b)
    xs = _step(ranked, a).select("key", F.col(f"{b}_count").alias("_cb"), F.col("ev").alias("x"))
    starts = _first_after(xs, ranked, b, "_cb", "_y1", keep=[F.col(f"{c}_count").alias("_cc")])
    closers = _step(ranked, c).select(
        "key", F.col(f"{c}_count").alias("_oc"), F.col(f"{b}_count").alias("_cb_close"))
    loop = (starts.withColumn("_oc", F.col("_cc") + 1)
            .join(closers, ["key", "_oc"], "left")
            .join(totals, "key"))
    bounded = loop.select(
        "key", "x", (F.col("_cb") + 1).alias("_lo"),
        F.coalesce(F.col("_cb_close"), F.col(f"_total_{b}")).alias("_hi"))
    return _with_runs(bounded, ranked, b)


def followed_loop_until_skip_past_last(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``a, followedBy b oneOrMore until c`` under skip-past-last-event.

    The first match to complete is always the shortest, ``[x, first b after
    x]``, and it discards every candidate that began at or before that ``b``.
    So the kept matches are, for each run of ``a`` events not separated by a
    ``b``, the run's first ``a`` with the first ``b`` after it. The closing
    step cannot end a one-event loop early, so it plays no part.
    """
    xs = _step(ranked, a).select(
        "key", F.col(f"{a}_count").alias("_ca"), F.col(f"{b}_count").alias("_cb"), F.col("ev").alias("x"))
    prev = xs.select("key", (F.col("_ca") + 1).alias("_ca"), F.col("_cb").alias("_cb_prev"))
    starts = xs.join(prev, ["key", "_ca"], "left").where(
        F.col("_cb_prev").isNull() | (F.col("_cb_prev") < F.col("_cb")))
    return _first_after(starts, ranked, b, "_cb", "y").select("key", F.array("x", "y").alias("cap"))


def group_times_two(ranked: DataFrame, a: str, b: str) -> DataFrame:
    """``(a, followedBy b times 2) times 2``, captures merged by step name.

    A round from ``x`` is ``x`` and the next two ``b`` after it; the second
    round starts at the first ``a`` after the first round's last ``b``.
    Output order is ``[x1, x2, y1, y1', y2, y2']``.
    """
    bs = _step(ranked, b).select(
        "key", F.col(f"{b}_count").alias("_o"), F.col(f"{a}_count").alias("_ca_after"), "ev")

    def rounds(start: DataFrame, tag: str) -> DataFrame:
        first = bs.select("key", F.col("_o").alias("_o1"), F.col("ev").alias(f"{tag}_y"))
        second = bs.select("key", (F.col("_o") - 1).alias("_o1"), F.col("ev").alias(f"{tag}_y2"),
                           F.col("_ca_after").alias(f"{tag}_ca_end"))
        return start.join(first, ["key", "_o1"]).join(second, ["key", "_o1"]).drop("_o1")

    xs = _step(ranked, a).select("key", F.col("ev").alias("x1"), (F.col(f"{b}_count") + 1).alias("_o1"))
    r1 = rounds(xs, "r1")
    xs2 = _step(ranked, a).select(
        "key", F.col(f"{a}_count").alias("_ca2"), F.col("ev").alias("x2"),
        (F.col(f"{b}_count") + 1).alias("_o1"))
    r2 = rounds(xs2, "r2").select("key", F.col("_ca2").alias("_next_a"), "x2", "r2_y", "r2_y2")
    both = r1.withColumn("_next_a", F.col("r1_ca_end") + 1).join(r2, ["key", "_next_a"])
    return both.select("key", F.array("x1", "x2", "r1_y", "r1_y2", "r2_y", "r2_y2").alias("cap"))
