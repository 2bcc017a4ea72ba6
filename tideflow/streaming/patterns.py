"""Continuous matching of any pattern per key, in event-time order.

Rows reach a stateful function in arbitrary order and in chunks, so each key
keeps a buffer: rows at or before the event-time watermark are released in
``(time, tie-break)`` order and fed to the key's incremental matcher
(:class:`tideflow.operators.matcher.Matcher`), whose partial matches live in the
state between micro-batches. Rows behind the watermark are dropped by Spark as
late. Matches are emitted once, in the micro-batch that completes them.

The matcher state is pickled into the group state, so a restart from the
checkpoint resumes partial matches where they were.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tideflow.operators.matcher import Matcher, compile_pattern, merged_order
from tideflow.operators.pattern_spec import Pattern
from tideflow.session import ship_package

_STATE = "matcher STRING, buffer STRING, position BIGINT"


def match_stream(events: DataFrame, pattern: Pattern, key: str, time_col: str, tiebreak: Sequence[str],
                 capture: Sequence[str], watermark: str = "0 seconds") -> DataFrame:
    """Matches of ``pattern`` per ``key`` over a stream: ``key``, ``steps`` and one array per capture."""
    ship_package(events.sparkSession)
    compiled = compile_pattern(pattern)
    shipped = replace(compiled, predicates=())
    capture, tiebreak = list(capture), list(tiebreak)
    flags = F.array(*[F.coalesce(p, F.lit(False)) for p in compiled.predicates]).alias("_flags")
    staged = events.withWatermark(time_col, watermark).select(
        F.col(key).alias("_key"), F.col(time_col), F.unix_micros(time_col).alias("_t"),
        *[F.col(c).alias(f"_b{i}") for i, c in enumerate(tiebreak)],
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(capture)], flags)
    out_schema = T.StructType(
        [T.StructField(key, events.schema[key].dataType, True),
         T.StructField("steps", T.ArrayType(T.StringType()), True)]
        + [T.StructField(c, T.ArrayType(events.schema[c].dataType), True) for c in capture])
    order = ["_t"] + [f"_b{i}" for i in range(len(tiebreak))]
    caps = [f"_c{i}" for i in range(len(capture))]

    def fn(k: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            m_text, b_text, position = state.get
            matcher = pickle.loads(base64.b64decode(m_text))
            buffer = pickle.loads(base64.b64decode(b_text))
        else:
            matcher, buffer, position = Matcher(shipped), [], 0
        if not state.hasTimedOut:
            for chunk in chunks:
                for rec in chunk[order + caps + ["_flags"]].itertuples(index=False):
                    buffer.append((tuple(rec[:len(order)]), [bool(x) for x in rec[-1]],
                                   tuple(rec[len(order):-1])))
        released_until = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda r: r[0])
        ready = [r for r in buffer if r[0][0] <= released_until]
        buffer = [r for r in buffer if r[0][0] > released_until]
        rows = []
        for order_key, bits, payload in ready:
            for caps_ in matcher.feed(position, bits, payload, order_key[0]):
                ordered = merged_order(shipped, caps_)
                row = [k[0], [n for n, _, _ in ordered]]
                row += [[p[j] for _, _, p in ordered] for j in range(len(capture))]
                rows.append(row)
            position += 1
        state.update((base64.b64encode(pickle.dumps(matcher)).decode(),
                      base64.b64encode(pickle.dumps(buffer)).decode(), position))
        if buffer:
            state.setTimeoutTimestamp(max(buffer[0][0][0] // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(rows, columns=out_schema.fieldNames())

    return staged.groupBy("_key").applyInPandasWithState(
        fn, out_schema, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
