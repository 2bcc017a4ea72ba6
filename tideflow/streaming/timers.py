"""Delayed emission on a stream: one timer slot per key, fired by the event-time watermark.

Per key, the state keeps the slot (the latest held row) and the pending
deadlines. Each micro-batch's rows of a key are taken in event-time order:
rows that are not held pass straight through; a held row replaces the slot and
adds the deadline ``ts + delay``. A deadline fires once the watermark reaches
it: the row emitted is the last held row, in input order, with ``ts`` at or
before the deadline, so a later held row does not take the place of an
earlier one for a deadline it comes after.

Spark keeps one timeout per key, so the earliest pending deadline is re-armed
on every call; a timeout fires when the watermark passes it, so it is armed one
millisecond early. Deadlines already behind the watermark fire at once.

The watermark delay bounds how much disorder is tolerated: Spark drops rows
behind the watermark, so with a delay at least as large as the input's
disorder the stream gives the batch result of
:func:`tideflow.operators.timers.delayed_emit`. A bounded replay fires the
deadlines left at its end only when a later row moves the watermark past them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tideflow.session import ship_package

_STATE = "held_rows STRING, deadlines ARRAY<BIGINT>"


def _plain(v):
    """A pandas/numpy value as plain JSON-friendly Python."""
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.isoformat()
    return v.item() if hasattr(v, "item") else v


def _delayed(columns: Sequence[str], time_cols: Sequence[str], order_cols: Sequence[str], delay_ms: int):
    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: list[dict] = []
        deadlines: list[int] = []
        if state.exists:
            text, dl = state.get
            held = json.loads(text)
            deadlines = list(dl)
        out: list[dict] = []
        if not state.hasTimedOut:
            rows = pd.concat(list(chunks), ignore_index=True)
            rows = rows.sort_values(["_t", *order_cols], kind="stable")
            for rec in rows.to_dict("records"):
                payload = {c: _plain(rec[c]) for c in columns}
                if rec["_held"]:
                    payload["_t"] = int(rec["_t"])
                    payload["_order"] = [int(rec["_t"])] + [_plain(rec[c]) for c in order_cols]
                    held.append(payload)
                    deadlines.append(int(rec["_t"]) + delay_ms)
                else:
                    out.append({**payload, "_emit": int(rec["_t"]), "held": False})
        watermark = state.getCurrentWatermarkMs()
        due = sorted({d for d in deadlines if d <= watermark})
        for d in due:
            eligible = [h for h in held if h["_t"] <= d]
            if eligible:
                pick = max(eligible, key=lambda h: h["_order"])
                out.append({**{c: pick[c] for c in columns}, "_emit": d, "held": True})
        deadlines = sorted({d for d in deadlines if d > watermark})
        if deadlines:
            keep_from = min(deadlines) - delay_ms
            # Rows older than the earliest pending deadline's window can no
            # longer be picked except as the latest one before it.
            older = [h for h in held if h["_t"] <= keep_from]
            newer = [h for h in held if h["_t"] > keep_from]
            held = ([max(older, key=lambda h: h["_order"])] if older else []) + newer
            state.update((json.dumps(held), deadlines))
            state.setTimeoutTimestamp(max(min(deadlines) - 1, watermark + 1))
        else:
            state.remove()
        frame = pd.DataFrame(out, columns=[*columns, "_emit", "held"])
        for c in time_cols:
            frame[c] = pd.to_datetime(frame[c])
        yield frame

    return fn


def delayed_emit_stream(rows: DataFrame, key: str, held: Column, delay_seconds: int,
                        tiebreak: Sequence[str] = (), time_col: str = "ts",
                        watermark: str = "0 seconds") -> DataFrame:
    """Stream form of :func:`tideflow.operators.timers.delayed_emit`: rows with ``emit_ts`` and ``held``.

    Payload columns must be JSON-friendly (numbers, text, timestamps).
    """
    ship_package(rows.sparkSession)
    columns = [c for c in rows.columns]
    staged = (rows.withWatermark(time_col, watermark)
              .withColumn("_held", F.coalesce(held, F.lit(False)))
              .withColumn("_t", F.unix_millis(time_col)))
    schema = rows.select(*columns).schema
    out_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    out_schema = f"{out_fields}, _emit BIGINT, held BOOLEAN"
    time_cols = [f.name for f in schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]
    fn = _delayed(columns, time_cols, list(tiebreak), delay_seconds * 1000)
    fired = staged.groupBy(key).applyInPandasWithState(
        fn, out_schema, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return fired.withColumn("emit_ts", F.timestamp_millis("_emit")).drop("_emit")
