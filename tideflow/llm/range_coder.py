"""Adaptive range coder for token ids.

Ids are cut into blocks of ``BLOCK``. Each block starts from an empty model, has its own
checksum and can be read alone. All blocks of a call are coded side by side, one id of
each per step, so the arithmetic runs over whole arrays.

The probability of the next id mixes three predictions, each learned within the block:
the id that last followed the previous two ids (order 2), the one that last followed the
previous id (order 1), and how often ids of its frequency band came so far (order 0). The
share of the first two follows how often they were right.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024
_BANDS = 32
_REFRESH = 32
_U = np.uint64
_LOW, _WORD = _U(0xFFFFFFFF), _U(32)


class _Model:
    """The mixed predictions of all blocks at one step."""

    def __init__(self, blocks: int, vocabulary: int):
        edges = np.unique((np.linspace(0, 1, _BANDS + 1) ** 2 * vocabulary).astype(np.int64))
        self.low, self.width = edges[:-1], np.diff(edges)
        self.band_of = np.repeat(np.arange(len(self.low)), self.width)
        self.counts = np.zeros((blocks, len(self.low)), np.int64)
        self.lane = np.arange(blocks)
        self.slots = self.lane << 10
        self.bands = self.lane * len(self.low)
        self.next1 = np.full(blocks << 10, -1, np.int32)
        self.next2 = np.full(blocks << 10, -1, np.int32)
        self.trust1 = np.full(blocks, 1 << 13, np.int64)
        self.trust2 = np.full(blocks, 1 << 14, np.int64)
        self.one = np.zeros(blocks, np.int64)
        self.two = np.zeros(blocks, np.int64)
        self.step = 0

    def predict(self) -> None:
        if self.step % _REFRESH == 0:
            self.each = 1 + self.counts * 64 // self.width  # weight of one id in each band
            ends = np.cumsum(self.each * self.width, axis=1)
            self.begin = ends - self.each * self.width
            self.whole = ends[:, -1].copy()
        self.step += 1
        self.slot1 = self.slots + ((self.one * 40503 >> 6) & 1023)
        self.slot2 = self.slots + ((self.one * 40503 + self.two * 30011 >> 5) & 1023)
        self.guess1, self.guess2 = self.next1.take(self.slot1), self.next2.take(self.slot2)
        self.extra1 = self._weight(self.trust1) * (self.guess1 >= 0)
        self.extra2 = self._weight(self.trust2) * (self.guess2 >= 0)
        self.total = self.whole + self.extra1 + self.extra2

    def _weight(self, trust: np.ndarray) -> np.ndarray:
        """Weight that gives a guess right in ``trust`` of 65,536 cases its share."""
        return (self.whole * (trust / (66560.0 - trust))).astype(np.int64)

    def plain(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order-0 weight below each id and of it."""
        band = self.band_of.take(ids)
        at = self.bands + band
        each = self.each.take(at)
        return self.begin.take(at) + (ids - self.low.take(band)) * each, each

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        below, size = self.plain(ids)
        below += self.extra1 * (self.guess1 < ids) + self.extra2 * (self.guess2 < ids)
        size = size + self.extra1 * (self.guess1 == ids) + self.extra2 * (self.guess2 == ids)
        return below, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value."""
        swap = self.guess1 > self.guess2
        a, b = np.where(swap, self.guess2, self.guess1), np.where(swap, self.guess1, self.guess2)
        more_a, more_b = np.where(swap, self.extra2, self.extra1), np.where(swap, self.extra1, self.extra2)
        (low_a, size_a), (low_b, size_b) = self.plain(np.maximum(a, 0)), self.plain(np.maximum(b, 0))
        is_a = (a >= 0) & (value >= low_a) & (value < low_a + size_a + more_a)
        past_a = (a >= 0) & (value >= low_a + size_a + more_a)
        value = value - more_a * past_a
        is_b = (b >= 0) & ~is_a & (value >= low_b) & (value < low_b + size_b + more_b)
        value = value - more_b * ((b >= 0) & ~is_a & (value >= low_b + size_b + more_b))
        band = np.minimum((self.begin <= value[:, None]).sum(1) - 1, len(self.low) - 1)
        at = self.bands + band
        plain = self.low.take(band) + ((value - self.begin.take(at)).astype(np.float64) / self.each.take(at)).astype(np.int64)
        return np.where(is_a, a, np.where(is_b, b, plain))

    def learn(self, ids: np.ndarray) -> None:
        self.trust1 += np.where(self.guess1 >= 0, (((self.guess1 == ids) << 16) - self.trust1) >> 5, 0)
        self.trust2 += np.where(self.guess2 >= 0, (((self.guess2 == ids) << 16) - self.trust2) >> 5, 0)
        self.next1[self.slot1] = ids
        self.next2[self.slot2] = ids
        self.counts.reshape(-1)[self.bands + self.band_of.take(ids)] += 1
        self.two, self.one = self.one, ids


def encode(ids: np.ndarray, vocabulary: int) -> list[dict]:
    """``ids`` as blocks of ``n`` ids with the checksum ``crc`` and the coded ``data``."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return []
    steps = min(BLOCK, len(ids))
    table = np.zeros(blocks * steps, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(blocks, steps).T)
    model = _Model(blocks, vocabulary)
    low, span = np.zeros(blocks, _U), np.full(blocks, 2 ** 64 - 1, _U)
    out, used = np.zeros((blocks, steps + 4), np.uint32), np.zeros(blocks, np.int64)

    def put(lanes):
        out[lanes, used[lanes]] = low[lanes] >> _WORD
        used[lanes] += 1
        low[lanes] <<= _WORD

    for row in table:
        model.predict()
        below, size = model.interval(row)
        unit = span // model.total.astype(_U)
        add = unit * below.astype(_U)
        low += add
        if (carry := np.flatnonzero(low < add)).size:
            _carry(out, used, carry)
        span = unit * size.astype(_U)
        if (full := np.flatnonzero(span <= _LOW)).size:
            put(full)
            span[full] <<= _WORD
        model.learn(row)
    for _ in range(2):
        put(model.lane)
    done = []
    for i in range(blocks):
        own = np.ascontiguousarray(ids[i * BLOCK:(i + 1) * BLOCK], "<u4")
        done.append({"n": len(own), "crc": zlib.crc32(own), "data": out[i, :used[i]].astype("<u4").tobytes()})
    return done


def _carry(out: np.ndarray, used: np.ndarray, lanes: np.ndarray) -> None:
    """Add one to the words already written, as far as the carry runs."""
    at = used[lanes] - 1
    while lanes.size:
        out[lanes, at] += np.uint32(1)
        on = out[lanes, at] == 0
        lanes, at = lanes[on], at[on] - 1


def decode(blocks: list[dict], vocabulary: int) -> np.ndarray:
    """The ids of ``blocks``; raises ``ValueError`` where a checksum does not fit."""
    if not blocks:
        return np.zeros(0, "<u4")
    sizes = np.array([b["n"] for b in blocks])
    steps = int(sizes.max())
    words = [np.frombuffer(b["data"], "<u4") for b in blocks]
    table = np.zeros((len(blocks), max(map(len, words)) + 2 + steps), _U)
    for i, w in enumerate(words):
        table[i, :len(w)] = w
    model = _Model(len(blocks), vocabulary)
    code, span = (table[:, 0] << _WORD) | table[:, 1], np.full(len(blocks), 2 ** 64 - 1, _U)
    read = np.full(len(blocks), 2)
    ids = np.empty((steps, len(blocks)), "<u4")
    for step in range(steps):
        model.predict()
        unit = span // model.total.astype(_U)
        row = model.find(np.minimum((code // unit).astype(np.int64), model.total - 1))
        below, size = model.interval(row)
        code -= unit * below.astype(_U)
        span = unit * size.astype(_U)
        if (empty := np.flatnonzero(span <= _LOW)).size:
            code[empty] = (code[empty] << _WORD) | table[empty, read[empty]]
            read[empty] += 1
            span[empty] <<= _WORD
        ids[step] = row
        model.learn(row)
    parts = [np.ascontiguousarray(ids[:n, i]) for i, n in enumerate(sizes)]
    for i, (part, block) in enumerate(zip(parts, blocks)):
        if zlib.crc32(part) != block["crc"]:
            raise ValueError(f"block {i} is damaged: its checksum does not fit")
    return np.concatenate(parts)
