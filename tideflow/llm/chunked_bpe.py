"""Byte-level BPE encoding that encodes text shared by documents once per worker.

Texts are cut where a rolling hash of the last eight bytes says so, hence at the same
places wherever a passage stands. Each distinct chunk is encoded once by a worker and kept for
the documents that repeat it. A cut may fall inside a word, so the joins are repaired: the
text from the last sure boundary before a cut to the first one behind it is encoded
again, over several chunks if need be. A boundary is sure where white space follows a
visible ASCII character, for there the vocabulary's split pattern always starts a new
piece; the ids then agree with those of the whole text.

Results equal ``encode(text, add_special_tokens=False)`` and
``decode(ids, skip_special_tokens=False)`` of the ``tokenizers`` library with the same
file. Null texts count as empty; rows and their other columns stay as they are.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from .common import utf8, workers_ready

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 512  # mean bytes between cuts
_SURE = re.compile(rb"[!-~](?=[ \t-\r])")
_LAST_SURE = re.compile(rb".*[!-~](?=[ \t-\r])", re.S)
_RARE = re.compile("[^\\x00-~À-ÖØ-öø-ɏ]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ChunkedBpe:
    """Encodes and decodes with one vocabulary file; keeps about ``memory`` bytes of chunks."""

    def __init__(self, path: str, memory: int = 48 << 20):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols, special = byte_symbols(), [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.special = special
        self.fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (1 + max(self.library.get_vocab(True).values()))
        for token, i in self.library.get_vocab(True).items():
            self.pieces[i] = token.encode() if token in special else bytes(symbols[c] for c in token)
        self.memory, self.held, self.chunks = memory, 0, {}

    def _ids(self, raw: bytes) -> list[int]:
        """Ids of a stretch between sure boundaries. Letters that libraries may class differently go to the original one."""
        text = raw.decode()
        if (text.isascii() or not _RARE.search(text)) and not any(s in text for s in self.special):
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids

    def encode(self, raw: bytes) -> np.ndarray:
        out, open_end = [], b""
        for chunk in _cut(raw):
            head, ids, tail = self.chunks.get(chunk) or self._new(chunk)
            if ids is None:
                open_end += head
                continue
            if open_end or head:
                out.append(np.array(self._ids(open_end + head), np.int32))
            out.append(ids)
            open_end = tail
        if open_end:
            out.append(np.array(self._ids(open_end), np.int32))
        return np.concatenate(out) if out else np.zeros(0, np.int32)

    def _new(self, chunk: bytes):
        first = _SURE.search(chunk)
        if first:
            start, end = first.end(), _LAST_SURE.match(chunk).end()
            entry = chunk[:start], np.array(self._ids(chunk[start:end]), np.int32), chunk[end:]
        else:
            entry = chunk, None, b""
        if self.held > self.memory:
            self.chunks, self.held = {}, 0
        self.chunks[chunk] = entry
        self.held += 3 * len(chunk) + 400
        return entry

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _cut(raw: bytes) -> list[bytes]:
    if len(raw) < 16:
        return [raw] if raw else []
    rolled = np.empty(len(raw) - 7, np.uint64)
    for i in range(8):
        view = np.frombuffer(raw, "<u8", (len(raw) - i) // 8, i)
        rolled[i::8] = view
    rolled *= np.uint64(0x9E3779B97F4A7C15)
    at = [0, *(np.flatnonzero(rolled < np.uint64(2 ** 64 // CHUNK)) + 8).tolist(), len(raw)]
    return [raw[a:b] for a, b in zip(at[:-1], at[1:]) if b > a]


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of each whole text."""
    workers_ready(docs.sparkSession)

    def run(batches):
        bpe = ChunkedBpe(tokenizer)
        for b in batches:
            for part in _small(b):
                ids = [bpe.encode(t) for t in utf8(part[text_col])]
                yield part.append_column(ids_col, pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids or [[]]), pa.int32())))

    docs = docs.drop(ids_col)
    return docs.mapInArrow(run, _with(docs, f"`{ids_col}` ARRAY<INT>"))


def decode(docs: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with ``text_col``, the text that the ids of each row stand for; null ids give an empty one."""
    workers_ready(docs.sparkSession)

    def run(batches):
        bpe = ChunkedBpe(tokenizer)
        for b in batches:
            for part in _small(b):
                texts = [bpe.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in part[ids_col]]
                yield part.append_column(text_col, pa.array(texts, pa.string()))

    docs = docs.drop(text_col)
    return docs.mapInArrow(run, _with(docs, f"`{text_col}` STRING"))


def _small(batch: pa.RecordBatch, rows: int = 500):
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _with(docs: DataFrame, column: str) -> str:
    return ", ".join([*(f"`{c}` {t}" for c, t in docs.dtypes), column])
