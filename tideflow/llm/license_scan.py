"""License notices in texts, found by conditional compression.

Around each word that license notices use, every place is looked for where nearly all words of a
known notice stand in order. Its text is compressed alone and again with the notice as a raw
zstandard dictionary. Of the notices that overlap, the one that saves most is reported, less a
byte for each word that reads otherwise; so a license wins over one that shares most of its text.
Every difference of wording is listed. Line breaks and comment signs between the words do not count, so wrapped
notices are found too. Repeated notices, also in repeated rows, are reported each time.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from difflib import Match, SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import workers_ready

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction")
_MIT_REST = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
    "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
    "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE "
    "LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
    "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")
_ISC_TERMS = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = (
    ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")


def _gnu(name: str, version: int) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version.")


#: Usual wordings of license notices and whole short licenses, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0-or-later", _gnu("", 2)),
    ("GPL-3.0-or-later", _gnu("", 3)),
    ("LGPL-3.0-or-later", _gnu("Lesser ", 3)),
    ("AGPL-3.0-or-later", _gnu("Affero ", 3)),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", _ISC_GRANT + _ISC_TERMS + _ISC_WARRANTY),
    ("0BSD", _ISC_GRANT + _ISC_WARRANTY),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
HINT = r"(?i)licen[sc]e|redistribut|hereby\W+granted|public\W+domain|copyleft"
_HINT = re.compile(HINT[4:], re.I)
_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
REACH = 300  # words around a hint

FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("saved", pa.int32()), ("differences", pa.list_(pa.string()))]))


class Scanner:
    """Compares windows of text with known notices; ``complete`` is the share of its words that a notice needs."""

    def __init__(self, notices: list[tuple[str, str]], complete: float = 0.85):
        self.complete = complete
        self.alone = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, text in notices:
            known = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = [w.lower() for w in _WORD.findall(text)]
            self.notices.append((name, words, Counter(words), zstandard.ZstdCompressor(level=3, dict_data=known)))

    def scan(self, text: str) -> list[dict]:
        """Notices in ``text`` by position; of overlapping ones the one that saves most."""
        found, done = [], 0
        starts, ends = array("q"), array("q")
        for hint in _HINT.finditer(text):
            if hint.start() < done:
                continue
            if not starts:
                for w in _WORD.finditer(text):
                    starts.append(w.start())
                    ends.append(w.end())
            at = bisect_right(ends, hint.start())
            first = max(at - REACH, bisect_left(starts, done))
            hits = self._window(text, list(zip(starts[first:at + REACH], ends[first:at + REACH])))
            found += hits
            # Only the notice around this hint is done: others may go on outside the window.
            here = [h for h in hits if h["start"] < hint.end() and hint.start() < h["end"]]
            if here:
                done = max(here, key=_rank)["end"]
        found.sort(key=_rank, reverse=True)
        kept: list[dict] = []
        for f in found:
            if all(f["end"] <= k["start"] or f["start"] >= k["end"] for k in kept):
                kept.append(f)
        return sorted(kept, key=lambda f: f["start"])

    def _window(self, text: str, words: list[tuple[int, int]]) -> list[dict]:
        if not words:
            return []
        here, hits = [text[a:b].lower() for a, b in words], []
        for name, known, counts, compressor in self.notices:
            if not self._may_hold(counts, here):
                continue
            for first, last in self._places(known, counts, here):
                start, end = words[first][0], words[last - 1][1]
                block = text[start:end].lower().encode()
                saved = len(self.alone.compress(block)) - len(compressor.compress(block))
                if saved <= 0:
                    continue
                part = here[first:last]
                changes = [f"{' '.join(known[a:b]) or '-'} > {' '.join(part[c:d]) or '-'}" for kind, a, b, c, d in
                           SequenceMatcher(None, known, part, autojunk=False).get_opcodes() if kind != "equal"]
                hits.append({"license": name, "start": start, "end": end, "saved": saved, "differences": changes,
                             "changed": sum(c.count(" ") - 1 for c in changes)})
        return hits

    def _may_hold(self, counts: Counter, here: list[str]) -> bool:
        """Whether enough words of a notice are in ``here``, in any order."""
        there = Counter(w for w in here if w in counts)
        return sum(min(n, there[w]) for w, n in counts.items()) >= self.complete * counts.total()

    def _places(self, known: list[str], counts: Counter, here: list[str]) -> list[tuple[int, int]]:
        """First word and end of each place in ``here`` where the notice stands."""
        places, parts = [], [(0, len(here))]
        while parts:
            low, high = parts.pop()
            if not self._may_hold(counts, here[low:high]):
                continue
            steps = _aligned(known, here, low, high)
            if sum(s.size for s in steps) < self.complete * len(known):
                # Some words may have been matched with another copy: look again around the densest part.
                begin, spare = steps[0].b - steps[0].a, len(known) // 4 + 2
                near = _aligned(known, here, max(low, begin - spare), min(high, begin + len(known) + spare))
                if sum(s.size for s in near) < self.complete * len(known):
                    parts += [(low, steps[0].b), (steps[-1].b + steps[-1].size, high)]
                    continue
                steps = near
            # Words before the first and after the last match belong to it where the notice has some there.
            first = max(low, steps[0].b - steps[0].a)
            last = min(high, steps[-1].b + len(known) - steps[-1].a)
            places.append((first, last))
            parts += [(low, first), (last, high)]
        return places


def _rank(found: dict) -> tuple[int, int]:
    return found["saved"] - found["changed"], -len(found["differences"])


def _aligned(known: list[str], here: list[str], low: int, high: int) -> list[Match]:
    """The densest run of parts of ``here[low:high]`` that match the notice in order."""
    steps = SequenceMatcher(None, known, here[low:high], autojunk=False).get_matching_blocks()[:-1]
    return _densest([Match(s.a, s.b + low, s.size) for s in steps], len(known))


def _densest(steps: list, length: int) -> list:
    """The run of matching parts with most words that spans at most one and a half notices."""
    best, most = [], 0
    for i in range(len(steps)):
        run, size = [], 0
        for s in steps[i:]:
            if s.b + s.size - steps[i].b > 1.5 * length + 2:
                break
            run.append(s)
            size += s.size
        if size > most:
            best, most = run, size
    return best


def notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, license, start, end, saved, differences`` for each notice found in a whole text.

    ``start`` and ``end`` count characters, ``saved`` the bytes that the notice saves, and
    ``differences`` reads ``known wording > wording here``. Null texts hold none.
    """
    workers_ready(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(HINT))
    wordings = known or NOTICES

    def run(batches):
        scanner = Scanner(wordings)
        for b in batches:
            found = [[{k: f[k] for k in ("license", "start", "end", "saved", "differences")} for f in scanner.scan(t)]
                     for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found, FOUND)], names=["doc_id", "found"])

    kind = dict(texts.dtypes)["doc_id"]
    return (texts.mapInArrow(run, f"doc_id {kind}, found ARRAY<STRUCT<license: STRING, start: BIGINT, `end`: BIGINT, "
                                  "saved: INT, differences: ARRAY<STRING>>>")
            .select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*"))
