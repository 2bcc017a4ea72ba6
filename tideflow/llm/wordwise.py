"""Fast encoding with a ``tokenizers`` file: each distinct word goes to the library once.

The byte-level and word-level vocabularies used here always start a new piece where white
space follows a character that is none, so the ids of a text are the ids of its words,
each with the white space in front of it, one after another. Texts that hold rarer space
or format characters, on whose class libraries disagree, are encoded whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

_WORDS = re.compile(r"\s*\S+|\s+")
_RARE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -‏ -  -⁤　﻿]")


def _ordinary(text: str) -> bool:
    if text.isascii():
        return not any(c in text for c in "\x1c\x1d\x1e\x1f")
    return not _RARE.search(text)


class WordwiseEncoder:
    """Ids of texts as ``encode(text, add_special_tokens=False)`` gives them, packed as little-endian bytes.

    ``spaced``: whether white space in front of a word belongs to its ids; vocabularies
    that drop white space share one entry for all of them. Holds at most about twice
    ``entries`` words: the older half is let go when the younger is full.
    """

    def __init__(self, path: str, spaced: bool, entries: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; threads would only hold memory
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = _WORDS.findall if spaced else str.split
        self.entries, self.young, self.old = entries, {}, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) if _ordinary(t) else None for t in texts]
        young, old = self.young, self.old
        new = set().union(*(s for s in split if s)).difference(young)
        if new:
            known = new.intersection(old)
            young.update((w, old[w]) for w in known)
            unseen = list(new.difference(known))
            for at in range(0, len(unseen), 2000):  # what the library returns for a word takes far more room than its ids
                some = unseen[at:at + 2000]
                young.update(zip(some, self.library_ids(some)))
        get = young.__getitem__
        out = [b"".join(map(get, s)) if s is not None else self.library_ids([t])[0] for s, t in zip(split, texts)]
        if len(young) > self.entries:
            self.young, self.old = {}, young
        return out

    def library_ids(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        sizes = [len(e) for e in found]
        ids = np.fromiter((i for e in found for i in e.ids), self.kind, sum(sizes)).tobytes()
        out, at = [], 0
        for n in sizes:
            out.append(ids[at:at + n * self.kind.itemsize])
            at += n * self.kind.itemsize
        return out
