"""How quality filters interact: what each of them removes in every order they can stand in.

1. *Dictionary.* Every distinct word of the table gets a number. Numbers are hashes under a
   seed for which no two words of the table share one, so a task numbers its words without
   asking for the dictionary, and hot words cost no join.
2. *Matrix.* Each task turns its texts into shards of a sparse document-by-word matrix in
   compressed row form. A row's sum is the number of words, its stored cells are the distinct
   ones; they decide the filters on length and repetition. The other filters read the text.
3. *Orders.* Documents are counted by part, failed filters and labels. Every order of the
   filters is then worked out from those few counts.

Null texts count as empty. Repeated rows count each. An empty table gives no rows. One text
has to fit in a task's memory, however long; shards are cut by size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import count, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, utf8, workers_ready

FILTERS = "ABCDE"  # short, repetitive, shouting, symbols, copied
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
SHARD_BYTES = 1 << 22
KEPT_WORDS = 1 << 18  # numbers that a task remembers at a time


class WordNumbers(dict):
    """The number of each word, worked out when first asked for."""

    def __init__(self, seed: int):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        self[word] = number = xxhash.xxh64_intdigest(word, self.seed) - (1 << 63)
        return number


def shards(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column in runs of about ``SHARD_BYTES``."""
    size, run = 0, []
    for text in utf8(column):
        run.append(text)
        size += len(text)
        if size >= SHARD_BYTES:
            yield run
            size, run = 0, []
    if run:
        yield run


def term_matrix(texts: list[bytes], numbers: WordNumbers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row bounds, word numbers and counts of the sparse matrix of ``texts`` by words."""
    bounds, columns, counts = [0], [], []
    for text in texts:
        words = text.split()  # bytes split at the six ASCII white-space characters only
        row, n = np.unique(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), return_counts=True)
        bounds.append(bounds[-1] + len(row))
        columns.append(row)
        counts.append(n)
        if len(numbers) > KEPT_WORDS:
            numbers.clear()
    return np.array(bounds), np.concatenate(columns), np.concatenate(counts)


def dictionary(docs: DataFrame, text_col: str = "text", seeds: Iterator[int] | None = None) -> tuple[int, DataFrame]:
    """``word, number`` for every distinct word, and the seed under which no number stands for two."""
    workers_ready(docs.sparkSession)
    for seed in seeds or count():
        def words(batches, seed=seed):
            seen = WordNumbers(seed)

            def table():
                return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                                  ["word", "number"])
            for b in batches:
                for text in utf8(b.column(0)):
                    for word in text.split():
                        seen[word]
                    if len(seen) > KEPT_WORDS:
                        yield table()
                        seen.clear()
            yield table()

        known = stored(docs.select(F.col(text_col).cast("string")).mapInArrow(words, "word BINARY, number BIGINT").distinct(),
                       "word-numbers")
        if known.groupBy("number").count().where("count > 1").isEmpty():
            return seed, known


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 200,
             distinct_percent: int = 50, capitals_percent: int = 2) -> DataFrame:
    """``docs`` without the text and with ``fails``, the letters of the filters that each document fails.

    A: under ``least_words`` words; B: under ``distinct_percent`` of the words are distinct; C: more
    than ``capitals_percent`` of the characters are capitals; D: holds one of ``SYMBOLS``;
    E: equals the text of a document with a smaller id.
    """
    seed, _ = dictionary(docs, text_col)
    docs = docs.drop("fails", "text_sha256")
    others = [c for c in docs.columns if c != text_col]

    def judge(batches):
        numbers = WordNumbers(seed)
        for b in batches:
            fails, digests = [], []
            for texts in shards(b.column(0)):
                bounds, _, counts = term_matrix(texts, numbers)
                distinct = np.diff(bounds)
                total = np.diff(np.concatenate([[0], np.cumsum(counts)])[bounds])
                few, repetitive = total < least_words, 100 * distinct < distinct_percent * total
                for text, a, r in zip(texts, few, repetitive):
                    loud = 100 * (len(text) - len(text.translate(None, CAPITALS))) > capitals_percent * len(text.decode(errors="replace"))
                    odd = len(text.translate(None, SYMBOLS)) < len(text)
                    fails.append("".join(f for f, failed in zip(FILTERS, (a, r, loud, odd)) if failed))
                    digests.append(sha256(text).digest())
            yield pa.RecordBatch.from_arrays([*b.columns[1:], pa.array(fails, pa.string()), pa.array(digests, pa.binary())],
                                             [*b.schema.names[1:], "fails", "text_sha256"])

    types = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in others), "fails STRING, text_sha256 BINARY"])
    judged = stored(docs.select(F.col(text_col).cast("string"), *others).mapInArrow(judge, schema), "filter-failures")
    first = judged.groupBy("text_sha256").agg(F.min(id_col).alias(id_col)).withColumn("__first", F.lit(True))
    copied = F.col("__first").isNull() & F.col(id_col).isNotNull()
    return (judged.join(first, [id_col, "text_sha256"], "left")
            .withColumn("fails", F.concat("fails", F.when(copied, "E").otherwise(""))).select(*others, "fails"))


def interactions(judged: DataFrame, part: str, good: str, toxic: str) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part``.

    ``judged`` has ``fails`` and two flags that tell which lost documents are counted apart.
    Columns: ``part, filter_order, step`` and the counts, zeros included.
    """
    counts = judged.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), "fails").agg(
        F.count("*").alias("n"), F.count_if(F.col(good)).alias("good"), F.count_if(F.col(toxic)).alias("toxic"))
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = (counts.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
             .withColumn("earlier", F.expr("left(filter_order, step - 1)"))
             .withColumn("gone", F.expr("translate(earlier, fails, '') <> earlier"))
             .withColumn("failing", F.expr("contains(fails, substr(filter_order, step, 1))")))

    def total(condition: str, of: str = "n"):
        return F.expr(f"sum(if({condition}, {of}, 0L))")

    return steps.groupBy("part", "filter_order", "step").agg(
        total("NOT gone AND NOT failing").alias("kept"), total("NOT gone AND failing").alias("removed"),
        total("gone AND failing").alias("redundant"), total("failing AND length(fails) = 1").alias("unique_fails"),
        total("NOT gone AND failing", "good").alias("good_lost"), total("NOT gone AND failing", "toxic").alias("toxic_lost"),
        # A document falls to each filter that it fails in an equal share of all orders.
        total("failing", f"n * ({len(orders)} DIV length(fails))").alias("shapley"))
