"""Token-id files: the ids of a corpus in document order, compressed by a range coder.

A data set is a folder of Parquet files in document order. Each row is a frame of whole
documents: their ids and lengths, and their token ids as independently coded blocks with
checksums (``range_coder``). Spark writes and commits the files, so a repeated task
replaces its own output only, and any frame can be read without the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import range_coder
from .common import workers_ready
from .wordwise import WordwiseEncoder

FRAME_IDS = 1 << 20
KEPT_WORDS = 80_000  # of which a task remembers the ids; at times twice as many
FRAME = ("part INT, before BIGINT, vocabulary INT, docs ARRAY<STRUCT<doc_id: BIGINT, n: BIGINT>>, "
         "blocks ARRAY<STRUCT<n: INT, crc: BIGINT, data: BINARY>>")
_FRAME = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("vocabulary", pa.int32()),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n", pa.int64())]))),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("crc", pa.int64()), ("data", pa.binary())])))])


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
          text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each, and write all ids to ``path`` by rising id.

    Null texts count as empty; rows without an id come first; rows that share an id stand
    side by side, ordered by a hash of their text.
    """
    workers_ready(docs.sparkSession)
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def frames(batches):
        encoder, part = WordwiseEncoder(tokenizer, spaced=False, entries=KEPT_WORDS), TaskContext.get().partitionId()
        vocabulary = max(encoder.library.get_vocab_size(), end_id + 1)
        end, before, docs, ids, held = np.array([end_id], encoder.kind).tobytes(), 0, [], [], 0

        def frame():
            blocks = range_coder.encode(np.frombuffer(b"".join(ids), encoder.kind), vocabulary)
            return pa.RecordBatch.from_pylist([{"part": part, "before": before, "vocabulary": vocabulary,
                                                "docs": docs, "blocks": blocks}], schema=_FRAME)

        for b in batches:
            for at in range(0, b.num_rows, 500):
                some = b.slice(at, 500)
                for doc_id, packed in zip(some["doc_id"].to_pylist(), encoder(some["text"].to_pylist())):
                    n = len(packed) // encoder.kind.itemsize + 1
                    docs.append({"doc_id": doc_id, "n": n})
                    ids += packed, end
                    held += n
                    if held >= FRAME_IDS:
                        yield frame()
                        before, docs, ids, held = before + held, [], [], 0
        if docs:
            yield frame()

    rows.mapInArrow(frames, FRAME).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` for each document.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of all
    documents before it in the data set. A damaged block raises an error.
    """
    workers_ready(spark)
    frames = spark.read.schema(FRAME).parquet(path)
    parts = (frames.groupBy("part").agg(F.sum(F.aggregate("docs", F.lit(0).cast("long"), lambda s, d: s + d["n"])).alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset")))

    def documents(batches):
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                ids = range_coder.decode(row["blocks"], row["vocabulary"])
                ends = np.cumsum([d["n"] for d in row["docs"]])
                first = row["offset"] + row["before"]
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 500):
                    some = slice(at, at + 500)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d["doc_id"] for d in row["docs"][some]], pa.int64()), pa.array(first + starts[some]),
                         pa.array([ids[a:z].tobytes() for a, z in zip(starts[some], ends[some])], pa.binary())],
                        names=["doc_id", "start", "ids"])

    return frames.join(parts, "part").mapInArrow(documents, "doc_id BIGINT, start BIGINT, ids BINARY")
