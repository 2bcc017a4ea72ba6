"""From raw documents to packed training sequences.

Each stage takes the documents that the one before left and returns what stays, as a table
with the same columns; the last returns where each piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm import ngram_join, packing, queries, suffix_dedup, toxicity
from tideflow.llm.common import stored
from tideflow.sources.tables import read_table


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not call toxic."""
    scored = toxicity.scored(docs, read_table(spark, sf_dir, "labels"), ~queries.held_out())
    return scored.where("score < 0.5").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares most five-word sequences.

    Different texts that share an id are told apart. Documents without an id are in no group and stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    groups = stored(ngram_join.text_groups(named, words=5, percent=80), "text-groups")
    first = (groups.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "row_key")).alias("f"))
             .select("f.row_key").unionAll(groups.where("group IS NULL").select("row_key")))
    return (named.withColumn("row_key", ngram_join.row_key()).join(first, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(docs.columns).unionAll(docs.where("doc_id IS NULL")))


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the passages of 200 bytes and more that occur more than once."""
    left = suffix_dedup.without_repeats(docs, as_text=True)
    return left.withColumn("text", F.col("kept")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of text in the training sequences."""
    return packing.pack(docs, F.octet_length("text"), queries.SEQUENCE_BYTES, cluster=F.md5("text"))


STAGES = [
    ("toxicity", clean_documents),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_shared_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
