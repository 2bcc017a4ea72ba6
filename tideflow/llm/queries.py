"""Jobs that apply the text and vector operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.sources.tables import read_table

from tideflow.session import fresh_dir

from . import (chunked_bpe, filter_audit, html_text, license_scan, ngram_join, packing, pivot_search,
               projection_forest, suffix_dedup, token_store, toxicity, url_filter)

QUERY_STEP = 50  # every row whose vec_id it divides is a query
END_ID = 1  # closes each document in token files
SEQUENCE_BYTES = 16_384  # of one training sequence
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def held_out() -> Column:
    """Documents whose labels are never learned from: a fifth, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page without menus, notices, adverts and comments."""
    pages = html_text.with_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def inner_product_top(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest whole-number inner product for each query vector."""
    return pivot_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, k=5)


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine that the projection forest finds for each query vector."""
    return projection_forest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, k=5)


def ngram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that share nine tenths of their three-word sequences."""
    return ngram_join.similar_texts(read_table(spark, folder, "documents"), words=3, percent=90)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once every passage of 200 bytes that occurs twice is taken out."""
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.without_repeats(docs.select("doc_id", "text", size.alias("n_bytes"))).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    docs = toxicity.scored(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "labels"), ~held_out())
    return docs.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with how its wording differs from the usual one."""
    return license_scan.notices(read_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = tokenizer("byte_bpe_50k.json")
    docs = chunked_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return chunked_bpe.decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences; copies and near copies never share one."""
    docs = read_table(spark, folder, "documents").withColumn("n_bytes", F.octet_length("text"))
    docs = ngram_join.with_group(docs, "near_copies", words=5, percent=80)
    return packing.pack(docs, F.col("n_bytes"), SEQUENCE_BYTES, cluster=F.col("near_copies"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document, read back from compressed token files."""
    path = fresh_dir(spark, "token-files")
    token_store.write(read_table(spark, folder, "documents"), path, tokenizer("word_bpe_49k.json"), END_ID)
    return token_store.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page's URL, by rule or, where none fits, by a model of unwanted URLs."""
    labelled = spark.createDataFrame([(url, label) for label, urls in enumerate((url_filter.ALLOWED_URLS, url_filter.BLOCKED_URLS))
                                      for url in urls.split()], "url STRING, blocked INT")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judged(pages, labelled, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order, and which labelled documents that costs."""
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        *[F.bool_or(F.coalesce(F.col(c) == 1, F.lit(False))).alias(c) for c in ("quality", "toxic")])
    docs = filter_audit.failures(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return filter_audit.interactions(docs.join(labels, "doc_id", "left"), "source", good="quality", toxic="toxic")
