"""The corpus operators applied to whole tables; each job takes (spark, root folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (centroids, exact_dedup, mixing, near_dedup, personal_data, quality, secret_scan, sharding,
                         tokenization, toxicity, vector_codes, vector_search)
from paddock.llm.common import documents

RANKS = "byte_bpe_multi_50k.tiktoken"


def fold(key: Column, folds: int) -> Column:
    """A fold from 0 to folds - 1 by the CRC-32 of an id."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by pairs of neighbouring words."""
    return near_dedup.near_duplicates(documents(spark, root), words=2)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return vector_search.nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), lambda i: i % 100 == 0)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were 25."""
    placed = sharding.shard_documents(documents(spark, root))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random strings in every document."""
    docs = documents(spark, root)
    model = secret_scan.train_model(secret_scan.labelled_samples(docs))
    return secret_scan.secret_report(secret_scan.find_secrets(docs, model))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, from labels outside the held-out third."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    model = quality.fit_quality(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    return quality.score_quality(docs, model, name="score").select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def mixed_source_shares(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with target shares per source takes from every document."""
    return mixing.words_taken(mixing.mix_sources(documents(spark, root)))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of what they decode to."""
    ranks = tokenization.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    ids = tokenization.encode_column(F.col("text"), ranks)
    return (documents(spark, root).select("doc_id", tokenization.token_digests(ids, ranks).alias("tokens"))
            .select("doc_id", "tokens.*"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, from labels outside the held-out fifth."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    index = toxicity.fit_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with the error that this makes."""
    return vector_codes.compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding and its distance to the centroid."""
    return centroids.cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, root)
    model = personal_data.fit_trees(personal_data.labelled_samples(docs))
    return personal_data.personal_data_report(personal_data.find_personal_data(docs, model))
