"""The corpus pipeline: from raw documents to token ids, one operator per stage.

Each stage takes (spark, docs, root folder of the tables) and returns a table
that is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import exact_dedup, mixing, near_dedup, quality, tokenization
from paddock.llm.common import documents
from paddock.llm.queries import RANKS
from paddock.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.keep_good(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document per text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document per group of near-duplicates (five-word shingles, 80 % similar)."""
    return near_dedup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut documents so that every source has its target share."""
    return mixing.mixed_documents(docs, block_words=2048)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    ranks = tokenization.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return tokenization.encode_documents(docs, ranks)


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_documents),
    ("mixing", mixed_sources),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
