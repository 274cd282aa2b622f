"""Prepare a document corpus for training: filter, deduplicate and pack it.

``run(spark, folder)`` takes the ``documents`` table of a folder through the
stages in order.  Every stage works on all that the one before it kept, and its
result is written to shared storage before the next one starts, so a lost
executor never sends the work back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm import line_dedup, packing, passage_dedup, simhash_dedup, toxicity
from grantlake.session import cut_lineage


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores below 0.7."""
    scored = toxicity.score_documents(docs, toxicity.learn(spark, docs, sf_dir))
    return scored.where(F.col("toxicity") < 0.7).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share."""
    return line_dedup.drop_common_lines(docs, min_documents=10).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash_dedup.drop_near_copies(docs, shingle=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that start elsewhere too."""
    return passage_dedup.drop_repeated_passages(docs, window=35).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the training sequences of 1024 tokens."""
    return packing.describe_pieces(packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], length=1024), "ids")


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_common_lines),
    ("near-copy dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = cut_lineage(docs)
    return docs
