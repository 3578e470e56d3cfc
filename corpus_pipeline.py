"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents that read like good
ones, that pass the quality rules, one of each group of near-duplicates, and
at last their places in training sequences. ``run`` writes every stage's
result below the session's shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe, packing, quality_model, quality_rules, simhash
from starmart.llm.queries import quality_classifier
from starmart.plans.workspace import stage


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier predicts to be good."""
    return quality_model.good_documents(docs, quality_classifier(spark, docs, sf_dir))


def running_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.kept_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's pieces go in sequences of 1024 tokens."""
    return packing.packed_documents(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", running_prose),
    ("near-duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
