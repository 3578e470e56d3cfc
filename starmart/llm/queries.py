"""The operators applied to whole tables, as functions of (spark, tables_dir).

``tables_dir`` holds documents, labels, conversations, embeddings and
benchmark as Parquet.
Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    chat,
    collocations,
    curve_shards,
    html_text,
    licenses,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    ranked_search,
    simhash,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _ranks(name: str) -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out(id_column: str = "doc_id") -> F.Column:
    """The quarter of ids kept from training, by checksum. A null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality_model.Model:
    """A model of ``labels.quality``, learned without the held-out quarter."""
    return quality_model.fit(docs, _table(spark, tables_dir, "labels").where(~held_out()))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), _ranks("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and of the decoded bytes."""
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and prediction, and whether it was kept from training."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality_model.scored(docs, quality_classifier(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that begins no longer one, rendered as training text."""
    return chat.rendered(_table(spark, tables_dir, "conversations"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return licenses.scanned(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extracted(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the quality rules."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judged(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", *counts, "base_failed", "kept", "class_distance", "common_distance")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equally many rows along a curve through language, source and length."""
    placed = curve_shards.sharded(_table(spark, tables_dir, "documents"), ("lang", "source", "n_chars"))
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's most telling phrases of two to five words."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return ranked_search.ranked(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))
