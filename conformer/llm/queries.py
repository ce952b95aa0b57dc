"""Corpus preparation over the tables of one folder.

Every function takes a SparkSession and the folder that holds ``documents.parquet`` and its companion
tables, applies one operator to the whole table and returns the full result.  Tokenizer files come
from the folder ``tokenizers``, by default the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from conformer.llm import (
    bpe,
    exact_dedup,
    language_model,
    minhash,
    packing,
    quality_model,
    quality_rules,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_groups(documents(spark, tables_dir), shingle=4, max_distance=4)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    return toxicity.score_toxicity(documents(spark, tables_dir), labels(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled ones."""
    return quality_model.score_quality(documents(spark, tables_dir), labels(spark, tables_dir))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus, and its baseline."""
    return language_model.score_texts(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    config = tokenizer_file("word_bpe_49k.json", tokenizers).read_text()
    return packing.pack(documents(spark, tables_dir), config)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the latest policy's verdict for every document."""
    return quality_rules.ledger(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes(quality_rules.LATEST).alias("kept"),
        "failed",
    )


def token_lengths(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token count of every document, and how much of it fits in 4096 tokens."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    return token_counts.count_tokens(documents(spark, tables_dir), model)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, of which the largest id stays."""
    return exact_dedup.exact_groups(documents(spark, tables_dir), keep="largest")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    config = tokenizer_file("byte_bpe_50k.json", tokenizers).read_text()
    return bpe.encode_decode(documents(spark, tables_dir), config)


def source_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of every source is from other sources and from its language."""
    return source_divergence.source_divergence(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their shingles of four words."""
    return minhash.near_duplicates(documents(spark, tables_dir), words=4, percent=80)
