"""One function of (spark, folder) for each operator over the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlake.llm import (
    bpe, divergence, infill, leakage, linededup, neardup, packing, pii, quality, secretscan, sharding, toxicity, vectors,
)
from shiftlake.sources.tables import read_table


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.token_digests(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.85 or more."""
    return neardup.near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and a verdict for every document."""
    return quality.quality_report(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return secretscan.secret_report(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 1,024 tokens."""
    return packing.packed_documents(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.document_shards(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"))


def repeated_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the long lines that it shares with others."""
    return linededup.line_report(read_table(spark, root, "documents"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    return pii.personal_data_report(read_table(spark, root, "documents"))


def filled_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, and restored."""
    return infill.infill_report(read_table(spark, root, "documents"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def leaked_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    return leakage.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
