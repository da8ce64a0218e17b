"""Ready-to-run corpus jobs of ``(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import collocations, contamination, neighbours, packing, personal_data, quality, repeats, set_join, simhash, source_audit, token_counts, toxicity

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality(docs, table(spark, data_dir, "labels")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, table(spark, data_dir, "labels")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, data_dir, "documents"))


def personal_data_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps after all passages of 200 bytes that repeat are removed."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most fixed phrases of two and three words in every language."""
    return collocations.rank_phrases(table(spark, data_dir, "documents"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the vocabulary of every source apart from its language and from other sources."""
    return source_audit.audit_sources(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by the words that it shares with others."""
    return set_join.similar_sets(table(spark, data_dir, "documents"))
