"""The corpus operators as queries over a folder of tables: (spark, base_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.llm import (
    code_search,
    exact_dedup,
    html_text,
    licences,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
)
from raincab.sources.tables import read_table


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.scan_licences(spark, read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest binary codes of every embedding whose id is divisible by 50, among all embeddings."""
    return code_search.nearest_codes(spark, read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=10)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often every document is taken for the mixture: never, once, or up to four times where text is scarce."""
    return mixing.mixture(spark, read_table(spark, base_dir, "documents"), most_copies=4)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, base_dir, "pages"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents"), shards=24)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in the training sequences."""
    return packing.pack(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether it stays."""
    return exact_dedup.deduplicate(spark, read_table(spark, base_dir, "documents"))
