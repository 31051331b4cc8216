"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the stage before it kept.  ``run`` stores each stage's
result in the shared folder, so a lost executor never costs more than the stage
that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincab.llm import exact_dedup, mixing, packing, quality, simhash
from raincab.sources.stages import join_path, new_run_dir, write_parquet
from raincab.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal texts."""
    return exact_dedup.keep_first(spark, docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(spark, docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target weights."""
    return mixing.draw_mixture(spark, docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact deduplication", distinct_documents),
    ("near deduplication", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), join_path(folder, f"stage={i}"))
    return docs
