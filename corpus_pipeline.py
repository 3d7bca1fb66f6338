"""The corpus pipeline: from raw documents to shuffled, mixed and encoded training data.

Each stage takes (spark, docs, root) and returns a DataFrame.  Stages are
written as Parquet and read again before the next one, so a lost executor never
repeats an earlier stage.  All stages but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrears.llm.bpe import round_trip
from arrears.llm.common import documents, staged
from arrears.llm.exact_dedup import drop_exact_copies
from arrears.llm.mixing import mix_sources
from arrears.llm.quality import drop_low_quality
from arrears.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host that nearly always does."""
    return drop_low_quality(docs)


def exact_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return drop_exact_copies(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents to their source's target weight and shuffle them."""
    return mix_sources(docs)


def encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text, decode it again, and return the digests of both."""
    return round_trip(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact deduplication", exact_deduplication),
    ("near deduplication", near_deduplication),
    ("source mixing", source_mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
