"""A training corpus from raw documents: judged, deduplicated, decontaminated, mixed and tokenised.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their
columns; the last one writes token records and returns their description.  ``folder``
holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import decontaminate, mixing, quality, simhash, stage_report, token_records
from reelrank.llm.storage import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that labelled neighbours vote down."""
    return quality.keep_good(docs, quality.training_labels(spark, folder))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, at most twice over, towards even weights."""
    return mixing.repeated(docs, max_passes=2.0)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token records and describe them as read back."""
    return token_records.token_summary(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixture),
    ("token records", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each language and source before and after every stage."""
    return stage_report.language_report(spark, folder, STAGES)
