"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def remainder(column: str, divisor: int) -> F.Column:
    """crc32 of a key's decimal text modulo ``divisor``: a fold that never changes for a key."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
