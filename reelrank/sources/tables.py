"""Scans of the raw input tables, stored one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; column pruning and filters reach the scan."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def tags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tags")


def rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_feed")


def movie_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_feed")


def rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rec_requests")
