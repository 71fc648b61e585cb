"""CSV and export entry points over a folder of raw tables: ``fn(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.operators import catalog
from reelrank.session import work_path
from reelrank.sources import csv_io, tables


def csv_export_from_tables(spark: SparkSession, folder: str, mode: str = "overwrite",
                           target: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the clean catalogue as CSV (overwrite or ignore) and return the target read back."""
    target = target or work_path(spark, "catalog-csv")
    return csv_io.csv_export(catalog.item_catalog(tables.movies(spark, folder)), target, mode, single_file)


def catalog_csv_roundtrip_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    target = work_path(spark, "movies-csv")
    csv_io.write_csv(tables.movies(spark, folder), target)
    return csv_io.read_csv(spark, target, schemas.MOVIES)


def ratings_csv_ingest(spark: SparkSession, csv_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Read exported ratings CSV with the declared schema.

    Lines that do not convert are written, with their raw text, to ``quarantine_path``
    (a new folder unless given).
    """
    clean, quarantine = csv_io.read_csv_with_quarantine(spark, csv_path, schemas.RATINGS, multi_line=False)
    quarantine.write.parquet(quarantine_path or work_path(spark, "ratings-quarantine"))
    return clean
