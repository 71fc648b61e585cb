"""Headered CSV import and export with declared schemas and doubled-quote escaping.

Writing: quotes are doubled inside quoted fields, blanks are kept, a null is an
empty field and an empty string is ``""``.  Reading: the schema is declared (no
inference), quoted fields may span lines, and an unquoted empty field reads as
null while ``""`` reads as an empty string.  Lines whose fields do not convert
to the declared types are set aside with their raw text instead of being
silently altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.session import written

# Read-side marker for "field was empty and unquoted": such fields become null,
# while a quoted empty field stays an empty string.
_UNQUOTED_EMPTY = "\u0000␀\u0000"
CORRUPT_COLUMN = "_raw_line"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _UNQUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write headered CSV.  ``mode`` is 'overwrite' or 'ignore' (leave an existing target untouched).

    Many files are written in parallel; ``single_file`` coalesces to one task on request.
    """
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"mode must be 'overwrite' or 'ignore', not {mode!r}")
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a declared schema; a field that fails conversion becomes null."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "PERMISSIVE").csv(path)


def read_csv_with_quarantine(spark: SparkSession, path: str, schema: T.StructType,
                             multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined lines): lines that fail type conversion keep their raw text.

    The parsed lines are written once, because Spark cannot filter on the raw line
    straight from the file scan.  Without ``multi_line`` large files are read in
    parts; use it for tables whose fields hold no line breaks.
    """
    with_raw = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    parsed = (spark.read.schema(with_raw).options(**READ_OPTIONS | {"multiLine": str(multi_line).lower()})
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .csv(path))
    parsed = written(parsed, "csv-lines")
    clean = parsed.where(F.col(CORRUPT_COLUMN).isNull()).select(*[f.name for f in schema.fields])
    quarantine = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("raw_line"))
    return clean, quarantine


def csv_export(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> DataFrame:
    """Write ``df`` as CSV in the given mode, then return the target read back with df's schema."""
    write_csv(df, path, mode, single_file)
    return read_csv(df.sparkSession, path, df.schema)
