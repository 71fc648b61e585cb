"""Exact-duplicate audit and de-duplication of ratings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import written

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


def ratings_dedup(ratings: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal); re-ratings of an item with another rating or time survive."""
    return ratings.select(*RATING_COLUMNS).dropDuplicates()


def clean_history(ratings: DataFrame) -> DataFrame:
    """Training history: distinct rows with a rating and a time.

    Rows are dealt by user and item, so that grouping or joining them by pair shuffles nothing again.
    """
    complete = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
    return ratings_dedup(complete.select(*RATING_COLUMNS).repartition("user_id", "item_id"))


def duplicate_audit(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows occurring more than once with their occurrences, and a one-row summary.

    The summary (total, distinct, surplus) is aggregated from the same grouped
    counts, so the data is grouped once.
    """
    grouped = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = grouped.where(F.col("occurrences") > 1)
    summary = grouped.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("total"),
                          F.count(F.lit(1)).alias("distinct"))
    summary = summary.withColumn("surplus", F.col("total") - F.col("distinct"))
    return repeated, summary


def input_audit(inputs: dict[str, DataFrame], out: str) -> DataFrame:
    """Repeated, incomplete and unmatched rows of raw tables, one row of counts a table.

    ``inputs`` holds tables by name, ``movies`` among them.  The rows themselves are
    written below ``out``: repeated/NAME (each once, with ``copies``), nulls/NAME and
    unknown_items/NAME.
    """
    known = inputs["movies"].select("item_id").where("item_id IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    counts = []
    for name, table in inputs.items():
        grouped = written(table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
                          .join(known, "item_id", "left").select(*table.columns, "copies", "_known"), f"audit-{name}")
        has_null = reduce(operator.or_, [F.col(c).isNull() for c in table.columns])
        unknown = F.lit(False) if name == "movies" else F.col("_known").isNull()
        each = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        grouped.where("copies > 1").drop("_known").write.parquet(f"{out}/repeated/{name}")
        grouped.where(has_null).select(*table.columns, each.alias("_copy")).drop("_copy").write.parquet(f"{out}/nulls/{name}")
        grouped.where(unknown).select(*table.columns, each.alias("_copy")).drop("_copy").write.parquet(
            f"{out}/unknown_items/{name}")
        total = F.coalesce(F.sum("copies"), F.lit(0))
        counts.append(grouped.agg(
            F.lit(name).alias("table_name"), total.alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
            (total - F.count(F.lit(1))).alias("surplus_rows"),
            F.coalesce(F.sum(F.when(has_null, F.col("copies"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(unknown, F.col("copies"))), F.lit(0)).alias("unknown_item_rows")))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

DUPLICATE_AUDIT_SQL = r"""
SELECT user_id, item_id, rating, ts, count(*) AS occurrences
FROM ratings GROUP BY user_id, item_id, rating, ts HAVING count(*) > 1
"""

RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings"

CLEAN_HISTORY_SQL = "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL"
