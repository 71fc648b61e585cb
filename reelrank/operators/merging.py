"""Movies that the catalogue lists under several ids, brought under one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import text


def comparable_name(title: Column) -> Column:
    """A title without years, in lower case, with single blanks and its English article in front."""
    spaced = F.regexp_replace(F.lower(text.strip_years(title)), rf"[{text.WHITE_SPACE}]+", " ")
    return F.regexp_replace(F.btrim(spaced), r"^(.*), (the|an|a)\z", "$2 $1")


def main_items(movies: DataFrame) -> DataFrame:
    """(item_id, main_item_id): the smallest id among the movies of the same name and release year.

    A movie without a year or a name is only itself.
    """
    named = movies.select("item_id", F.nullif(comparable_name(F.col("title")), F.lit("")).alias("name"),
                          text.release_year(F.col("title")).alias("year"))
    first = named.dropna(subset=["name", "year"]).groupBy("name", "year").agg(F.min("item_id").alias("main"))
    return named.join(first, ["name", "year"], "left").select(
        "item_id", F.coalesce("main", "item_id").alias("main_item_id"))


def moved_items(mains: DataFrame) -> DataFrame:
    return mains.where(F.col("item_id") != F.col("main_item_id"))


def with_main_items(rows: DataFrame, mains: DataFrame) -> DataFrame:
    """``rows`` with every item_id replaced by its main one; ids that ``mains`` lacks stay."""
    found = rows.join(moved_items(mains), "item_id", "left")
    return found.withColumn("item_id", F.coalesce("main_item_id", "item_id")).select(*rows.columns)


def moved_rows(mains: DataFrame, **tables: DataFrame) -> DataFrame:
    """``mains`` with moved_NAME for each table: its rows whose item_id is replaced."""
    out = mains
    for name, rows in tables.items():
        counts = rows.join(moved_items(mains), "item_id", "left_semi").groupBy("item_id").agg(F.count("*").alias("n"))
        out = out.join(counts, "item_id", "left").withColumn(f"moved_{name}", F.coalesce("n", F.lit(0).cast("long"))).drop("n")
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

CATALOG_MERGE_SQL = r"""
WITH n AS (SELECT item_id, TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)', 1), '') AS INTEGER) AS year,
                  trim(regexp_replace(lower(regexp_replace(title, '\s*\(\d{4}\)', '', 'g')), '[\s\x0b]+', ' ', 'g')) AS name
           FROM movies),
k AS (SELECT item_id, year, NULLIF(regexp_replace(name, '^(.*), (the|an|a)$', '\2 \1'), '') AS name FROM n),
m AS (SELECT item_id, CASE WHEN year IS NULL OR name IS NULL THEN item_id
                           ELSE min(item_id) OVER (PARTITION BY year, name) END AS main_item_id FROM k)
SELECT item_id, main_item_id,
       CASE WHEN item_id = main_item_id THEN 0 ELSE COALESCE(r.n, 0) END AS moved_ratings,
       CASE WHEN item_id = main_item_id THEN 0 ELSE COALESCE(t.n, 0) END AS moved_tags
FROM m LEFT JOIN (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) r USING (item_id)
LEFT JOIN (SELECT item_id, count(*) AS n FROM tags GROUP BY item_id) t USING (item_id)
"""
