"""Catalogue cleaning: titles, years, links, genres, tag roll-up and item features.

All rules are built-in column expressions, so they run inside whole-stage
codegen next to the Parquet scan.  The only shuffles are the tag roll-up's
aggregation on (item, tag piece) and the join of the catalogue to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import text


def title_year(movies: DataFrame) -> DataFrame:
    """item_id, title without bracketed years, year of the first bracketed year."""
    return movies.select(
        "item_id",
        text.strip_years(F.col("title")).alias("title"),
        text.release_year(F.col("title")).alias("year"),
    )


def title_article(movies: DataFrame) -> DataFrame:
    """item_id and the year-stripped title with a trailing English article moved to the front."""
    return movies.select("item_id", text.clean_title(F.col("title")).alias("title"))


def item_catalog(movies: DataFrame, link_prefix: str = text.DEFAULT_LINK_PREFIX) -> DataFrame:
    """item_id, clean title, year and the item page link."""
    return movies.select(
        "item_id",
        text.clean_title(F.col("title")).alias("title"),
        text.release_year(F.col("title")).alias("year"),
        F.concat(F.lit(link_prefix), F.col("item_id").cast("string")).alias("link"),
    )


def genre_normalize(movies: DataFrame) -> DataFrame:
    return movies.select("item_id", text.normalized_genres(F.col("genres")).alias("genres"))


def tag_pieces(tags: DataFrame) -> DataFrame:
    """Distinct (item_id, piece): tags lower-cased, split on '|', trimmed, empties dropped.

    The distinct runs as a partial aggregation on both columns, so an item tagged
    by everybody is spread over many tasks before its pieces are gathered.
    """
    pieces = (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
              .select("item_id", F.explode(F.split(F.lower("tag"), r"\|")).alias("piece"))
              .select("item_id", F.btrim("piece", F.lit(text.WHITE_SPACE)).alias("piece"))
              .where(F.col("piece") != ""))
    return pieces.distinct()


def tag_rollup(tags: DataFrame) -> DataFrame:
    """item_id and its distinct tag pieces sorted by code point, joined with one space."""
    return (tag_pieces(tags).groupBy("item_id")
            .agg(F.array_join(F.sort_array(F.collect_list("piece")), " ").alias("tag")))


def item_features(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per catalogue item: clean title, normalised genres, tag roll-up ('' if none), year."""
    items = movies.select(
        "item_id",
        text.clean_title(F.col("title")).alias("title"),
        text.normalized_genres(F.col("genres")).alias("genres"),
        text.release_year(F.col("title")).alias("year"),
    )
    # Tags on items missing from the catalogue are pruned before the roll-up's shuffle.
    known_tags = tags.join(movies.select("item_id"), "item_id", "left_semi")
    rolled = tag_rollup(known_tags)
    return (items.join(rolled, "item_id", "left")
            .select("item_id", "title", "genres", F.coalesce("tag", F.lit("")).alias("tag"), "year"))


def keyword_text(features: DataFrame) -> DataFrame:
    """Tag then genres, joined by one space, an empty field left out with its separator."""
    return features.select(
        "item_id",
        F.concat_ws(" ", F.nullif(F.col("tag"), F.lit("")), F.nullif(F.col("genres"), F.lit("")))
        .alias("wordcloud_text"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

TITLE_YEAR_SQL = r"""
SELECT item_id,
       regexp_replace(title, '\s*\(\d{4}\)', '', 'g') AS title,
       TRY_CAST(NULLIF(regexp_extract(title, '\((\d{4})\)', 1), '') AS INTEGER) AS year
FROM movies
"""

TITLE_ARTICLE_SQL = r"""
SELECT item_id, regexp_replace(title, '(?s)^(.*),\s(The|An|A)$', '\2 \1') AS title
FROM (""" + TITLE_YEAR_SQL + r""") t
"""

ITEM_CATALOG_SQL = r"""
SELECT a.item_id, a.title, y.year, 'https://movielens.org/movies/' || CAST(a.item_id AS VARCHAR) AS link
FROM (""" + TITLE_ARTICLE_SQL + r""") a JOIN (""" + TITLE_YEAR_SQL + r""") y USING (item_id)
"""

GENRE_NORMALIZE_SQL = r"""
SELECT item_id,
       CASE WHEN genres IS NULL OR genres = '' THEN ''
            ELSE array_to_string(list_sort(list_transform(string_split(lower(genres), '|'), lambda x: trim(x))), ' ')
       END AS genres
FROM movies
"""

TAG_ROLLUP_SQL = r"""
SELECT item_id, array_to_string(list_sort(list(DISTINCT piece)), ' ') AS tag
FROM (SELECT item_id, trim(unnest(string_split(lower(tag), '|'))) AS piece
      FROM tags WHERE tag IS NOT NULL AND tag <> '') p
WHERE piece <> ''
GROUP BY item_id
"""

ITEM_FEATURES_SQL = r"""
SELECT c.item_id, c.title, g.genres, COALESCE(r.tag, '') AS tag, c.year
FROM (""" + ITEM_CATALOG_SQL + r""") c
JOIN (""" + GENRE_NORMALIZE_SQL + r""") g USING (item_id)
LEFT JOIN (""" + TAG_ROLLUP_SQL.replace("FROM tags WHERE", "FROM tags WHERE item_id IN (SELECT item_id FROM movies) AND") + r""") r USING (item_id)
"""

KEYWORD_TEXT_SQL = r"""
SELECT item_id, concat_ws(' ', NULLIF(tag, ''), NULLIF(genres, '')) AS wordcloud_text
FROM (""" + ITEM_FEATURES_SQL + r""") f
"""
