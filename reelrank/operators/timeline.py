"""Rating/tag alignment and the data-quality audits of that join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.timefmt import utc_date


def _rating_tag_join(ratings: DataFrame, tags: DataFrame, keep_values: bool) -> DataFrame:
    r_cols = [F.col("ts").alias("r_ts")] + ([F.col("rating")] if keep_values else [])
    t_cols = [F.col("ts").alias("t_ts")] + ([F.col("tag")] if keep_values else [])
    r = ratings.select("user_id", "item_id", *r_cols)
    t = tags.select("user_id", "item_id", *t_cols)
    # Shuffles on (user, item): a heavy user is spread over its items.
    return r.join(t, ["user_id", "item_id"], "full")


def _times(joined: DataFrame) -> list:
    return [F.coalesce("r_ts", "t_ts", F.lit(0)).cast("long").alias("rating_ts"),
            F.coalesce("t_ts", "r_ts", F.lit(0)).cast("long").alias("tag_ts")]


def interaction_timeline(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Full outer join of rating and tag times per (user, item), with UTC calendar dates."""
    j = _rating_tag_join(ratings, tags, keep_values=False).select("user_id", "item_id", *_times(None))
    return j.select("user_id", "item_id", "rating_ts", "tag_ts",
                    utc_date(F.col("rating_ts")).alias("rating_date"),
                    utc_date(F.col("tag_ts")).alias("tag_date"))


def null_status_counts(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Joined rows counted by which of rating and tag is missing."""
    j = _rating_tag_join(ratings, tags, keep_values=True)
    status = (F.when(F.col("rating").isNull() & F.col("tag").isNull(), "both_null")
              .when(F.col("rating").isNull(), "rating_null")
              .when(F.col("tag").isNull(), "tag_null")
              .otherwise("none_null"))
    return j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("row_count"))


def null_tag_rows(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Joined rows whose tag is null (no tag row, or a null tag value)."""
    j = _rating_tag_join(ratings, tags, keep_values=True).where(F.col("tag").isNull())
    return j.select("user_id", "item_id", "rating", *_times(None))


def null_tag_count(rows: DataFrame) -> DataFrame:
    """One row: the number of null-tag rows."""
    return rows.agg(F.count(F.lit(1)).alias("null_tag_rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

_JOIN_SQL = r"""
SELECT COALESCE(r.user_id, t.user_id) AS user_id, COALESCE(r.item_id, t.item_id) AS item_id,
       r.rating, t.tag,
       COALESCE(r.ts, t.ts, 0) AS rating_ts, COALESCE(t.ts, r.ts, 0) AS tag_ts
FROM ratings r FULL JOIN tags t ON r.user_id = t.user_id AND r.item_id = t.item_id
"""

INTERACTION_TIMELINE_SQL = r"""
SELECT user_id, item_id, rating_ts, tag_ts,
       strftime(make_timestamp(rating_ts * 1000000), '%Y-%m-%d') AS rating_date,
       strftime(make_timestamp(tag_ts * 1000000), '%Y-%m-%d') AS tag_date
FROM (""" + _JOIN_SQL + r""") j
"""

NULL_STATUS_COUNTS_SQL = r"""
SELECT CASE WHEN rating IS NULL AND tag IS NULL THEN 'both_null'
            WHEN rating IS NULL THEN 'rating_null'
            WHEN tag IS NULL THEN 'tag_null' ELSE 'none_null' END AS status,
       count(*) AS row_count
FROM (""" + _JOIN_SQL + r""") j GROUP BY 1
"""

NULL_TAG_ROWS_SQL = r"""
SELECT user_id, item_id, rating, rating_ts, tag_ts FROM (""" + _JOIN_SQL + r""") j WHERE tag IS NULL
"""
