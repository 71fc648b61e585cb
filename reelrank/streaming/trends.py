"""Each day's most rated items, kept right when ratings arrive late.

The stored state holds one row per day, batch, item and user, in folders by day.  A batch adds
its own rows and then writes the lists of the days it touched anew, reading only those days.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.functions.timefmt import has_date, utc_day
from reelrank.streaming.rating_stream import read_batches

LIST_LENGTH = 10
STATE_SCHEMA = "day date, item_id long, user_id long, total double, ratings long, batch_id long"
LIST_SCHEMA = "rank int, item_id long, users long, avg_rating double, day date"


def daily_ratings(events: DataFrame) -> DataFrame:
    """(day, item_id, user_id, total, ratings): what each user gave each item on the UTC day of the rating."""
    dated = events.where(F.col("item_id").isNotNull() & has_date(F.col("ts")))
    return dated.groupBy(utc_day(F.col("ts")).alias("day"), "item_id", "user_id").agg(
        F.coalesce(F.sum(F.col("rating").cast("double")), F.lit(0.0)).alias("total"), F.count("rating").alias("ratings"))


def daily_lists(state: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Each day's items with the most distinct users, ties to the smaller item_id."""
    by_user = state.groupBy("day", "item_id", "user_id").agg(F.sum("total").alias("total"), F.sum("ratings").alias("ratings"))
    items = by_user.groupBy("day", "item_id").agg(
        F.count("*").alias("users"), F.try_divide(F.sum("total"), F.sum("ratings")).alias("avg_rating"))
    order = Window.partitionBy("day").orderBy(F.desc("users"), "item_id")
    return items.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= length) \
        .select("rank", "item_id", "users", "avg_rating", "day")


def update_trends(events: DataFrame, batch_id: int, out: str) -> None:
    """Take one batch of rating events into ``out``/state and correct the lists in ``out``/lists."""
    spark, path = events.sparkSession, os.path.join(out, "state")
    daily_ratings(events).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)
    state = spark.read.schema(STATE_SCHEMA).parquet(path).where(F.col("batch_id") <= batch_id)
    touched = state.where(F.col("batch_id") == batch_id).select("day").distinct()
    daily_lists(state.join(touched, "day", "left_semi")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(os.path.join(out, "lists"))


def read_trends(spark: SparkSession, out: str, movies: DataFrame) -> DataFrame:
    """(day, rank, item_id, title, users, avg_rating) of all days; unknown items have no title."""
    lists = read_batches(spark, os.path.join(out, "lists"), LIST_SCHEMA)
    titles = movies.select("item_id", text.clean_title(F.col("title")).alias("title"))
    return lists.join(titles, "item_id", "left").select("day", "rank", "item_id", "title", "users", "avg_rating")
