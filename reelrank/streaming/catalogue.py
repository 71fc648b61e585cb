"""The stored catalogue brought up to each movie's latest message on the topic."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.messages import decode_catalogue
from reelrank.streaming.rating_stream import read_batches, write_batch

UPDATE_SCHEMA = ("item_id long, published_at timestamp, msg_partition int, msg_offset long, title string, genres string, "
                 "batch_id long")


def latest_messages(rows: DataFrame) -> DataFrame:
    """The latest message of each item: by publish time, then partition, then offset.

    It may be applied to parts and again to their results, in any order.
    """
    message = F.struct("published_at", "msg_partition", "msg_offset", "title", "genres")
    return rows.groupBy("item_id").agg(F.max(message).alias("m")).select("item_id", "m.*")


def start_updates(feed: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream catalogue messages: the latest of each item and batch to ``out``/updates.

    Messages that are no JSON object, or lack item or title, go to ``out``/quarantine.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows, bad = decode_catalogue(batch.persist())
        usable = F.col("item_id").isNotNull() & F.col("title").isNotNull()
        write_batch(latest_messages(rows.where(usable)), os.path.join(out, "updates"), batch_id)
        place = ["msg_partition", "msg_offset", "published_at"]
        incomplete = rows.where(~usable).select(*place, F.lit("no_item_or_title").alias("reason"))
        write_batch(bad.select(*place, "reason").unionByName(incomplete), os.path.join(out, "quarantine"), batch_id)
        batch.unpersist()

    return feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", os.path.join(out, "_checkpoint")) \
        .trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def read_updates(spark: SparkSession, out: str) -> DataFrame:
    """The latest message of each item over all batches so far."""
    return latest_messages(read_batches(spark, os.path.join(out, "updates"), UPDATE_SCHEMA).drop("batch_id"))


def refreshed(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """(item_id, title, genres, change): ``movies`` with each item's latest message taken over.

    ``change`` is new, changed or unchanged.  Empty genres become null on both sides, and
    texts are compared exactly.  Movies without a message stay.
    """
    old = movies.select("item_id", F.struct("title", F.nullif("genres", F.lit("")).alias("genres")).alias("old"))
    new = updates.select("item_id", F.struct("title", F.nullif("genres", F.lit("")).alias("genres")).alias("new"))
    now = F.coalesce("new", "old")
    change = F.when(F.col("old").isNull(), "new").when(now.eqNullSafe(F.col("old")), "unchanged").otherwise("changed")
    return old.join(new, "item_id", "full").select(
        "item_id", now["title"].alias("title"), now["genres"].alias("genres"), change.alias("change"))
