"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest id that each linked node reaches over ``links`` (a, b).

    Alternates the large-star and small-star steps (Kiveris et al., 2014): every step
    points neighbours at the smallest id among them, so long chains halve and the number
    of links never grows.  Each round is a stored table; ids without links do not appear.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = stored(links.where("high > low").distinct(), "links")
    before, now = None, _state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        large = large.where("high > low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high")
        small = small.select(F.col("low").alias("high"), F.col("root").alias("low")).unionByName(
            least.select("high", F.col("root").alias("low")))
        links = stored(small.where("high > low").distinct(), "links")
        before, now = now, _state(links)
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return ends.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
