"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, each with its own table of the codes by segment
value.  Two codes within ``segments * (r + 1) - 1`` bits agree in some segment to within
``r`` bits, so a query probes ever larger balls around its own segment values and stops
as soon as its k-th verified distance is inside what the probes so far have covered.

Spark deals the codes into shards and the queries into blocks; each (shard, block) pair
is searched on its own and hands on at most k rows a query, which one ranking merges.
Equal codes are reduced to their k + 1 smallest ids first: no later one can be among
the k nearest, since ties go to the smaller id.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

BITS = 64
SEGMENT_BITS = 16
#: Most distinct codes that one task indexes, and most queries that it answers.
SHARD_ROWS = 1_000_000
BLOCK_QUERIES = 20_000


def _directions(width: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((width, BITS)).astype("float32")


def sign_codes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, code): bit b tells on which side of the b-th random plane a vector lies.

    Rows without an id or a vector have no code and are left out; missing or
    not-a-number coordinates count as zero.
    """

    @F.pandas_udf("bigint")
    def pack(column: pd.Series) -> pd.Series:
        width = max(map(len, column), default=0)
        rows = np.zeros((len(column), width), dtype="float32")
        for at, values in enumerate(column):
            rows[at, : len(values)] = np.nan_to_num(np.asarray(values, dtype="float32"))
        bits = rows @ _directions(width) > 0
        return pd.Series(np.packbits(bits, axis=1).view(">i8").ravel().astype("int64"))

    present = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
    return present.select(F.col(key).alias("id"), pack(F.col(vector)).alias("code"))


@lru_cache
def _balls() -> list[np.ndarray]:
    """Segment values by their number of set bits: what to flip at each radius."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
    weight = np.bitwise_count(values)
    return [values[weight == r] for r in range(SEGMENT_BITS + 1)]


class CodeIndex:
    """The codes of one shard, ordered by the value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.parts = np.ascontiguousarray(codes).view(np.uint16).reshape(len(codes), -1)
        self.order = [np.argsort(part, kind="stable") for part in self.parts.T]
        edges = np.arange((1 << SEGMENT_BITS) + 1)
        self.edges = [np.searchsorted(part[order], edges) for part, order in zip(self.parts.T, self.order)]

    def _bucket_rows(self, segment: int, values: np.ndarray) -> np.ndarray:
        low, high = self.edges[segment][values], self.edges[segment][values.astype(np.int64) + 1]
        sizes = high - low
        starts = np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return self.order[segment][starts + np.arange(len(starts))]

    def nearest(self, code: np.uint64, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes other than the row ``own``."""
        parts = np.array([code], dtype=np.uint64).view(np.uint16)
        seen = self.ids == own
        rows, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius, flips in enumerate(_balls()):
            for segment, part in enumerate(parts):
                found = self._bucket_rows(segment, flips ^ part)
                found = found[~seen[found]]
                seen[found] = True
                away = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
                rows, distances = np.concatenate([rows, found]), np.concatenate([distances, away])
                best = np.lexsort((self.ids[rows], distances))[:k]
                rows, distances = rows[best], distances[best]
                covered = len(parts) * radius + segment
                if len(rows) == k and distances[-1] <= covered:
                    return self.ids[rows], distances
        return self.ids[rows], distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, neighbor_id, distance): each query's k nearest codes, exactly.

    Both inputs are (id, code).  A row is never its own neighbour; ties go to the
    smaller id; with fewer than k other codes all of them are returned.
    """
    codes = stored(codes.distinct(), "codes")
    by_code = Window.partitionBy("code").orderBy("id")
    kept = codes.withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k + 1)
    shards = -(-codes.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    index = kept.select(
        F.pmod(F.xxhash64("code"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "code")
    asked = queries.distinct().select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "code")

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        table = CodeIndex(shard.code.to_numpy().view(np.uint64), shard.id.to_numpy())
        out = []
        for own, code in zip(block.id.to_numpy(), block.code.to_numpy().view(np.uint64)):
            ids, distances = table.nearest(code, own, k)
            out.append(pd.DataFrame({"query_id": own, "neighbor_id": ids, "distance": distances}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "neighbor_id": [], "distance": []})

    found = asked.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInPandas(
        lambda block, shard: search(shard, block), "query_id bigint, neighbor_id bigint, distance int")
    by_query = Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "neighbor_id", "distance")


def embedding_neighbors(spark: SparkSession, folder: str, k: int = 10, every: int = 50) -> DataFrame:
    """The ten nearest embeddings, by sign code, of every embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes = stored(sign_codes(vectors, "vec_id", "embedding"), "sign-codes")
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k)
