"""Near-duplicate embeddings by collisions on many one-dimensional projections.

Unit vectors are projected on random lines.  Two vectors at distance d lie N(0, d) apart on
each line, so on every line a window around a vector holds a near one much more often than a
far one.  Each line is sorted, each vector opens its window, and the lines on which a pair
meets are counted.  A pair that meets on enough lines is verified by its exact cosine.  The
count asked for is the largest that pairs just at the limit still reach almost always.

Windows are counted inside cells, so that work grows with the number of vectors and not with
its square.  A cell is the sides of a few more random lines on which a vector lies, and
several independent sets of cells bring almost every near pair together.  A crowded cell is
compared in pairs of blocks.  Equal vectors are one vector with a number of copies.
"""

from __future__ import annotations

from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.storage import stored

LINES = 32
#: Half a window, in standard deviations of pairs at the limit.
REACH = 2.0
#: Share of pairs at the limit that each step must let through.
RECALL = 0.995
#: Vectors expected in a cell, and most vectors of one block of a crowded cell.
CELL, BLOCK = 512, 2_048
ROWS = 256


def needed_collisions(lines: int = LINES, reach: float = REACH, recall: float = RECALL) -> int:
    """The largest count of lines that pairs at the limit reach with probability ``recall``."""
    meet, least, missed = erf(reach / sqrt(2)), 0, 0.0
    while missed <= 1 - recall:
        missed += comb(lines, least) * meet**least * (1 - meet) ** (lines - least)
        least += 1
    return least - 1


def cell_sets(count: int, min_cosine: float) -> tuple[int, int]:
    """Lines that make a cell, and sets of cells, for ``count`` vectors."""
    width = max(0, ceil(log2(max(count, 1) / CELL)))
    together = (1 - acos(min_cosine) / pi) ** width
    return width, 1 if width == 0 else ceil(log(1 - RECALL) / log(1 - together))


def _lines(width: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, count))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors from their bytes, at length 1 in double precision."""
    rows = [np.frombuffer(v, dtype="<f8") for v in vectors]
    width = max(map(len, rows), default=0)
    out = np.stack([np.pad(row, (0, width - len(row))) for row in rows])
    out = out / np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def collisions(ours: np.ndarray, theirs: np.ndarray, half: float) -> np.ndarray:
    """For each of ``ours`` and ``theirs`` (vector, line), the lines where the second lies in the first's window."""
    counts = np.zeros((len(ours), len(theirs)), dtype=np.uint8)
    for centre, line in zip(ours.T, theirs.T):
        order = np.argsort(line)
        rank = np.empty(len(line), dtype=np.int32)
        rank[order] = np.arange(len(line), dtype=np.int32)
        low = np.searchsorted(line, centre - half, "left", order).astype(np.int32)[:, None]
        high = np.searchsorted(line, centre + half, "right", order).astype(np.int32)[:, None]
        counts += (rank >= low) & (rank < high)
    return counts


def linked(ours: np.ndarray, theirs: np.ndarray, min_cosine: float) -> np.ndarray:
    """Which pairs collide often enough and have at least ``min_cosine``."""
    lines = _lines(ours.shape[1], LINES, 1)
    half, least = REACH * sqrt(2 - 2 * min_cosine), needed_collisions()
    out = np.zeros((len(ours), len(theirs)), dtype=bool)
    mine, other = ours @ lines, theirs @ lines
    for at in range(0, len(ours), ROWS):
        often = collisions(mine[at : at + ROWS], other, half) >= least
        some = np.flatnonzero(often.any(axis=0))
        out[at : at + ROWS, some] = often[:, some] & (ours[at : at + ROWS] @ theirs[some].T >= min_cosine)
    return out


def spanning_pairs(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Pairs of row and column that connect all that ``near`` connects, at most one a row and one a column."""
    rows, columns = [], []
    left, rest = np.ones(near.shape[0], dtype=bool), np.ones(near.shape[1], dtype=bool)
    while (start := np.flatnonzero(left)).size:
        queue = [(start[0], True)]
        left[start[0]] = False
        while queue:
            at, is_row = queue.pop()
            free = rest if is_row else left
            found = np.flatnonzero((near[at] if is_row else near[:, at]) & free)
            free[found] = False
            queue += [(x, not is_row) for x in found]
            rows += [at] * len(found) if is_row else found.tolist()
            columns += found.tolist() if is_row else [at] * len(found)
    return rows, columns


def near_links(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """(a, b, links) of distinct vectors (node, copies, vector).

    Rows with a = b count the copies of other vectors that ``a`` is linked to; the others are
    enough pairs to connect all that are linked.
    """
    width, sets = cell_sets(nodes.count(), min_cosine)

    @F.pandas_udf("array<bigint>")
    def cells(vectors: pd.Series) -> pd.Series:
        rows = unit_rows(vectors)
        sides = (rows @ _lines(rows.shape[1], sets * width, 2) > 0).reshape(len(rows), sets, width)
        return pd.Series(list(sides @ (1 << np.arange(width, dtype=np.int64))))

    placed = stored(nodes.withColumn("cells", cells("vector")), "vector-cells")
    copies = placed.select("*", F.posexplode("cells").alias("set", "cell"))
    crowded = stored(copies.groupBy("set", "cell").count().where(F.col("count") > BLOCK), "crowded-cells")
    slots = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    blocked = copies.join(crowded, ["set", "cell"], "left").select(
        "set", "cell", "node", "copies", "vector", "cells", F.pmod(F.xxhash64("node"), slots).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), slots - 1)).alias("other"))
    blocked = blocked.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own_set, _, i, j = key
        first, second = rows[rows.own == i], rows[rows.own == j]
        near = linked(unit_rows(first.vector), unit_rows(second.vector), min_cosine) if len(first) and len(second) else np.zeros((0, 0), bool)
        if i == j:
            np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        ids, others = first.node.to_numpy(), second.node.to_numpy()
        if not len(a):
            return pd.DataFrame({"a": [], "b": [], "links": []})
        span = spanning_pairs(near)
        new = near.copy()  # pairs that no earlier set of cells has counted
        mine, theirs = np.stack(first.cells), np.stack(second.cells)
        for earlier in range(own_set):
            new &= mine[:, earlier, None] != theirs[None, :, earlier]
        counts = [pd.DataFrame({"a": ids, "b": ids, "links": new @ second.copies.to_numpy()})]
        if i != j:
            counts.append(pd.DataFrame({"a": others, "b": others, "links": new.T @ first.copies.to_numpy()}))
        return pd.concat([pd.DataFrame({"a": ids[span[0]], "b": others[span[1]], "links": 0}), *counts])

    return blocked.groupBy("set", "cell", "i", "j").applyInPandas(compare, "a bigint, b bigint, links bigint")


def near_vectors(vectors: DataFrame, key: str, vector: str, min_cosine: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``;
    ``component_id`` is the smallest key that links lead to, and its row is ``kept``.  A
    vector that is null, empty, zero or holds null or non-finite components links with
    nothing, and neither does one without a key.  A shorter vector counts as ending in
    zeros.  Repeated rows are vectors of their own.
    """
    usable = F.col(key).isNotNull() & F.exists(vector, lambda x: x != 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))

    @F.pandas_udf("binary")
    def as_bytes(column: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else np.asarray(v, dtype="<f8").tobytes() for v in column])

    values = F.when(F.coalesce(usable, F.lit(False)), F.col(vector).cast("array<double>"))
    rows = stored(vectors.select(F.col(key).alias("id"), as_bytes(values).alias("vector")).withColumn("same", F.md5("vector")), "vectors")
    nodes = stored(rows.where("same IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    found = stored(near_links(nodes.select("node", "copies", "vector"), min_cosine), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("a <> b").select("a", "b"))
    known = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.join(known, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
