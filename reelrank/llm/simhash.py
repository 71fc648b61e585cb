"""Near-duplicate documents by SimHash fingerprints, paired through anchor points.

Two 64-bit fingerprints within d bits agree to within d // 2 bits in one of their halves.
The anchors of a half are the words of a covering code: the [31, 26] Hamming code with one
free bit, of which every 32-bit value has a word within one bit.  Two halves t bits apart
have a value midway, at most (t + 1) // 2 bits from both, and that value has an anchor
within the covering radius.  So each fingerprint is copied to all anchors within the
covering radius plus that distance, and fingerprints are compared only where they share
an anchor.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.storage import documents, stored

SEED = 42
HALF = 32
CODE_LENGTH = 31
COVERING_RADIUS = 1
#: Fingerprints compared in one group; an anchor with more is compared in pairs of blocks.
BLOCK = 8_192
#: Shingles hashed and counted at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The majority of each bit over the XXH64 hashes of a text's word shingles."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = memoryview(b" ".join(tokens))
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(tokens))
    starts, ends = starts[: len(tokens) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = map(slice, starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or b"", words) for text in texts], pa.int64())

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("bits"))


def _parity(flipped: tuple[int, ...]) -> int:
    """The Hamming code's syndrome of a pattern: the sum, bit by bit, of its positions from 1."""
    out = 0
    for position in flipped:
        out ^= position + 1
    return out


def _flips(reach: int) -> list[list[int]]:
    """For each syndrome, the patterns of at most ``reach`` bits that lead to a code word."""
    out: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for weight in range(reach + 1):
        for flipped in combinations(range(CODE_LENGTH), weight):
            pattern = sum(1 << position for position in flipped)
            out[_parity(flipped)].append(pattern)
            if weight < reach:
                out[_parity(flipped)].append(pattern | 1 << CODE_LENGTH)
    return out


def anchored(prints: DataFrame, max_bits: int) -> DataFrame:
    """(half, anchor, bits): each fingerprint at every anchor where a partner may meet it."""
    reach = COVERING_RADIUS + (max_bits // 2 + 1) // 2
    halves = F.array(F.shiftrightunsigned("bits", HALF), F.col("bits").bitwiseAND((1 << HALF) - 1))
    checks = [sum(1 << p for p in range(CODE_LENGTH) if (p + 1) >> bit & 1) for bit in range(5)]
    syndrome = sum((F.bit_count(F.col("value").bitwiseAND(mask)) % 2 * (1 << bit) for bit, mask in enumerate(checks)), F.lit(0))
    flips = F.from_json(F.lit(str(_flips(reach))), "array<array<bigint>>")
    return prints.select("bits", F.posexplode(halves).alias("half", "value")).select(
        "half", "bits", "value", F.explode(F.element_at(flips, syndrome + 1)).alias("flip")
    ).select("half", F.col("value").bitwiseXOR(F.col("flip")).alias("anchor"), "bits")


def spanning_links(values: np.ndarray, max_bits: int) -> list[int]:
    """Pairs, one after another, that connect all values linked directly or through others.

    Each value reached is compared with those not reached yet, so that n values give at
    most n - 1 pairs however many links they have.
    """
    rest, out = np.unique(values), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                out.extend(x for other in found.tolist() for x in (int(value), other))
    return out


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): enough pairs of distinct fingerprints within ``max_bits`` to connect all that are linked."""
    copies = anchored(prints, max_bits)
    crowded = stored(copies.groupBy("half", "anchor").count().where(F.col("count") > BLOCK), "crowded-anchors")
    if crowded.isEmpty():
        blocked = copies.withColumns({"i": F.lit(0), "j": F.lit(0)})
    else:
        slots = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
        blocked = copies.join(crowded, ["half", "anchor"], "left").select(
            "half", "anchor", "bits", F.pmod(F.xxhash64("bits"), slots).cast("int").alias("own"),
            F.explode(F.sequence(F.lit(0), slots - 1)).alias("other"))
        blocked = blocked.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
    groups = blocked.groupBy("half", "anchor", "i", "j").agg(F.collect_list("bits").alias("group"))

    @F.pandas_udf("array<bigint>")
    def pairs(column: pd.Series) -> pd.Series:
        return pd.Series([spanning_links(np.asarray(values, dtype=np.int64), max_bits) for values in column])

    found = groups.where(F.size("group") > 1).select(pairs("group").alias("flat")).where(F.size("flat") > 0)
    at = F.explode(F.sequence(F.lit(0), F.size("flat") - 1, F.lit(2))).alias("at")
    return found.select("flat", at).select(
        F.get("flat", F.col("at")).alias("a"), F.get("flat", F.col("at") + 1).alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Texts are lower-cased in A-Z and cut into words at ASCII white space; shingles repeat
    as often as they occur, a text with fewer words is one shingle, and a text without
    words (or null) has fingerprint zero.  Documents whose fingerprints differ in at most
    ``max_bits`` bits are linked; ``component_id`` is the smallest doc_id that links lead
    to.  Repeated rows give repeated results; a row without doc_id takes its group's id,
    or null if nobody in the group has one.
    """
    known = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(known.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = links(nodes.where("node IS NOT NULL"), max_bits)
    ends = found.join(nodes.select(F.col("bits").alias("a"), F.col("node").alias("first")), "a") \
        .join(nodes.select(F.col("bits").alias("b"), F.col("node").alias("second")), "b")
    groups = components(ends.select(F.col("first").alias("a"), F.col("second").alias("b")))
    labelled = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return known.join(labelled, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest doc_id stays, once.

    Rows without a doc_id cannot be told apart and stay as they are.
    """
    groups = near_duplicates(docs.where("doc_id IS NOT NULL"), words, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(documents(spark, folder))
