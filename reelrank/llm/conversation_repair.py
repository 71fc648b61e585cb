"""The cheapest edits that make a conversation well formed: bidirectional search over the edit lattice.

A node of the lattice is a number of turns read and what the repaired conversation ends with so
far; an edge keeps, re-roles or deletes the next turn, or inserts one.  Two heaps grow from both
ends by cost until no cheaper or equal meeting is left; among all meetings of least cost the edits
that spell the least string win.

All turns are sorted once, over all tasks, and cut into pieces of at most 256 turns.  Most
conversations lie in one piece.  One that is cut is searched piece by piece, from every state to
every other, and the pieces are chained; so a conversation of any length is spread over tasks.
Only its final checksum reads the texts one after another, as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import stored

PIECE_BITS = 8

#: What a repaired conversation ends with so far, and the role initials that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The state after an inserted or re-roled turn: the speaker whose turn it is.
SPEAKS = [USER, USER, ASSISTANT, USER]
ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERTS = [(state, after, 3, "I") for state, after in enumerate(SPEAKS)]
NO_ID = np.iinfo(np.int64).min

BLANKS = r"[\x20\x09-\x0D]"


@lru_cache(maxsize=1_024)
def turn_edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letter) of each edit that reads a turn.

    Faults: ``b`` blank and ``d`` duplicate must go, ``t`` truncated costs 3 if it stays.
    """
    edits = [(state, state, 4, "D") for state in range(4)]
    if fault not in "bd":
        extra = 3 * (fault == "t")
        edits += [(state, after[initial], extra, "K") for state, after in enumerate(FOLLOWS) if initial in after]
        edits += [(state, after, 3 + extra, "R") for state, after in enumerate(SPEAKS)]
    return edits


@lru_cache(maxsize=8_192)
def cheapest(initials: str, faults: str, start: int, ends: tuple[int, ...], last: bool) -> tuple[float, str]:
    """Least cost, and the ASCII-least letters at that cost, from ``start`` to one of ``ends``.

    Insertions after the final turn belong to the next piece unless this is the ``last`` one.
    Infinite cost if no edits lead there.
    """
    size = len(initials)
    edits = [turn_edits(*turn) for turn in zip(initials, faults)]

    def neighbours(node: tuple[int, int], back: bool) -> Iterator[tuple[int, str, tuple[int, int]]]:
        at, state = node
        if at < size or last:
            for before, after, cost, letter in INSERTS:
                if state == (after if back else before):
                    yield cost, letter, (at, before if back else after)
        if at > 0 if back else at < size:
            for before, after, cost, letter in edits[at - back]:
                if state == (after if back else before):
                    yield cost, letter, (at - 1, before) if back else (at + 1, after)

    reached = {(0, start): 0}, {(size, end): 0 for end in ends}
    heaps = [[(cost, node) for node, cost in side.items()] for side in reached]
    best = reached[1].get((0, start), inf)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        back = heaps[1][0][0] < heaps[0][0][0]
        so_far, node = heappop(heaps[back])
        if so_far > reached[back][node]:
            continue
        for cost, _, other in neighbours(node, back):
            if so_far + cost < reached[back].get(other, inf):
                reached[back][other] = so_far + cost
                heappush(heaps[back], (so_far + cost, other))
                best = min(best, so_far + cost + reached[not back].get(other, inf))
    if best == inf:
        return inf, ""

    def letters(back: bool) -> dict[tuple[int, int], str]:
        """The least letters between each node and its end of the lattice.

        Ways of equal cost to one node never begin or end one another, so the least whole is made of least parts.
        """
        costs, out = reached[back], {}
        for node in sorted(costs, key=lambda x: (-x[0] if back else x[0], costs[x])):
            ways = [letter + out[other] if back else out[other] + letter for cost, letter, other in neighbours(node, not back)
                    if other in out and costs[other] + cost == costs[node]]
            out[node] = min(ways, default="")
        return out

    ahead, behind = letters(False), letters(True)
    meetings = (node for node in reached[0].keys() & reached[1].keys() if reached[0][node] + reached[1][node] == best)
    return best, min(ahead[node] + behind[node] for node in meetings)


def routes(initials: str, faults: str, first: bool, last: bool) -> tuple[list[float], list[str]]:
    """Cost and letters of the cheapest edits of one piece, from every state it may begin in to every one it may end in."""
    found = [cheapest(initials, faults, start, ends, last) for start in ((START,) if first else range(4))
             for ends in ((ENDS,) if last else ((START,), (SYSTEM,), (USER,), (ASSISTANT,)))]
    return [cost for cost, _ in found], [letters for _, letters in found]


def chained(costs: list[list[float]], letters: list[list[str]]) -> tuple[float, list[str]]:
    """Least cost of a whole conversation and the letters of each piece, given the ``routes`` of its pieces in order.

    Letters of one piece that lead to different states differ before either ends, so the
    piece alone decides between equal costs.
    """
    after, table = [0.0], []
    for cost, text in zip(reversed(costs), reversed(letters)):
        width = len(after)
        choices = [min((cost[at + end] + after[end], text[at + end], end) for end in range(width)) for at in range(0, len(cost), width)]
        after = [choice[0] for choice in choices]
        table.append(choices)
    state, out = START, []
    for choices in reversed(table):
        out.append(choices[state][1])
        state = choices[state][2]
    return after[START], out


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns by conversation and turn, with ``place`` rising in that order over all tasks.

    Null turns come first; turns with one number are ordered by role, then by a hash of their text.
    """
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())


def repaired(conversations: DataFrame) -> DataFrame:
    """One row a conversation: its faults, the cheapest repair and a checksum of the result.

    - ``gaps``: turn numbers missing between the first and the last
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault
    - ``illegal``: neighbours whose roles may not follow each other
    - ``cost``, ``audit``: of the cheapest edits, one letter each (Keep, Rerole, Delete, Insert)
    - ``repaired_sha256``: of the repaired turns as ``role:text`` lines

    Null roles and texts count as one space, which no repair keeps; rows without a conv_id form
    one conversation.  Extra columns are ignored, and no rows give no rows.
    """
    space = F.lit(" ")
    turns = conversations.select(
        F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), "turn",
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    turns = stored(ordered_turns(turns).withColumn("piece", F.shiftright("place", PIECE_BITS)), "turns")
    seen = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("place")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("earlier") > 0, "d") \
        .when(~F.col("text").rlike(rf"[.!?]{BLANKS}*\z"), "t").otherwise("-")
    marked = turns.select(
        "conv_id", "piece", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        "text", (F.row_number().over(seen) - 1).alias("earlier")).withColumn("fault", fault)
    in_order = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    pieces = marked.groupBy("conv_id", "piece").agg(in_order.alias("turns")).select(
        "conv_id", "piece", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults"))
    beside = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select("*", F.lag("initials").over(beside).alias("before"), F.lead("piece").over(beside).isNull().alias("last"))

    @F.pandas_udf("costs array<double>, letters array<string>, counts array<bigint>")
    def search(initials: pd.Series, faults: pd.Series, before: pd.Series, last: pd.Series) -> pd.DataFrame:
        out = []
        for own, fault, earlier, final in zip(initials, faults, before, last):
            line = (earlier or "")[-1:] + own
            illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(line, line[1:]))
            out.append((*routes(own, fault, earlier is None, final), [illegal, *map(fault.count, "bdt")]))
        return pd.DataFrame(out, columns=["costs", "letters", "counts"])

    @F.pandas_udf("cost bigint, audits array<string>")
    def chain(costs: pd.Series, letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([chained(*parts) for parts in zip(costs, letters)], columns=["cost", "audits"]).astype({"cost": "int64"})

    searched = pieces.select("conv_id", "piece", search("initials", "faults", "before", "last").alias("way")).select("conv_id", "piece", "way.*")
    counts = [F.sum(F.get("counts", F.lit(at))).alias(name) for at, name in enumerate(["illegal", "blank", "duplicate", "truncated"])]
    whole = searched.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "costs", "letters"))).alias("ways"), *counts)
    found = stored(whole.select("*", "ways.piece", chain("ways.costs", "ways.letters").alias("found")).select(
        "conv_id", "piece", "illegal", "blank", "duplicate", "truncated", "found.*"), "repairs")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"))
    return found.join(gaps, "conv_id").join(checksums(turns, found), "conv_id").select(
        F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join("audits", "").alias("audit"), "repaired_sha256")


def checksums(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the edits applied to each conversation's turns as they stream by."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = digest = edits = None
        state, lines = START, 0

        def write(role: str, text: str) -> None:
            nonlocal lines
            digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
            lines += 1

        def insert() -> None:
            """Write the turns inserted before the next one read."""
            nonlocal state, edits
            while edits.startswith("I"):
                state, edits = SPEAKS[state], edits[1:]
                write(ROLES[state], "")

        for batch in batches:
            done = []
            for row in batch.itertuples():
                if row.conv_id != own:
                    if digest is not None:
                        done.append((own, digest.hexdigest()))
                    own, digest, state, lines = row.conv_id, hashlib.sha256(), START, 0
                if row.audit is not None:  # a piece begins
                    edits = row.audit
                else:
                    edit, edits = edits[0], edits[1:]
                    if edit == "K":
                        state = FOLLOWS[state][row.role[0]]
                        write(row.role, row.text)
                    elif edit == "R":
                        state = SPEAKS[state]
                        write(ROLES[state], row.text)
                insert()
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pd.DataFrame([(own, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])

    audits = found.select("conv_id", F.inline(F.arrays_zip("piece", "audits"))).select(
        "conv_id", "piece", F.lit(-1).cast("bigint").alias("place"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("text"), F.col("audits").alias("audit"))
    rows = turns.select("conv_id", "piece", "place", "role", "text", F.lit(None).cast("string").alias("audit")).unionByName(audits)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "piece", "place").mapInPandas(
        apply, "conv_id bigint, repaired_sha256 string")


def damaged(conversations: DataFrame) -> DataFrame:
    """Turns dropped, emptied, cut short, repeated or given to the user, a twentieth of them each.

    A checksum of conversation and turn decides, so that repairs can be tried on known faults.
    """
    space = F.lit(" ")
    key = F.concat(F.coalesce(F.col("conv_id").cast("string"), space), F.lit(":"), F.coalesce(F.col("turn").cast("string"), space))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
                                (F.crc32(key.cast("binary")) % 20).alias("kind")).where("kind <> 0")
    text = F.when(F.col("kind") == 1, "").when(F.col("kind") == 2, F.regexp_replace("text", "[.!?]", "")).otherwise(F.col("text"))
    return rows.select("conv_id", "turn", F.when(F.col("kind") == 4, "user").otherwise(F.col("role")).alias("role"), text.alias("text"),
                       F.explode(F.when(F.col("kind") == 3, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("copy")).drop("copy")


def damaged_conversation_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the folder, damaged in a known way and repaired; all dropped: nothing to repair."""
    conversations = spark.read.parquet(f"{folder}/conversations.parquet")
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
               "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = repaired(damaged(conversations)).withColumnRenamed("conv_id", "repaired_id")
    every = conversations.select("conv_id").distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id").fillna(nothing)
