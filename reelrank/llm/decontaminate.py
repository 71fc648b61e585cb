"""Benchmark passages in documents, allowing for edits, by the CGK embedding and exact checks.

Words are the symbols: A-Z in lower case, cut at white space and ASCII punctuation.  A random
walk reads a window of words; at each step it notes the word under its pointer and moves on
or stays, as a hash of word and step decides.  Windows a few edits apart fall back into step,
so edit distance becomes Hamming distance between the notes (Chakraborty, Goldenberg and
Koucky, 2016).  One sampled step from each third, or quarter, makes a signature, and no walk
reads past its window; ``REPEATS`` signatures over each of ``WALKS`` walks are compared.

Documents are read at every ``size // 3``-th word, and items at every word where a window fits,
so that a whole passage always shares a window.  Windows are short, so that most passages with
as many edits as allowed have one with few of them.  Items of fewer than five words allow no
edit: they are compared as they are, at every word.
Every candidate is then checked by its true edit distance to the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents
from reelrank.llm.words import BLANKS, mix, word_hashes

SIMILARITY = 0.8
WALKS, REPEATS = 2, 10
#: Words in the largest windows: short enough that some window of an edited passage has few edits.
LARGEST = 12
#: Benchmark items compared in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
#: Texts, and windows, handled at a time.
TEXTS, WINDOWS = 256, 1 << 12
FILTER_BITS = 22
#: ASCII bytes other than letters and digits part words; all others belong to them.
SEPARATORS = BLANKS | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def window_size(words: int) -> int:
    """The largest of 5, 8 and 12 whose windows fit an item from every offset; a shorter item is one window."""
    size, larger = min(words, 4), 5
    while larger <= LARGEST and larger + stride(larger) - 1 <= words:
        size, larger = larger, larger * 8 // 5
    return size


def stride(size: int) -> int:
    return max(1, size // 3)


def signatures(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """WALKS * REPEATS signatures of each window of ``size`` words, one row a repeat; fewer than five words have one."""
    if size < 5:
        return sum(mix(words.take(starts + i, mode="clip") + np.uint64(i)) for i in range(size))[None]
    sampled_steps = 3 if size < LARGEST else 4  # more of them find fewer chance matches, but need longer windows
    out, steps = [], 2 * size // sampled_steps * sampled_steps
    for walk in range(WALKS):
        choice = np.random.default_rng([size, walk])
        symbols = mix(words + np.uint64(walk))
        notes = np.empty((steps, len(starts)), dtype=np.uint64)
        at, ends = starts.copy(), starts + size
        for step in range(steps):
            note = symbols.take(at, mode="clip", out=notes[step])
            if step >= size:
                note[at >= ends] = 0
            at += (note >> np.uint64(step % 64) & np.uint64(1)).view(np.int64)
        for _ in range(REPEATS):
            sampled = np.arange(sampled_steps) * (steps // sampled_steps) + choice.integers(0, steps // sampled_steps, sampled_steps)
            factors = choice.integers(1, 1 << 63, sampled_steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            out.append(sum(notes[s] * f for s, f in zip(sampled[1:], factors)) + notes[sampled[0]] * factors[-1])
    return np.stack(out)


def edits(item: np.ndarray, region: np.ndarray) -> int:
    """Least number of words to insert, delete or replace to turn ``item`` into a part of ``region``."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for word in item:
        following = row + 1
        following[1:] = np.minimum(following[1:], row[:-1] + (region != word))
        row = np.minimum.accumulate(following - places) + places
    return int(row.min())


@dataclass
class Sketches:
    """Signatures of benchmark items, by window size."""

    ids: list
    items: list[np.ndarray]
    vocabularies: list[frozenset[int]] = field(init=False)
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(init=False)

    def __post_init__(self):
        self.vocabularies = [frozenset(item.tolist()) for item in self.items]
        found: dict[int, list] = {}
        for number, words in enumerate(self.items):
            if size := window_size(len(words)):
                offsets = np.arange(len(words) - size + 1)
                signed = signatures(words, offsets, size)
                found.setdefault(size, []).append(
                    (signed.ravel(), np.full(signed.size, number), np.tile(offsets, len(signed))))
        self.tables = {}
        for size, parts in found.items():
            keys, numbers, offsets = map(np.concatenate, zip(*parts))
            order = np.argsort(keys)
            present = np.zeros(1 << FILTER_BITS, dtype=bool)
            present[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables[size] = present, keys[order], numbers[order], offsets[order]

    def _candidates(self, words: np.ndarray, edges: np.ndarray, size: int) -> set[tuple[int, int, int]]:
        """(text, item, where the item would begin) for windows that share a signature."""
        present, keys, numbers, offsets = self.tables[size]
        windows = np.maximum(np.diff(edges) - size, -stride(size)) // stride(size) + 1
        texts = np.repeat(np.arange(len(windows)), windows)
        first = np.repeat(np.cumsum(windows) - windows, windows)
        starts = edges[texts] + (np.arange(len(texts)) - first) * stride(size)
        out = set()
        for at in range(0, len(starts), WINDOWS):
            low = starts[at]
            part = starts[at : at + WINDOWS] - low
            signed = signatures(words[low : low + part[-1] + 2 * size], part, size)
            repeat, window = np.nonzero(present[signed >> np.uint64(64 - FILTER_BITS)])
            hits = signed[repeat, window]
            left, right = np.searchsorted(keys, hits), np.searchsorted(keys, hits, side="right")
            for w, a, b in zip(window[left < right] + at, left[left < right], right[left < right]):
                out.update((int(texts[w]), int(n), int(starts[w] - o)) for n, o in zip(numbers[a:b], offsets[a:b]))
        return out

    def _allowed(self, number: int) -> int:
        return int(len(self.items[number]) * (1 - SIMILARITY) + 1e-9)

    def _places(self, candidates: set[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first and last beginning), with beginnings that edits may have moved apart taken together."""
        place = None
        for text, number, begin in sorted(candidates):
            if place and place[:2] == (text, number) and begin - place[3] <= self._allowed(number):
                place = (*place[:3], begin)
            else:
                if place:
                    yield place
                place = text, number, begin, begin
        if place:
            yield place

    def matches(self, texts: pa.Array) -> list[dict[int, int]]:
        """For each text, the items it contains and the edits each of them takes."""
        out: list[dict[int, int]] = []
        for at in range(0, len(texts), TEXTS):
            words, edges = word_hashes(texts[at : at + TEXTS], SEPARATORS)
            found: list[dict[int, int]] = [{} for _ in edges[1:]]
            for size in self.tables:
                for text, number, begin, last in self._places(self._candidates(words, edges, size)):
                    item = self.items[number]
                    allowed = self._allowed(number)
                    region = words[max(edges[text], begin - allowed) : min(edges[text + 1], last + len(item) + allowed)]
                    absent = self.vocabularies[number].difference(region.tolist())
                    if len(absent) <= allowed and found[text].get(number) != 0:
                        taken = edits(item, region)
                        if taken <= allowed:
                            found[text][number] = min(taken, found[text].get(number, taken))
            out.extend(found)
        return out


def sketches(benchmark: DataFrame, min_words: int = 1) -> list[Sketches]:
    """Sketches of the items of ``benchmark`` (item_id, text) with ``min_words``, at most ITEMS_PER_PASS in each."""
    passes = -(-benchmark.count() // ITEMS_PER_PASS)
    out = []
    for number in range(passes):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number
        rows = benchmark.where(own & F.col("text").isNotNull()).select("item_id", "text").distinct().toPandas()
        words, edges = word_hashes(pa.array(rows.text, pa.string()), SEPARATORS)
        items = [(i, words[a:b]) for i, a, b in zip(rows.item_id.tolist(), edges, edges[1:]) if b - a >= min_words]
        out.append(Sketches([i for i, _ in items], [item for _, item in items]))
    return out


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, similarity): documents that contain a benchmark item.

    Similarity is 1 - edits / words of the item, and at least 0.8.  Null and empty texts
    contain nothing; repeated rows give repeated results.
    """
    out = None
    for sketch in sketches(benchmark) or [Sketches([], [])]:
        sent = docs.sparkSession.sparkContext.broadcast(sketch)

        @F.arrow_udf("array<struct<item_id:bigint,edits:int,similarity:double>>")
        def found(texts: pa.Array) -> pa.Array:
            known = sent.value
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())]))
            return pa.array([[(known.ids[n], e, 1 - e / len(known.items[n])) for n, e in row.items()]
                             for row in known.matches(texts)], kind)

        part = docs.select("doc_id", F.inline(found("text")))
        out = part if out is None else out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 4) -> DataFrame:
    """The documents that contain no benchmark item of at least ``min_words`` words.

    Shorter items occur in ordinary text by chance, so they condemn no document.  Null and
    empty texts stay, and so does every column of ``docs``.
    """
    for sketch in sketches(benchmark, min_words):
        sent = docs.sparkSession.sparkContext.broadcast(sketch)

        @F.arrow_udf("boolean")
        def clean(texts: pa.Array) -> pa.Array:
            return pa.array([not row for row in sent.value.matches(texts)], pa.bool_())

        docs = docs.where(clean("text"))
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
