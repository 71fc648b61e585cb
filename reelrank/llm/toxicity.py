"""Toxicity by two Kneser-Ney language models, one learned from toxic and one from ordinary texts.

A model gives each word its probability after the word before it.  Where it has seen a pair
too seldom it backs off to how many different words the word follows, scaled by what both
models know of the pair, and then to how the word is spelled: its letters after the letters
before them, with continuation counts that both models share.  So disguised expressions are judged by their parts, and threats made of
ordinary words by the way these follow each other.

The difference of the two log-likelihoods, divided by length, is taken over every window of
``WINDOW`` words in a row; a document is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, remainder, stored
from reelrank.llm.words import mix

ORDER = 6
#: Taken from every count for what was never seen; a single sighting counts for nothing else.
DISCOUNT = 1.5
#: Labelled documents of each class to learn from, chosen by a hash of their id.
MAX_EXAMPLES = 4_000
#: Words whose probabilities a worker remembers.
CACHE_WORDS = 1_000_000
#: Words in a window, and texts judged at a time.
WINDOW, TEXTS = 5, 256
THRESHOLD = 0.7


def split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def sequences(word: str) -> Iterator[str]:
    """Each letter of a word, and its end, with up to ORDER - 1 letters before it."""
    marked = f" {word}\n"
    return (marked[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(marked)))


def text_keys(texts: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of each word or letter sequence; as a word, "" stands for the beginning of a text."""
    return pd.util.hash_array(np.array(list(texts), dtype=object), categorize=False)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The value, or column of values, of each wanted key among the sorted ``keys``."""
    if not len(keys):
        return np.full((*values.shape[:-1], len(wanted)), default, dtype="float64")
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[..., at], default)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + words)


class Spelling:
    """Log-probabilities of words by their letters, ordinary and toxic."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has label, sequence and times."""
        label, times = counts.label.to_numpy(), counts.times.to_numpy()
        self.seen, first, at = np.unique(text_keys(counts.sequence), return_index=True, return_inverse=True)
        known = counts.sequence.to_numpy()[first]
        letters, found = np.unique(text_keys(s[-1] for s in known), return_counts=True)
        self.new_letter = 1 / (len(known) + 1)
        self.letters = letters, found * self.new_letter

        shorter, example, found = np.unique(text_keys(s[1:] for s in known), return_index=True, return_counts=True)
        inner, place = np.unique(text_keys(s[1:-1] for s in known[example]), return_inverse=True)
        around = np.bincount(place, found)
        self.continued = shorter, np.maximum(found - DISCOUNT, 0) / around[place]
        self.rest = inner, np.bincount(place, np.minimum(found, DISCOUNT)) / around

        contexts, place = np.unique(text_keys(s[:-1] for s in known), return_inverse=True)
        left, own = np.ones((2, len(contexts))), np.zeros((2, len(known)))
        for i in (0, 1):
            count = np.bincount(at[label == i], times[label == i], len(known))
            total = np.bincount(place, count)
            left[i] = np.where(total > 0, np.bincount(place, np.minimum(count, DISCOUNT)) / np.maximum(total, 1), 1)
            own[i] = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[place]
        self.left = contexts, left
        self.logs = self._logs(known, own).astype("float32")

    def _logs(self, parts: Sequence[str], own: np.ndarray | float = 0.0) -> np.ndarray:
        """Log-probabilities of the last letters of ``parts``, of which the classes know ``own`` themselves."""
        shared = looked_up(*self.continued, text_keys(s[1:] for s in parts), 0) + looked_up(
            *self.rest, text_keys(s[1:-1] for s in parts), 1) * looked_up(*self.letters, text_keys(s[-1] for s in parts), self.new_letter)
        return np.log(own + looked_up(*self.left, text_keys(s[:-1] for s in parts), 1) * shared)

    def __call__(self, words: list[str]) -> np.ndarray:
        parts = [s for word in words for s in sequences(word)]
        logs = looked_up(self.seen, self.logs, text_keys(parts), np.nan)
        new = np.flatnonzero(np.isnan(logs[0]))
        if len(new):
            logs[:, new] = self._logs([parts[i] for i in new])
        return np.add.reduceat(logs, np.cumsum([0, *(len(word) + 1 for word in words[:-1])]), axis=1, dtype="float64")


class LikelihoodRatio:
    """Both models, and the words a worker has met so far."""

    def __init__(self, pairs: pd.DataFrame, words: pd.DataFrame, new_word: np.ndarray, spelling: Spelling):
        """``pairs``, ``words`` and ``new_word`` are those of ``_pairs``."""
        self.spelling, self.new_word = spelling, new_word
        words = words.sort_values("key", key=lambda keys: keys.to_numpy().view(np.uint64))
        self.words = words["key"].to_numpy().view(np.uint64)
        #: By class: what a word and a pair keep of their own; and what a word leaves to unseen pairs, last in both together.
        self.word_share = words[["share0", "share1"]].to_numpy("float32").T
        self.left = words[["left0", "left1", "left2"]].to_numpy("float32").T
        keys = pair_keys(*(pairs[c].to_numpy().view(np.uint64) for c in ("before", "word")))
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_share = pairs[["share0", "share1"]].to_numpy("float32")[order].T
        #: How much likelier than elsewhere a word is after the one before it, in both classes together.
        self.lift = pairs.lift.to_numpy("float32")[order]
        self._forget()

    def _forget(self) -> None:
        """Know only the beginning of a text."""
        self.places: dict[str, int] = {}
        self.known = 0
        self.keys, self.chance, self.unseen = np.empty(0, np.uint64), np.empty((2, 0)), np.empty((3, 0))
        self._meet([""])

    def _meet(self, words: list[str]) -> None:
        """Look up the key, the probabilities and the back-off shares of new words."""
        old, self.known = self.known, self.known + len(words)
        if self.known > len(self.keys):
            more = max(self.known, 2 * len(self.keys)) - len(self.keys)
            self.keys = np.pad(self.keys, (0, more))
            self.chance, self.unseen = (np.pad(x, ((0, 0), (0, more))) for x in (self.chance, self.unseen))
        self.places.update(zip(words, range(old, self.known)))
        keys = text_keys(words)
        spelled = self.spelling(words)
        self.keys[old : self.known] = keys
        self.chance[:, old : self.known] = looked_up(self.words, self.word_share, keys, 0) + \
            self.new_word[:, None] * np.exp(np.maximum(spelled, -600))
        self.unseen[:, old : self.known] = looked_up(self.words, self.left, keys, 1)

    def ratios(self, texts: list[list[str]]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each word, all texts in a row."""
        if new := {word for text in texts for word in text}.difference(self.places):
            self._meet(list(new))
        at = np.fromiter((self.places[word] for text in texts for word in ("", *text)), np.int64)
        inside = at > 0
        before, at = np.append(0, at[:-1])[inside], at[inside]
        keys = pair_keys(self.keys[before], self.keys[at])
        common = looked_up(self.pairs, self.lift, keys, 0) + self.unseen[2, before]
        own = looked_up(self.pairs, self.pair_share, keys, 0)
        ordinary, toxic = own + self.unseen[:2, before] * self.chance[:, at] * common
        return np.log(toxic) - np.log(ordinary)

    def evidence(self, texts: pd.Series) -> np.ndarray:
        """The mean ratio in the most toxic window of each text; 0 for a text without words."""
        out = np.zeros(len(texts))
        for start in range(0, len(texts), TEXTS):
            if self.known > CACHE_WORDS:
                self._forget()
            parts = [split(text) for text in texts[start : start + TEXTS]]
            sizes = np.array([len(part) for part in parts])
            if sizes.any():
                out[start : start + TEXTS][sizes > 0] = worst_windows(self.ratios(parts), sizes[sizes > 0])
        return out


def worst_windows(ratios: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest mean of WINDOW ratios in a row in each text; a shorter text is filled up with zeros."""
    ends = np.cumsum(sizes)
    begins = np.repeat(ends - sizes, sizes)
    upto = np.arange(1, len(ratios) + 1)
    sums = np.append(0, np.cumsum(ratios))
    means = (sums[upto] - sums[np.maximum(upto - WINDOW, begins)]) / WINDOW
    whole = upto - begins >= WINDOW
    whole[ends - 1] = True
    return np.maximum.reduceat(np.where(whole, means, -np.inf), ends - sizes)


def _evidence(docs: DataFrame, ratio: LikelihoodRatio) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(sent.value.evidence(texts))

    return docs.withColumn("evidence", of("text"))


def _pairs(examples: DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """What the examples (text, label) tell of two words in a row, of single words, and of new words by class.

    Pairs seen once keep nothing of their own, so they only count in the figures of their words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label").text:
                found = Counter()
                for words in map(split, texts):
                    found.update(zip(["", *words], words))
                words = list({word for pair in found for word in pair})
                keys = dict(zip(words, text_keys(words).view(np.int64).tolist()))
                yield pd.DataFrame({"label": label, "before": [keys[a] for a, _ in found], "word": [keys[b] for _, b in found],
                                    "times": list(found.values())})

    counted = examples.select("text", "label").mapInPandas(count, "label int, before bigint, word bigint, times bigint")
    times = [F.sum(F.when(F.col("label") == i, F.col("times")).otherwise(0)) for i in (0, 1)]
    pairs = stored(counted.groupBy("before", "word").agg(
        times[0].alias("n0"), times[1].alias("n1"), F.sum("times").alias("n2")), "toxicity-pairs")

    def kept(count: str) -> Column:
        return F.least(F.col(count), F.lit(DISCOUNT))

    first = pairs.select(F.col("before").alias("key"), *(F.col(f"n{i}") for i in range(3)), *(kept(f"n{i}").alias(f"kept{i}") for i in range(3)),
                         *(F.lit(0).alias(f"follows{i}") for i in range(3)))
    second = pairs.select(F.col("word").alias("key"), *(F.lit(0).alias(f"n{i}") for i in range(3)), *(F.lit(0.0).alias(f"kept{i}") for i in range(3)),
                          *((F.col(f"n{i}") > 0).cast("int").alias(f"follows{i}") for i in range(3)))
    words = stored(first.unionByName(second).groupBy("key").agg(
        *(F.sum(f"{c}{i}").alias(f"{c}{i}") for c in ("n", "kept", "follows") for i in range(3))), "toxicity-words")
    sums = words.agg(*(F.sum(f"follows{i}") for i in range(3)), *(F.sum(kept(f"follows{i}")) for i in (0, 1))).first()
    shares = words.select(
        "key", *((F.greatest(F.col(f"follows{i}") - DISCOUNT, F.lit(0.0)) / max(1, sums[i])).alias(f"share{i}") for i in (0, 1)),
        *(F.when(F.col(f"n{i}") > 0, F.col(f"kept{i}") / F.col(f"n{i}")).otherwise(1.0).alias(f"left{i}") for i in range(3)))
    again = pairs.where("n2 > 1").join(words.select(F.col("key").alias("before"), *(F.col(f"n{i}").alias(f"total{i}") for i in range(3))), "before") \
        .join(words.select(F.col("key").alias("word"), "follows2"), "word")
    own = [F.greatest(F.col(f"n{i}") - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"total{i}"), F.lit(1)) for i in range(3)]
    again = again.select("before", "word", own[0].alias("share0"), own[1].alias("share1"), (own[2] * sums[2] / F.col("follows2")).alias("lift"))
    return again.toPandas(), shares.where("share0 > 0 OR share1 > 0 OR left0 < 1 OR left1 < 1 OR left2 < 1").toPandas(), \
        np.array([sums[3] / max(1, sums[0]), sums[4] / max(1, sums[1])])


def _count(examples: DataFrame) -> pd.DataFrame:
    """(label, sequence, times): letter sequences of the examples (text, label) by class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("label").text:
                words, found = Counter(), Counter()
                for text in texts:
                    words.update(split(text))
                for word, times in words.items():
                    for sequence in sequences(word):
                        found[sequence] += times
                yield pd.DataFrame({"label": label, "sequence": list(found), "times": list(found.values())})

    counted = examples.select("text", "label").mapInPandas(count, "label int, sequence string, times bigint")
    return counted.groupBy("label", "sequence").agg(F.sum("times").alias("times")).toPandas()


def _logistic(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly restrained logistic fit, classes weighted alike."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    weight = np.where(label == 1, 0.5 / max(1, (label == 1).sum()), 0.5 / max(1, (label == 0).sum()))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - label)) + 1e-4 * w * [1, 0]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-4, 1e-9])
        w -= np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, learned from ``labels`` (doc_id, label).

    Three quarters of the examples train the models, the rest sets the scale of the score.
    Empty and null texts hold no evidence.  Other columns stay, but for one named score.  Without examples of both
    classes every score is 0.
    """
    known = labels.where("doc_id IS NOT NULL")
    order = F.xxhash64("doc_id")
    sample = known.where("label = 1").orderBy(order).limit(max_examples).unionByName(
        known.where("label = 0").orderBy(order).limit(max_examples))
    examples = docs.select("doc_id", "text").join(sample.select("doc_id", F.col("label").cast("int")), "doc_id").select("doc_id", "text", "label")
    examples = stored(examples, "toxicity-examples")
    scale = remainder("doc_id", 16) < 4
    counts = _count(examples.where(~scale))
    if counts.label.nunique() < 2:
        return docs.withColumn("score", F.lit(0.0))
    spelling = Spelling(counts)
    del counts
    ratio = LikelihoodRatio(*_pairs(examples.where(~scale)), spelling)
    judged = _evidence(examples.where(scale), ratio).select("evidence", "label").toPandas()
    slope, start = _logistic(judged.evidence.to_numpy(), judged.label.to_numpy())
    return _evidence(docs, ratio).withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") * slope + start)))).drop("evidence")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 3) != 1)
    docs = documents(spark, folder).select("doc_id", "text")
    return toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
