"""Word bigram model by deleted interpolation, trained on and applied to whole corpora.

A word's probability mixes its relative frequency after the word before it, its relative
frequency overall, and one share for every known word and for all unknown ones.  How much
each counts depends on how often the word before was seen: contexts fall into buckets by
the logarithm of their frequency, and expectation-maximisation finds each bucket's weights
from held-out counts: those that remain when the document in question is deleted.

Documents are read once into blocks that number their words.  Each block sends its distinct
words and word pairs, as packed arrays, to the tasks that count a range of them over all
blocks, and gets the totals back in the same order.  So a frequent word costs one entry a
block, and no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, remainder, stored
from reelrank.llm.words import mix, text_bytes, word_hashes

END = np.uint64(0x51ED270B)
#: Bytes of text in a block, and distinct words and pairs counted in one task.
BLOCK_BYTES, RANGE_KEYS = 1 << 23, 1_500_000
BUCKETS, STEP = 48, 4
FLOOR = 1e-6


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


def pairs_of(words: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; a document's first follows an end."""
    tokens = words[refs]
    return mix(np.append(END, tokens[:-1]) * np.uint64(3) + tokens)


def _listed(values: pa.Array) -> pa.Array:
    """One row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(docs: DataFrame) -> DataFrame:
    """One row a block: its documents, its distinct words in order, and its tokens as places in them."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            _, sizes = text_bytes(texts)
            at = 0
            while at < len(texts):
                upto = max(at + 1, int(np.searchsorted(sizes, sizes[at] + BLOCK_BYTES, side="right")) - 1)
                hashes, edges = word_hashes(texts.slice(at, upto - at))
                words, refs = np.unique(np.insert(hashes, edges[1:], END), return_inverse=True)
                lengths = np.diff(edges) + 1
                pairs = len(np.unique(pairs_of(words, refs)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": _listed(batch.column("doc_id").slice(at, upto - at)),
                    "training": _listed(batch.column("training").slice(at, upto - at)), "lengths": _listed(pa.array(lengths)),
                    "words": [pack(words)], "refs": [pack(refs.astype("<u4"))], "n_keys": [len(words) + pairs]})
                at = upto

    schema = "doc_id array<bigint>, training array<boolean>, lengths array<bigint>, words binary, refs binary, n_keys bigint"
    return stored(docs.mapInArrow(build, schema).withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def _keys(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, pairs, and for each token its place among both; last, whether it is for training."""
    words, refs = unpack(row.words, "<u8"), unpack(row.refs, "<u4")
    pairs, pair_refs = np.unique(pairs_of(words, refs), return_inverse=True)
    return words, pairs, refs, pair_refs, np.repeat(np.asarray(row.training, dtype=bool), row.lengths)


def _totals(blocks: DataFrame) -> DataFrame:
    """(block, part, words, pairs, tokens, types): training counts of a block's keys, range by range."""
    parts = max(1, -(-(blocks.agg(F.sum("n_keys")).first()[0] or 0) // RANGE_KEYS))
    borders = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, pairs, refs, pair_refs, training = _keys(row)
                out = {"part": range(parts), "block": row.block}
                for name, keys, places in (("word", words, refs), ("pair", pairs, pair_refs)):
                    counts = np.bincount(places[training], minlength=len(keys)).astype("<u4")
                    cuts = np.searchsorted(keys, borders)
                    out[f"{name}s"] = [x.tobytes() for x in np.split(keys, cuts)]
                    out[f"{name}_counts"] = [pack(x) for x in np.split(counts, cuts)]
                yield pd.DataFrame(out)

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        out = {"block": part.block, "part": part.part}
        for name in ("word", "pair"):
            keys = [np.frombuffer(x, dtype="<u8") for x in part[f"{name}s"]]
            counts = np.concatenate([unpack(x, "<u4") for x in part[f"{name}_counts"]])
            known, places = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(places, weights=counts, minlength=len(known)).astype("<u8")
            out[f"{name}s"] = [pack(x) for x in np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])]
            if name == "word":
                first = np.arange(len(part)) == 0
                out["tokens"], out["types"] = first * int(totals.sum()), first * int((totals > 0).sum())
        return pd.DataFrame(out)

    sent = blocks.drop("n_keys", "doc_id").mapInPandas(
        send, "part int, block bigint, words binary, word_counts binary, pairs binary, pair_counts binary")
    return stored(sent.groupBy("part").applyInPandas(
        merge, "block bigint, part int, words binary, pairs binary, tokens bigint, types bigint"), "count-totals")


def _own(places: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """For each token, how often its document holds the same key."""
    _, same, counts = np.unique(docs * size + places, return_inverse=True, return_counts=True)
    return counts.astype("i4")[same]


def _counted(row, own: bool = False) -> tuple[np.ndarray, ...]:
    """For each token: document, c(word), c(context), c(pair); with ``own`` also its document's own three counts."""
    words, pairs, refs, pair_refs, training = _keys(row)
    docs = np.repeat(np.arange(len(row.lengths)), row.lengths)
    ends = np.cumsum(row.lengths) - 1
    before = np.arange(len(refs), dtype="i4") - 1
    before[np.append(0, ends[:-1] + 1)] = ends  # a first word follows an end, of which each document has one
    owned = ()
    if own:  # first, because it takes the most memory
        own_word = _own(refs, docs, len(words)) * training
        owned = own_word, own_word[before], _own(pair_refs, docs, len(pairs)) * training
    word = np.concatenate([unpack(x["words"], "<u8") for x in row.totals]).astype("f8")[refs]
    pair = np.concatenate([unpack(x["pairs"], "<u8") for x in row.totals]).astype("f8")[pair_refs]
    return docs, word, word[before], pair, *owned


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def mixture_weights(held_out: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights (pair, word, any) of each bucket that make held-out tokens likeliest.

    ``held_out`` counts tokens by bucket and by how many quarter powers of two their pair
    and word estimates exceed the share of any word; -1 stands for an estimate of zero.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    bucket, times = held_out.bucket.to_numpy(), held_out.times.to_numpy(dtype="f8")
    level = held_out[["pair", "word"]].to_numpy(dtype="f8")
    estimates = np.column_stack([np.where(level < 0, 0, 2 ** (level / STEP)), np.ones(len(level))])
    for _ in range(rounds):
        part = weights[bucket] * estimates
        part *= (times / part.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(bucket, part[:, i], BUCKETS) for i in range(3)])
        weights = (sums + [0, 0, FLOOR]) / (sums.sum(axis=1, keepdims=True) + FLOOR)
    return np.maximum(weights, FLOOR) / np.maximum(weights, FLOOR).sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts; ``docs`` has doc_id, text and training (boolean).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one unigram) and score.
    Words are cut at ASCII white space, A-Z lower-cased; each text ends with one more token,
    so that a null or empty text has just that.  Repeated rows are scored, and counted, as
    often as they occur.  Without training rows no word is known and all are alike.
    """
    blocks = _blocks(docs.select("doc_id", "text", "training"))
    totals = _totals(blocks)
    tokens, types = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("types")).first())
    answers = totals.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "words", "pairs"))).alias("totals"))
    joined = stored(blocks.drop("n_keys").join(answers, "block"), "counted-blocks")
    anything = 1 / (types + 1)

    def level(estimate: np.ndarray) -> np.ndarray:
        safe = np.where(estimate > 0, estimate, 1)
        return np.where(estimate > 0, np.maximum(0, np.rint(STEP * np.log2(safe / anything))), -1).astype(np.int64)

    def hold_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                docs, word, context, pair, own_word, own_context, own_pair = _counted(row, own=True)
                deleted = np.asarray(row.training, dtype=bool)[docs]
                left = np.maximum(context - own_context, 0)
                rest = np.maximum(tokens - np.asarray(row.lengths)[docs], 1)
                key = (_bucket(left) << 32) + (level((pair - own_pair) / np.maximum(left, 1)) + 1 << 16) + level((word - own_word) / rest) + 1
                keys, times = np.unique(key[deleted], return_counts=True)
                yield pd.DataFrame({"bucket": keys >> 32, "pair": (keys >> 16 & 0xFFFF) - 1, "word": (keys & 0xFFFF) - 1, "times": times})

    counted = joined.mapInPandas(hold_out, "bucket int, pair int, word int, times bigint")
    weights = mixture_weights(counted.groupBy("bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                docs, word, context, pair = _counted(row)
                mixed = weights[_bucket(context)]
                likely = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(tokens, 1) + mixed[:, 2] * anything
                total = lambda values: np.bincount(docs, values, len(row.lengths))
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_id, dtype="Int64"), "n_tokens": row.lengths, "n_known": total(word > 0).astype(np.int64),
                    "train_tokens": tokens, "base_score": total(np.log10((word + 1) / (tokens + types + 1))), "score": total(np.log10(likely))})

    return joined.mapInPandas(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    held_out = remainder("doc_id", 7) == 2
    scored = score_texts(documents(spark, folder).select("doc_id", "text", (~held_out).alias("training")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
