"""Document quality by votes of the most similar labelled documents.

A text becomes counts of hashed byte pairs and of words that repeat the word before them.
A singular value decomposition of labelled examples turns these into latent-semantic
vectors.  The examples' vectors are few enough to send to every task, where each document
is compared with all of them by one matrix product a block, and the nearest vote with
their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, remainder

PAIRS = 1_024
#: Labelled documents that vote; more are sampled by a hash of their id.
MAX_EXAMPLES = 4_000
LATENT = 48
NEIGHBORS = 15
BLOCK = 512
THRESHOLD = 0.7


def text_terms(text: bytes | None) -> np.ndarray:
    """Damped, length-free counts of a text's terms; all zero for an empty or null text."""
    out = np.zeros(PAIRS + 1, dtype="float32")
    if text:
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint16)
        pairs = np.bincount((data[:-1] * np.uint16(181) + data[1:]) % PAIRS, minlength=PAIRS)
        words = text.split()
        out[:PAIRS] = np.sqrt(pairs / len(text))
        out[PAIRS] = np.sqrt(sum(map(eq, words, words[1:])) / max(1, len(words)))
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Latent directions, and the labelled documents' vectors with their labels."""

    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest examples, each weighted by its cosine similarity."""
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        for at in range(0, len(texts) if len(self.labels) else 0, BLOCK):
            terms = np.stack([text_terms(text) for text in texts[at : at + BLOCK].to_pylist()])
            alike = unit(terms @ self.directions) @ self.vectors.T
            near = np.argpartition(-alike, min(NEIGHBORS, alike.shape[1]) - 1, axis=1)[:, :NEIGHBORS]
            weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0) ** 8
            votes, total = (weight * self.labels[near]).sum(axis=1), weight.sum(axis=1)
            out[at : at + BLOCK] = np.where(total > 0, votes / np.maximum(total, 1e-30), out[at : at + BLOCK])
        return np.clip(out, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Voters:
    """Voters from at most ``max_examples`` rows of ``labels`` (doc_id, label) that have a document."""

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([text_terms(text).tobytes() for text in texts])

    sample = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "label", terms(F.col("text").cast("binary")).alias("terms")) \
        .toPandas().sort_values("doc_id")
    if rows.empty:
        return Voters(np.zeros((PAIRS + 1, 1), "float32"), np.zeros((0, 1), "float32"), np.zeros(0))
    matrix = np.stack([np.frombuffer(x, dtype="float32") for x in rows.terms])
    _, directions = np.linalg.eigh(matrix.T @ matrix)  # right singular vectors, the largest last
    directions = directions[:, : -LATENT - 1 : -1].astype("float32")
    return Voters(directions, unit(matrix @ directions), rows.label.to_numpy(dtype="float64"))


def quality_score(spark: SparkSession, voters: Voters) -> Column:
    """0 to 1: how much a text resembles examples of label 1.

    Empty and null texts resemble none and get the examples' mean label.
    """
    sent = spark.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts))

    return score(F.col("text").cast("binary"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels of the documents that may be learned from."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 4) != 2).select(
        "doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; a quarter of the labels is held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    score = quality_score(spark, fit(docs, training_labels(spark, folder)))
    return docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that score at least the threshold, learning from ``labels`` (doc_id, label).

    Null and empty texts stay if most examples are good.  All columns of ``docs`` stay as they are.
    """
    return docs.where(quality_score(docs.sparkSession, fit(docs, labels)) >= THRESHOLD)
