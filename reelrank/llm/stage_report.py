"""What the stages of a corpus pipeline leave of each language and source, in documents and tokens."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, stored
from reelrank.llm.token_cache import default_tokenizer, token_cache

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def with_token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with n_tokens, the tokens of each whole text; none in a null or empty one."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, token_cache(tokenizer).encode(text.as_py() for text in texts)), pa.int64())

    return docs.withColumn("n_tokens", count("text"))


def described(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Token records (doc_id, n_tokens with an end id) with lang, source and text of the ``docs`` they were made of."""
    # One key for both steps, null ids included, so that texts are shuffled once.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    known = docs.select(key, "lang", "source", "text").dropDuplicates(["key"])
    return records.select(key, "doc_id", "n_tokens").join(known, "key").select(
        "doc_id", "lang", "source", "text", (F.col("n_tokens") - 1).alias("n_tokens"))


def stage_report(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row a stage and (lang, source) of the first table, with documents and tokens before and after.

    ``tables`` are the rows (lang, source, n_tokens) that enter the first stage, then what each stage
    leaves, by name.  Null is a language or source of its own, and repeated rows count each time.
    No documents give no rows.
    """
    figures = reduce(DataFrame.unionByName, [
        rows.groupBy("lang", "source").agg(F.count("*").alias("docs"), F.sum("n_tokens").alias("tokens")).withColumn("place", F.lit(place))
        for place, (_, rows) in enumerate(tables)])
    places = figures.groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("place", F.struct("docs", "tokens")))).alias("at"))
    stages = F.array(*(F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage")) for i, (name, _) in enumerate(tables) if i))

    def figure(place: F.Column, name: str) -> F.Column:
        return F.coalesce(F.try_element_at("at", place)[name], F.lit(0).cast("bigint"))

    return places.select("lang", "source", "at", F.inline(stages)).select(
        "stage_no", "stage", "lang", "source",
        *(figure(F.col("stage_no") - back, name).alias(f"{name}_{when}")
          for name in ("docs", "tokens") for when, back in (("before", 1), ("after", 0))))


def language_report(spark: SparkSession, folder: str, stages: list[Stage]) -> DataFrame:
    """Run ``stages`` over the folder's documents, store what each leaves with its token counts, and report on it.

    Texts are counted once, before the first stage; the counts go through the stages with the documents.
    A last stage that returns token records is described by the documents it was given.
    """
    docs = stored(with_token_counts(documents(spark, folder), default_tokenizer()), "counted-documents")
    tables = [("documents", docs)]
    for name, stage in stages:
        left = stage(spark, docs, folder)
        docs = stored(left if "text" in left.columns else described(left, docs), name.replace(" ", "-"))
        tables.append((name, docs))
    return stage_report(tables)
