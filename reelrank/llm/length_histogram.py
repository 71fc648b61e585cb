"""Exact token counts under every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, stored
from reelrank.llm.token_cache import default_tokenizer, token_cache

#: Lengths summed in one window; whole stretches are summed among themselves.
STRETCH = 4_096


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, documents): how many whole texts have each encoded length; null counts as empty."""

    @F.arrow_udf("bigint")
    def encoded_length(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, token_cache(tokenizer).encode(text.as_py() for text in texts)), pa.int64())

    return docs.groupBy(encoded_length("text").alias("n_tokens")).agg(F.count("*").alias("documents"))


def length_curve(histogram: DataFrame) -> DataFrame:
    """Totals at each length that occurs, taken as a context limit.

    - ``tokens``: ids in documents of just this length
    - ``longer_documents``, ``longer_tokens``: documents beyond the limit and all their ids
    - ``truncated_tokens``: ids left when every document is cut at the limit
    - ``quantile``: share of documents that fit
    An empty table has no lengths and gives no rows.
    """
    rows = stored(histogram.select("n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("tokens"),
                                   F.floor(F.col("n_tokens") / STRETCH).alias("stretch")), "length-histogram")
    after = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("stretch").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "stretch", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t"))
    total = rows.agg(F.sum("documents").alias("all_documents"), F.sum("tokens").alias("all_tokens"))
    within = Window.partitionBy("stretch").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = rows.join(stretches, "stretch").select(
        "n_tokens", "documents", "tokens",
        (F.col("d") + F.coalesce(F.sum("documents").over(within), F.lit(0))).alias("longer_documents"),
        (F.col("t") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).alias("longer_tokens"))
    all_documents, all_tokens = total.first()
    return longer.select(
        "*", (F.lit(all_tokens) - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
        (1 - F.col("longer_documents") / F.lit(all_documents)).alias("quantile"))


def truncated_total(curve: DataFrame, limit: int) -> int:
    """Ids left when every document is cut at ``limit``, which need not be a length that occurs."""
    above = curve.where(F.col("n_tokens") > limit).agg(F.sum("documents"), F.sum("tokens")).first()
    fitting = curve.where(F.col("n_tokens") <= limit).agg(F.sum("tokens")).first()
    return (fitting[0] or 0) + limit * (above[0] or 0)


def document_length_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of all documents at every context limit."""
    return length_curve(length_histogram(documents(spark, folder), default_tokenizer()))
