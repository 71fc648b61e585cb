"""How far the sources of each language differ in their words, and by which words.

Each task folds whole documents into stripes: a table from a term to the documents and
occurrences that each source gives it.  A table that has grown large is handed on and begun
anew.  Spark brings the stripes of a term together and adds them up, so that a frequent term
costs one short row a task however often it occurs.  The merged stripes then give all
divergences directly: each one holds a term's count in every source, so tasks compare all
sources of a language on their own terms and hand on sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import documents, stored

#: Sources of a term, over all terms, that one task keeps before it hands them on.
CELLS = 400_000
#: Added to every count, so that no source gives a term probability zero.
PRIOR = 5
#: Terms compared at a time.
TERMS = 2_048
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
STRIPE = pa.schema([("lang", pa.string()), ("term", pa.string()), ("cells", pa.list_(pa.struct(
    [("source", pa.string()), ("documents", pa.int64()), ("n", pa.int64())])))])


def term_stripes(docs: DataFrame) -> DataFrame:
    """(lang, term, documents, sources, n): each term's documents, and its occurrences in each source.

    Terms are runs of letters: A-Z in lower case, and every character beyond ASCII.
    """

    def rows(stripes: dict) -> pa.RecordBatch:
        langs, terms = zip(*stripes)
        cells = [[{"source": s, "documents": d, "n": n} for s, (d, n) in stripe.items()] for stripe in stripes.values()]
        return pa.RecordBatch.from_arrays(
            [pa.array(langs), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(cells, STRIPE.field("cells").type)], schema=STRIPE)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, cells = defaultdict(dict), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
                for term, n in Counter(text.translate(LETTERS).split()).items():
                    stripe = stripes[lang, term]
                    cells += source not in stripe
                    before = stripe.get(source, (0, 0))
                    stripe[source] = before[0] + 1, before[1] + n
                if cells >= CELLS:
                    yield rows(stripes)
                    stripes, cells = defaultdict(dict), 0
        if stripes:
            yield rows(stripes)

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    partial = texts.mapInArrow(fold, "lang string, term string, cells array<struct<source:string,documents:bigint,n:bigint>>")
    cells = partial.repartition("lang", "term").select("lang", "term", F.inline("cells")) \
        .groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
    return cells.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("cells")
    ).select("lang", "term", "documents", F.col("cells.source").alias("sources"), "cells.n")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / total), exactly, for counts up to total below 2**53."""
    whole, rest = np.divmod(counts, total)
    for _ in range(3):  # a thousand at a time, so that nothing overflows
        more, rest = np.divmod(rest * 1_000, total)
        whole = whole * 1_000 + more
    return whole + 1


def divergences(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source within its language.

    A term counts if at least ``min_documents`` documents of its language hold it.  Its share
    in a source is in billionths, smoothed and rounded down.  Part ``pair`` compares a source
    with each other one (item): the sum of the differences of all shares.  Part ``term`` lists
    the terms that a source uses more than its language does, at most ``top_terms`` by
    difference.  Ranks run from the largest value, ties by the bytes of the item.

    Null text, language and source are empty strings.  Repeated rows are documents of their
    own.  A source without terms is compared like any other; a single source has no pairs.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    stripes = stored(term_stripes(docs).where(F.col("documents") >= min_documents), "term-stripes")
    used = stripes.select("lang", F.inline(F.arrays_zip("sources", "n"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("n").alias("n"))
    kinds = stripes.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = stored(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kinds, "lang", "left")
                    .fillna(0, ["n", "terms"]), "source-totals")
    # One number a source, while the result holds the square of their number: small whenever the result can be stored.
    totals = {lang: part.sort_values("source").reset_index() for lang, part in groups.toPandas().groupby("lang")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                sources = totals[lang].source
                places = {source: i for i, source in enumerate(sources)}
                size = totals[lang].n.to_numpy() + PRIOR * totals[lang].terms.to_numpy()
                whole = totals[lang].n.sum() + PRIOR * totals[lang].terms[0]
                apart = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                for at in range(0, len(part), TERMS):
                    rows = part.iloc[at : at + TERMS].sort_values("term")
                    counts = np.zeros((len(rows), len(sources)), np.int64)
                    for i, (names, n) in enumerate(zip(rows.sources, rows.n)):
                        counts[i, [places[source] for source in names]] = n
                    own, common = shares(counts + PRIOR, size), shares(counts.sum(axis=1) + PRIOR, whole)
                    for i in range(len(sources)):
                        apart[i] += np.abs(own - own[:, i : i + 1]).sum(axis=0)
                    more = np.where(counts > 0, own - common[:, None], 0)
                    for source, gain in zip(sources, more.T):
                        best = np.argsort(-gain, kind="stable")[:top_terms]
                        best = best[gain[best] > 0]
                        yield pd.DataFrame({"lang": lang, "source": source, "part": "term",
                                            "item": rows.term.to_numpy()[best], "value": gain[best]})
        for lang, apart in sums.items():
            sources = totals[lang].source.to_numpy()
            for i, source in enumerate(sources):
                yield pd.DataFrame({"lang": lang, "source": source, "part": "pair", "item": sources, "value": apart[i]})

    found = stripes.select("lang", "term", "sources", "n").mapInPandas(
        compare, "lang string, source string, part string, item string, value bigint")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    rows = found.unionByName(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value")))
    rows = rows.where((F.col("part") == "term") | (F.col("source") != F.col("item")))
    summed = rows.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents: terms in 30 documents or more, 50 terms a source."""
    return divergences(documents(spark, folder))
