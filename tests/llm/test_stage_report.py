"""The report on pipeline stages, recounted from made-up documents."""

from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm import stage_report, token_records
from reelrank.llm.token_cache import TokenCache, default_tokenizer

# Made-up rows: a null source, a null and an empty text, a repeated row.
ROWS = [(1, "one two", "en", "web"), (2, None, "en", "web"), (3, "drei vier fünf", "de", None), (4, "", "de", None),
        (5, "five", "en", "books"), (5, "five", "en", "books"), (None, "six seven", None, "web")]
SCHEMA = "doc_id bigint, text string, lang string, source string"


def figures(rows):
    cache, docs, tokens = TokenCache(default_tokenizer()), Counter(), Counter()
    for (_, _, *key), ids in zip(rows, cache.encode(row[1] for row in rows)):
        docs[tuple(key)] += 1
        tokens[tuple(key)] += len(ids)
    return docs, tokens


def test_report_follows_documents_through_the_stages(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    stages = [("drop books", lambda spark, docs, folder: docs.where("source IS NULL OR source <> 'books'")),
              ("twice", lambda spark, docs, folder: docs.union(docs.where("doc_id = 1"))),
              ("records", lambda spark, docs, folder: token_records.token_summary(docs))]
    kept = [row for row in ROWS if row[3] != "books"]
    tables = [figures(rows) for rows in (ROWS, kept, [*kept, ROWS[0]], [*kept, ROWS[0]])]
    expected = {(no, stage, *key, tables[no - 1][0][key], tables[no][0][key], tables[no - 1][1][key], tables[no][1][key])
                for no, stage in enumerate(("drop books", "twice", "records"), 1) for key in tables[0][0]}
    got = [tuple(row) for row in stage_report.language_report(spark, str(tmp_path), stages).collect()]
    assert len(got) == len(expected) == 12 and set(got) == expected


def test_no_documents_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA).withColumn("n_tokens", F.lit(1))
    assert stage_report.stage_report([("documents", none), ("stage", none)]).isEmpty()
