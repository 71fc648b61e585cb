"""Jobs that write figures or rows beside their result: audits, quarantine, coverage, the model store."""

import pytest

from reelrank import schemas
from reelrank.operators import ranking
from reelrank.plans import io_jobs, table_jobs
from reelrank.session import work_path

# Invented rows: one rating three times over, a null rating, an item outside the catalogue.
RATINGS = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 2, None, 11), (2, 9, 3.0, 12), (2, 9, 3.0, 12)]
MOVIES = [(1, "Quiet Harbor (1995)", "Drama"), (2, "Nameless", None)]
TAGS = [(1, 1, "noir", 20), (3, 2, None, 21)]


@pytest.fixture(scope="module")
def folder(spark):
    path = work_path(spark, "small-tables")
    for name, rows, schema in (("ratings", RATINGS, schemas.RATINGS), ("movies", MOVIES, schemas.MOVIES),
                               ("tags", TAGS, schemas.TAGS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_duplicate_totals(spark, folder):
    report = work_path(spark, "report")
    rows = table_jobs.duplicate_audit_from_tables(spark, folder, report)
    assert sorted(r["occurrences"] for r in rows.collect()) == [2, 3]
    assert tuple(spark.read.parquet(report).first()) == (6, 3, 3)


def test_null_tag_number(spark, folder):
    report = work_path(spark, "report")
    rows = table_jobs.null_tag_rows_from_tables(spark, folder, report)
    assert rows.count() == 4 == spark.read.parquet(report).first()["null_tag_rows"]


def test_input_audit(spark, folder):
    out = work_path(spark, "audit")
    got = {r["table_name"]: tuple(r)[1:] for r in table_jobs.input_audit_run_from_tables(spark, folder, out).collect()}
    assert got == {"ratings": (6, 3, 3, 1, 2), "tags": (2, 2, 0, 1, 0), "movies": (2, 2, 0, 1, 0)}
    assert sorted(r["copies"] for r in spark.read.parquet(f"{out}/repeated/ratings").collect()) == [2, 3]
    assert spark.read.parquet(f"{out}/unknown_items/ratings").count() == 2
    assert spark.read.parquet(f"{out}/nulls/tags").count() == 1


def test_input_audit_of_empty_tables(spark):
    path = work_path(spark, "empty-tables")
    for name, schema in (("ratings", schemas.RATINGS), ("movies", schemas.MOVIES), ("tags", schemas.TAGS)):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    rows = table_jobs.input_audit_run_from_tables(spark, path).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0)] * 3


def test_csv_quarantine_is_written(spark):
    source, bad = work_path(spark, "csv"), work_path(spark, "quarantine")
    lines = ["user_id,item_id,rating,ts", "1,2,3.5,10", "1,2,good,10", "4,5,,"]  # made-up, one line damaged
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(source)
    assert sorted(map(tuple, io_jobs.ratings_csv_ingest(spark, source, bad).collect())) == [(1, 2, 3.5, 10), (4, 5, None, None)]
    assert [r["raw_line"] for r in spark.read.parquet(bad).collect()] == ["1,2,good,10"]


def test_coverage_by_setting(spark):
    parts = spark.createDataFrame([(1, 1, 5.0, 0.0, 0.0, 1.0), (1, 2, 4.9, 1.0, 0.0, 0.98), (2, 1, 3.0, 0.0, 0.0, 1.0)],
                                  "user_id long, item_id long, score double, similarity double, recency double, norm double")
    movies = spark.createDataFrame([(i, "t", "g") for i in range(4)], schemas.MOVIES)
    settings = {"hybrid": (0.6, 0.2, 0.2), "score_only": (1.0, 0.0, 0.0)}
    tops = ranking.top_by_setting(parts, settings, k=1)
    got = {r["setting"]: tuple(r)[1:] for r in ranking.item_coverage(tops, movies, settings).collect()}
    assert got == {"hybrid": (4, 2, 0.5), "score_only": (4, 1, 0.25)}
    assert ranking.item_coverage(tops, movies.limit(0), settings).first()["coverage"] is None
