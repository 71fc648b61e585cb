"""CSV, messages, per-user export and the rating stream on small made-up inputs."""

import os
import tempfile

import pytest

from reelrank import schemas
from reelrank.sources import csv_io


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_roundtrip_keeps_odd_titles(spark, scratch):
    # Made-up titles with quotes, commas, blanks, line breaks and other scripts.
    rows = [(1, 'Say "Hi", Joe (2001)', "Drama"), (2, "  padded  ", ""), (3, "夜の港, Ángel", None),
            (4, "two\nlines", "A|B")]
    df = spark.createDataFrame(rows, schemas.MOVIES)
    path = os.path.join(scratch, "movies")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, schemas.MOVIES)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_export_modes(spark, scratch):
    path = os.path.join(scratch, "catalog")
    first = spark.createDataFrame([(1, "A", 2000, "x")], "item_id long, title string, year int, link string")
    second = spark.createDataFrame([(2, "B", None, "y")], first.schema)
    assert csv_io.csv_export(first, path, "ignore").collect() == first.collect()
    assert csv_io.csv_export(second, path, "ignore").collect() == first.collect()
    assert csv_io.csv_export(second, path, "overwrite", single_file=True).collect() == second.collect()


def test_ratings_ingest_quarantines_bad_lines(spark, scratch):
    path = os.path.join(scratch, "ratings")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        # Made-up export with a null rating, a repeated row and one corrupt line.
        fh.write("user_id,item_id,rating,ts\n1,2,3.5,100\n1,2,3.5,100\n1,3,,101\nx,4,2.0,102\n")
    clean, bad = csv_io.read_csv_with_quarantine(spark, path, schemas.RATINGS)
    assert sorted(clean.collect()) == sorted([(1, 2, 3.5, 100), (1, 2, 3.5, 100), (1, 3, None, 101)])
    assert [r["raw_line"] for r in bad.collect()] == ["x,4,2.0,102"]


def _feed_file(spark, folder, n, rows):
    df = spark.createDataFrame(rows, schemas.RATING_FEED)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{n}"))
