"""Golden cases on small invented tables: cleaning, the re-ranking chain, evaluation, stats."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import audit, catalog, content, ranking
from tests import fixtures


@pytest.fixture(scope="module")
def tables(spark):
    return fixtures.frames(spark)


def _by_item(df, *cols):
    return {r["item_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_item_features(tables):
    _, movies, tags, _ = tables
    got = _by_item(catalog.item_features(movies, tags), "title", "year", "genres", "tag")
    assert got[1] == ("The Quiet Harbor", 1995, "crime drama", "noir slow burn")
    assert got[2] == ("Quiet Harbor", 1995, "crime drama", "noir")
    assert got[3] == ("An Odd Orbit", 2001, "sci-fi", "")
    assert got[4] == ("Nameless", None, "(no genres listed)", "")
    assert got[5] == ("Lune, La (Moon, The)", 2002, "drama sci-fi", "")
    assert got[6] == ("Far Future", 2010, "", "")


def test_title_rules_edge_cases(spark):
    rows = [(1, "Station (1984) (2003)"), (2, "Orbit (99)"), (3, "Echo 1948"), (4, "Harbor, the (2000)"),
            (5, "Harbor, The (2000) "), (6, "Say \"Hi\", Joe (2001)")]
    df = spark.createDataFrame(rows, "item_id long, title string").withColumn("genres", F.lit(None).cast("string"))
    ty = _by_item(catalog.title_year(df), "title", "year")
    assert ty[1] == ("Station", 1984)
    assert ty[2] == ("Orbit (99)", None)
    assert ty[3] == ("Echo 1948", None)
    art = _by_item(catalog.title_article(df), "title")
    assert art[4] == ("Harbor, the",)
    assert art[5] == ("Harbor, The ",)
    assert art[6] == ("Say \"Hi\", Joe",)


def test_genre_rules(spark):
    rows = [(1, "Drama|Drama"), (2, "b||a"), (3, ""), (4, None), (5, "Thriller | Drama")]
    got = _by_item(catalog.genre_normalize(spark.createDataFrame(rows, "item_id long, genres string")), "genres")
    assert got == {1: ("drama drama",), 2: (" a b",), 3: ("",), 4: ("",), 5: ("drama thriller",)}


def _chain(tables, history):
    ratings, movies, tags, candidates = tables
    docs = content.item_document(catalog.item_features(movies, tags))
    vectors = content.item_tfidf_hashed(docs, movies.count())
    return ranking.hybrid_rank(candidates, history, movies, vectors)


def test_hybrid_rank_golden(tables):
    ratings = tables[0]
    got = _by_item(_chain(tables, audit.clean_history(ratings)), "recency", "similarity", "final_score", "rank")
    assert set(got) == {1, 3, 5}
    expected = {1: (0.740818, 0.812918, 0.910747, 1), 3: (1.0, 0.513869, 0.752774, 2), 5: (0.0, 0.103713, 0.320743, 3)}
    for item, (rec, sim, fin, rank) in expected.items():
        assert got[item][0] == pytest.approx(rec, abs=1e-6)
        assert got[item][1] == pytest.approx(sim, abs=1e-6)
        assert got[item][2] == pytest.approx(fin, abs=1e-6)
        assert got[item][3] == rank
