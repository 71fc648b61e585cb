"""Physical-plan properties of the ranking chain and the scans."""

import re

from pyspark.sql import functions as F

from reelrank.functions.numbering import number_within_groups
from reelrank.operators import audit, catalog, content, ranking
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_chain_has_no_row_udf_or_cartesian_product(spark):
    ratings, movies, tags, candidates = fixtures.frames(spark)
    docs = content.item_document(catalog.item_features(movies, tags))
    vectors = content.item_tfidf_hashed(docs, 6)
    plan = _plan(ranking.hybrid_rank(candidates, audit.clean_history(ratings), movies, vectors))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_a_group_limit(spark):
    ratings, movies, tags, candidates = fixtures.frames(spark)
    best = candidates.withColumnRenamed("score", "final_score")
    assert "WindowGroupLimit" in _plan(ranking.top_k(best, 3))


def test_slices_of_a_heavy_user_are_dealt_to_several_tasks(spark):
    ratings = fixtures.frames(spark)[0]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_within_groups(ratings.where("ts IS NOT NULL"), ["user_id"], [F.col("ts"), F.col("item_id")], F.col("ts"))
        assert re.search(r"Exchange hashpartitioning\(user_id#\d+L?, _slice#\d+L?", _plan(numbered))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_profile_entries_are_not_shuffled(spark):
    ratings, movies, tags, _ = fixtures.frames(spark)
    vectors = content.item_tfidf_hashed(content.item_document(catalog.item_features(movies, tags)), 6)
    profile = content.user_profile(audit.clean_history(ratings), vectors.localCheckpoint(), movies)
    above = _plan(profile).split("Generate inline")[0]
    assert "Exchange" not in above


def test_history_and_candidates_travel_to_their_users_together(spark):
    ratings, movies, tags, candidates = fixtures.frames(spark)
    vectors = content.item_tfidf_hashed(content.item_document(catalog.item_features(movies, tags)), 6).localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ranking.hybrid_parts(candidates, audit.clean_history(ratings), movies, vectors))
        assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+L?, \d+\)", plan)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_similarity_does_not_depend_on_batches(spark):
    vectors = spark.createDataFrame([(1, 0, 3.0), (1, 1, 4.0), (2, 1, 2.0), (3, 2, 1.0)], "item_id long, bucket int, weight double")
    items = spark.range(1, 5).withColumnRenamed("id", "item_id")  # item 4 has no vector
    history = spark.createDataFrame([(7, 1, 4.0, 1), (7, 2, 3.0, 2), (7, 2, 5.0, 3), (7, 9, 5.0, 4), (8, 3, 1.0, 1), (None, 1, 1.0, 1)],
                                    "user_id long, item_id long, rating double, ts long")
    candidates = spark.createDataFrame(
        [(7, 1, 0.5), (7, 1, 0.7), (7, 2, 1.0), (7, 3, 1.0), (7, 4, 1.0), (7, 9, 1.0), (8, 3, 1.0), (9, 1, 1.0), (None, 1, 1.0)],
        "user_id long, item_id long, score double")
    # User 7's profile points to (3, 8, 0).
    both, second = 41 / (5 * 73 ** 0.5), 8 / 73 ** 0.5
    expected = {(7, 1, 0.5): both, (7, 1, 0.7): both, (7, 2, 1.0): second, (7, 3, 1.0): 0.0, (7, 4, 1.0): 0.0,
                (8, 3, 1.0): 1.0, (9, 1, 1.0): 0.0, (None, 1, 1.0): 0.0}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in ("1", "3", "10000"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            found = content.content_similarity(candidates, history, vectors, items).collect()
            assert len(found) == len(expected)
            assert all(abs(r.similarity - expected[r.user_id, r.item_id, r.score]) < 1e-12 for r in found)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_scoring_steps_carry_the_score_and_agree_with_the_whole_chain(spark):
    ratings, movies, tags, candidates = fixtures.frames(spark)
    vectors = content.item_tfidf_hashed(content.item_document(catalog.item_features(movies, tags)), 6).localCheckpoint()
    history = audit.clean_history(ratings)
    kept = ranking.year_cutoff(candidates, history, movies)
    rated = ranking.recency_score(ranking.score_normalize(kept), history)
    similarity = content.content_similarity(kept.select("user_id", "item_id"), history, vectors, movies)
    best = ranking.top_k(ranking.best_per_pair(ranking.hybrid_score(rated, similarity)))
    columns = ["user_id", "rank", "item_id", "score", "similarity", "recency", "final_score"]
    steps = best.select(*columns).orderBy("user_id", "rank").collect()
    whole = ranking.hybrid_rank(candidates, history, movies, vectors).select(*columns).orderBy("user_id", "rank").collect()
    assert len(steps) == len(whole) > 0
    assert all(abs((a or 0) - (b or 0)) < 1e-9 for x, y in zip(steps, whole) for a, b in zip(x, y))


def test_numbering_shuffles_rows_once(spark):
    rows = spark.range(40).select((F.col("id") % 4).alias("g"), "id", F.lit("wide").alias("payload"))
    plan = _plan(number_within_groups(rows, ["g"], [F.col("id")], F.col("id"), size_col="n"))
    assert len(re.findall(r"Exchange hashpartitioning\(g#\d+L?, _slice#\d+L?, \d+\), REPARTITION", plan)) == 1
    assert "SortMergeJoin" not in plan
