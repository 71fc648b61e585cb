"""The whole jobs: preprocess, train-rank-evaluate, graph export, stream recommend, dashboard report.

Each takes the input folder of raw tables and an output folder, writes its
tables there as Parquet and returns its main result read back.  Intermediate
results that are read many times are checkpointed to the session's checkpoint
folder, which also cuts their lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import audit, catalog, content, evaluation, factor, graph, ranking, reports, similarity
from reelrank.operators import split as splitting
from reelrank.operators import timeline
from reelrank.session import cut_lineage, work_path
from reelrank.plans.table_jobs import tuned_model_path
from reelrank.sources import exports, tables, versions
from reelrank.streaming import catalogue, landing, rating_stream, recommend, sources, trends

CANDIDATES_PER_USER = 100
TOP_K = 10
#: The jobs of a table folder end when they have read what is there.
AVAILABLE_NOW = {"availableNow": True}


def _write(df: DataFrame, path: str, overwrite: bool = True) -> None:
    df.write.mode("overwrite" if overwrite else "ignore").parquet(path)


def preprocess_run(spark: SparkSession, folder: str, out: str, overwrite: bool = False) -> DataFrame:
    """Clean the raw tables: write the interaction timeline, the catalogue with links and the item features.

    Existing outputs are left alone unless ``overwrite``.
    """
    ratings, tags_, movies = tables.ratings(spark, folder), tables.tags(spark, folder), tables.movies(spark, folder)
    _write(timeline.interaction_timeline(ratings, tags_), os.path.join(out, "interaction_timeline"), overwrite)
    _write(catalog.item_catalog(movies), os.path.join(out, "item_catalog"), overwrite)
    _write(catalog.item_features(movies, tags_), os.path.join(out, "item_features"), overwrite)
    return spark.read.parquet(os.path.join(out, "item_features"))


def item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    movies = tables.movies(spark, folder)
    docs = content.item_document(catalog.item_features(movies, tables.tags(spark, folder)))
    return cut_lineage(content.item_tfidf_hashed(docs, movies.count()))


def train_rank_evaluate_run(spark: SparkSession, folder: str, out: str, force_train: bool = False,
                            tune_grid: bool = True, user_buckets: int | None = 64,
                            model_path: str | None = None) -> DataFrame:
    """De-duplicate and split ratings, tune or load the model, re-rank its candidates for every
    held-out user with train history only, export per-user results and measure precision at 10.

    Models and their tuning metrics are kept at ``model_path`` (default ``out``/model)."""
    movies = tables.movies(spark, folder)
    split = cut_lineage(splitting.temporal_split(tables.ratings(spark, folder)))
    train, test = splitting.train_rows(split), splitting.test_rows(split)
    model, _trained = factor.load_or_train(spark, model_path or os.path.join(out, "model"), train,
                                           force_train=force_train, tune_grid=tune_grid)
    candidates = model.recommend_for_users(test.select("user_id"), CANDIDATES_PER_USER)
    vectors = item_vectors(spark, folder)
    top = ranking.hybrid_rank(candidates.select("user_id", "item_id", "score"), train, movies, vectors, k=TOP_K)
    top = cut_lineage(top)
    exports.export_per_user(top, os.path.join(out, "recommendations"), user_buckets)
    exports.export_per_user(test, os.path.join(out, "held_out"), user_buckets)
    per_user = evaluation.precision_at_k(test, top, TOP_K)
    per_user = per_user.select("user_id", F.col("precision").alias("precision_at_10"))
    _write(per_user, os.path.join(out, "precision_at_10"))
    result = spark.read.parquet(os.path.join(out, "precision_at_10"))
    _write(evaluation.mean_precision(result, "precision_at_10"), os.path.join(out, "mean_precision"))
    return result


def graph_keyword_export_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write every item pair above the similarity threshold as an edge list, and each item's keyword text."""
    edges = similarity.similarity_edges(item_vectors(spark, folder))
    _write(edges, os.path.join(out, "similarity_edges"))
    features = catalog.item_features(tables.movies(spark, folder), tables.tags(spark, folder))
    _write(catalog.keyword_text(features), os.path.join(out, "keyword_text"))
    return spark.read.parquet(os.path.join(out, "similarity_edges"))


def dashboard_report_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """User statistics, keyword frequencies, node metrics with importance, and communities with modularity."""
    ratings, tags_, movies = tables.ratings(spark, folder), tables.tags(spark, folder), tables.movies(spark, folder)
    _write(reports.user_stats(ratings, tags_, movies), os.path.join(out, "user_stats"))
    features = cut_lineage(catalog.item_features(movies, tags_))
    _write(reports.word_frequencies(catalog.keyword_text(features)), os.path.join(out, "word_frequencies"))
    edges = cut_lineage(similarity.similarity_edges(item_vectors(spark, folder)))
    metrics = cut_lineage(graph.node_metrics(edges, features))
    flags = graph.important_nodes(graph.node_metrics(edges, features, rounded=False))
    _write(metrics.join(flags, "item_id"), os.path.join(out, "node_metrics"))
    assignment, q, rounds = graph.communities(edges)
    _write(assignment, os.path.join(out, "communities"))
    _write(graph.modularity(edges, assignment).withColumn("rounds", F.lit(rounds)), os.path.join(out, "modularity"))
    return spark.read.parquet(os.path.join(out, "user_stats"))


def stream_recommend_run(spark: SparkSession, folder: str, out: str, model_path: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Stream the rating feed; for each batch recommend ten items from the saved model to its users.

    By default a batch starts every ten seconds until the stream is stopped; with the
    trigger ``{"availableNow": True}`` the job ends when it has read what is there.
    The model at ``model_path`` (default ``out``/model) is loaded, or fitted on the
    de-duplicated ratings and saved when missing.  Returns the log read back.
    """
    model_path = model_path or os.path.join(out, "model")
    history = audit.clean_history(tables.ratings(spark, folder))
    model, _trained = factor.load_or_train(spark, model_path, history, tune_grid=False)
    feed = sources.table_stream(spark, tables.table_path(folder, "rating_feed"), schemas.RATING_FEED)
    recommend.start_stream_recommend(feed, model.recommend_for_users, tables.movies(spark, folder), out,
                                     trigger).awaitTermination()
    return recommend.read_log(spark, os.path.join(out, recommend.LOG))


def model_refresh_run(spark: SparkSession, folder: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Add the streamed ratings to the stored ones, refit the factor model and recommend for the stream's users.

    ``out`` keeps the stream's events, the combined training ratings and every model; the new
    model becomes the current one only when it is saved completely.  Returns ten items for
    each user whose streamed ratings were usable; ``newcomer`` marks those without stored ones.
    """
    feed = sources.table_stream(spark, tables.table_path(folder, "rating_feed"), schemas.RATING_FEED)
    events = os.path.join(out, "events")
    rating_stream.start_rating_stream(feed, events, os.path.join(out, "quarantine"), os.path.join(out, "_checkpoint"),
                                      trigger).awaitTermination()
    columns = ["user_id", "item_id", "rating", "ts"]
    stored = tables.ratings(spark, folder).select(columns).dropna()
    added = rating_stream.read_events(spark, events).select(
        "user_id", "item_id", F.col("rating").cast("double").alias("rating"), "ts").dropna()

    def save_training(path: str) -> None:
        stored.unionByName(added).distinct().write.parquet(path)

    training = spark.read.parquet(versions.save_version(spark, os.path.join(out, "training_ratings"), save_training))
    model = factor.fit(training)
    factor.store(spark, os.path.join(out, "model"), model)
    known = stored.select("user_id").distinct().withColumn("stored", F.lit(True))
    best = model.recommend_for_users(added, TOP_K).join(known, "user_id", "left").select(
        "user_id", "rank", "item_id", "score", F.col("stored").isNull().alias("newcomer"))
    _write(best, os.path.join(out, "recommendations"))
    return spark.read.parquet(os.path.join(out, "recommendations"))


def catalog_refresh_run(spark: SparkSession, folder: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Bring the catalogue up to each movie's latest message and rebuild the item features from it.

    The first run starts from the table ``movies``, later ones from the catalogue that the last
    one stored in ``out``.  Catalogue and features become current together.
    """
    feed = sources.table_stream(spark, tables.table_path(folder, "movie_feed"), schemas.MOVIE_FEED)
    catalogue.start_updates(feed, out, trigger).awaitTermination()
    root = os.path.join(out, "catalogue")
    last = versions.current(spark, root)
    movies = spark.read.parquet(os.path.join(last, "movies")) if last else tables.movies(spark, folder)

    def save(path: str) -> None:
        catalogue.refreshed(movies, catalogue.read_updates(spark, out)).write.parquet(os.path.join(path, "movies"))
        fresh = spark.read.parquet(os.path.join(path, "movies"))
        catalog.item_features(fresh, tables.tags(spark, folder)).write.parquet(os.path.join(path, "item_features"))

    return spark.read.parquet(os.path.join(versions.save_version(spark, root, save), "movies"))


def trending_run(spark: SparkSession, folder: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Stream the rating feed and keep each day's ten items rated by the most users, late ratings included."""
    feed = sources.table_stream(spark, tables.table_path(folder, "rating_feed"), schemas.RATING_FEED)
    rating_stream.start_rating_stream(
        feed, os.path.join(out, "events"), os.path.join(out, "quarantine"), os.path.join(out, "_checkpoint"), trigger,
        lambda events, batch_id: trends.update_trends(events, batch_id, out)).awaitTermination()
    return trends.read_trends(spark, out, tables.movies(spark, folder))


def rating_landing_run(spark: SparkSession, landing_folder: str, out: str, trigger: dict | None = None) -> DataFrame:
    """Take the rating files of a landing folder into the stored history; returns the history."""
    landing.start_landing(spark, landing_folder, out, trigger).awaitTermination()
    return landing.read_history(spark, out)


# ---------------------------------------------------------------- entry points over a table folder

def preprocess_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return preprocess_run(spark, folder, work_path(spark, "preprocess"))


def train_rank_evaluate_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return train_rank_evaluate_run(spark, folder, work_path(spark, "train-rank-evaluate"),
                                   model_path=tuned_model_path(spark, folder))


def graph_keyword_export_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return graph_keyword_export_run(spark, folder, work_path(spark, "graph-export"))


def dashboard_report_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard_report_run(spark, folder, work_path(spark, "dashboard"))


def stream_recommend_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stream_recommend_run(spark, folder, work_path(spark, "stream-recommend"), trigger=AVAILABLE_NOW)


def model_refresh_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return model_refresh_run(spark, folder, work_path(spark, "model-refresh"), AVAILABLE_NOW)


def catalog_refresh_run_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_refresh_run(spark, folder, work_path(spark, "catalog-refresh"), AVAILABLE_NOW)


def trending_items_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trending_run(spark, folder, work_path(spark, "trending"), AVAILABLE_NOW)
