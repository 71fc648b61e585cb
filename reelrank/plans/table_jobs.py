"""Entry points over a folder of raw tables: ``fn(spark, folder) -> DataFrame``.

Each reads the Parquet tables it needs with declared schemas and returns the
lazy result of one operator (or a short composition).  Nothing is collected.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import audit, catalog, content, ranking, reports, split, taste, timeline
from reelrank.session import cut_lineage, work_path, written
from reelrank.sources import tables


def _report(figures: DataFrame, path: str | None) -> None:
    """Write a job's figures to ``path``, or to a new folder below the shared one."""
    figures.write.parquet(path or work_path(figures.sparkSession, "report"))


# ---------------------------------------------------------------- catalogue

def title_year_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.title_year(tables.movies(spark, folder))


def title_article_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.title_article(tables.movies(spark, folder))


def item_catalog_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.item_catalog(tables.movies(spark, folder))


def genre_normalize_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.genre_normalize(tables.movies(spark, folder))


def tag_rollup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tag_rollup(tables.tags(spark, folder))


def item_features_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.item_features(tables.movies(spark, folder), tables.tags(spark, folder))


def keyword_text_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.keyword_text(item_features_from_tables(spark, folder))


def word_frequencies_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.word_frequencies(keyword_text_from_tables(spark, folder))


# ---------------------------------------------------------------- timeline and audits

def interaction_timeline_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.interaction_timeline(tables.ratings(spark, folder), tables.tags(spark, folder))


def null_status_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.null_status_counts(tables.ratings(spark, folder), tables.tags(spark, folder))


def null_tag_rows_from_tables(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """The rows; their number is written to ``report_path``."""
    rows = written(timeline.null_tag_rows(tables.ratings(spark, folder), tables.tags(spark, folder)), "null-tag-rows")
    _report(timeline.null_tag_count(rows), report_path)
    return rows


def duplicate_audit_from_tables(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """The repeated rows; total, distinct and surplus row counts are written to ``report_path``."""
    rows, summary = audit.duplicate_audit(tables.ratings(spark, folder))
    _report(summary, report_path)
    return rows


def input_audit_run_from_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit of all raw tables before training; the rows it counts are written below ``out``."""
    inputs = {"ratings": tables.ratings(spark, folder), "tags": tables.tags(spark, folder),
              "movies": tables.movies(spark, folder)}
    return audit.input_audit(inputs, out or work_path(spark, "input-audit"))


def ratings_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ratings_dedup(tables.ratings(spark, folder))


def temporal_split_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return split.temporal_split(tables.ratings(spark, folder))


def user_horizon_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.user_horizon(audit.clean_history(tables.ratings(spark, folder)))


# ---------------------------------------------------------------- content

def catalogue_size(movies: DataFrame) -> int:
    """N of the IDF formula: the number of catalogue rows (a single scalar)."""
    return movies.count()


def item_document_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return content.item_document(item_features_from_tables(spark, folder))


def item_document_prefixed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return content.item_document_prefixed(item_features_from_tables(spark, folder))


def hashed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed TF-IDF item vectors, checkpointed: ranking and graph plans read them several times."""
    movies = tables.movies(spark, folder)
    docs = content.item_document(catalog.item_features(movies, tables.tags(spark, folder)))
    return cut_lineage(content.item_tfidf_hashed(docs, catalogue_size(movies)))


def item_tfidf_hashed_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hashed_vectors(spark, folder)


def item_tfidf_exact_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    movies = tables.movies(spark, folder)
    docs = content.item_document(catalog.item_features(movies, tables.tags(spark, folder)))
    return content.item_tfidf_exact(docs, catalogue_size(movies))


def raw_token_tfidf_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    movies = tables.movies(spark, folder)
    return content.raw_token_tfidf(movies, tables.tags(spark, folder), catalogue_size(movies))


def user_profile_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    history = audit.clean_history(tables.ratings(spark, folder))
    return content.user_profile(history, hashed_vectors(spark, folder), tables.movies(spark, folder))


# ---------------------------------------------------------------- reports

def user_rating_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_rating_stats(tables.ratings(spark, folder), tables.movies(spark, folder))


def user_tag_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_tag_stats(tables.tags(spark, folder), tables.movies(spark, folder))


def user_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_stats(tables.ratings(spark, folder), tables.tags(spark, folder),
                              tables.movies(spark, folder))


def user_genre_taste_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return taste.user_genre_taste(tables.ratings(spark, folder), tables.movies(spark, folder))


def also_liked_from_tables(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return taste.also_liked(tables.ratings(spark, folder), k)


# ---------------------------------------------------------------- factor model

def als_fit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import factor
    sp = split.temporal_split(tables.ratings(spark, folder))
    _model, predictions = factor.als_fit_predictions(sp, model_path=work_path(spark, "als-fit"))
    return predictions


def tuned_model_path(spark: SparkSession, folder: str) -> str:
    """Where every session finds the tuned models of a table folder.

    The folder that the cluster names for checkpoints outlives a session, unlike the one
    Spark makes in it; the warehouse takes its place where none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root}/factor-models/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _tuned_model(spark: SparkSession, folder: str, path: str | None, force_train: bool):
    from reelrank.operators import factor
    train = split.train_rows(split.temporal_split(tables.ratings(spark, folder)))
    path = path or tuned_model_path(spark, folder)
    model, _trained = factor.load_or_train(spark, path, train, force_train=force_train)
    return model, factor.tuning_metrics(spark, path)


def als_tune_from_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Tune anew on the train split, save the model at ``path`` and return the metrics of all settings."""
    return _tuned_model(spark, folder, path, force_train=True)[1]


def tuning_metrics_from_tables(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The metrics stored with the latest tuned model; tunes only if there is none."""
    return _tuned_model(spark, folder, path, force_train=False)[1]


def model_store_from_tables(spark: SparkSession, folder: str, path: str | None = None,
                            force_train: bool = False) -> DataFrame:
    """The tuned model saved at ``path``, or tuned and saved now: one row on its size."""
    model, _metrics = _tuned_model(spark, folder, path, force_train)
    users, items = model.model.userFactors.count(), model.model.itemFactors.count()
    return spark.createDataFrame([(model.rank, users, items)], "rank int, users bigint, items bigint")


def _model_on_all_ratings(spark: SparkSession, folder: str):
    from reelrank.operators import factor
    history = written(audit.clean_history(tables.ratings(spark, folder)), "history")
    model = factor.fit(history)
    model.save(work_path(spark, "als-all"))
    return model, history


def recommend_subset_from_tables(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    model, _ = _model_on_all_ratings(spark, folder)
    return model.recommend_for_users(tables.rec_requests(spark, folder), n)


def recommend_all_from_tables(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    model, _ = _model_on_all_ratings(spark, folder)
    out = model.recommend_all(10)
    return out if user_id is None else out.where(F.col("user_id") == F.lit(user_id))


def hybrid_recommend_als_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    model, history = _model_on_all_ratings(spark, folder)
    candidates = model.recommend_all(100).select("user_id", "item_id", "score")
    return ranking.hybrid_rank(candidates, history, tables.movies(spark, folder), hashed_vectors(spark, folder))


def user_item_coverage_from_tables(spark: SparkSession, folder: str, lists_path: str | None = None) -> DataFrame:
    """Catalogue coverage of the top 10 by re-ranking setting; the lists are written to ``lists_path``."""
    model, history = _model_on_all_ratings(spark, folder)
    movies = tables.movies(spark, folder)
    candidates = model.recommend_all(100).select("user_id", "item_id", "score")
    parts = written(ranking.hybrid_parts(candidates, history, movies, hashed_vectors(spark, folder)), "hybrid-parts")
    lists_path = lists_path or work_path(spark, "coverage-lists")
    ranking.top_by_setting(parts, ranking.COVERAGE_SETTINGS).write.parquet(lists_path)
    return ranking.item_coverage(spark.read.parquet(lists_path), movies, ranking.COVERAGE_SETTINGS)


# ---------------------------------------------------------------- similarity graph

def term_indexed(vectors: DataFrame) -> DataFrame:
    """Exact-vocabulary vectors with each term replaced by a dense integer feature id."""
    from reelrank.functions.numbering import global_index
    vocab = global_index(vectors.select("term").distinct(), [F.col("term")], "feature")
    return vectors.join(vocab, "term").select("item_id", "feature", "weight")


def similarity_edges_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import similarity
    return similarity.similarity_edges(hashed_vectors(spark, folder))


def similarity_edges_exact_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import similarity
    vectors = term_indexed(item_tfidf_exact_from_tables(spark, folder))
    return similarity.similarity_edges(vectors, feature_col="feature")


def similarity_edges_approx_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import similarity
    return similarity.similarity_edges_approx(hashed_vectors(spark, folder), content.CONTENT_BUCKETS)


def similar_top_n_from_tables(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    from reelrank.operators import similarity
    movies = tables.movies(spark, folder)
    vectors = content.raw_token_tfidf(movies, tables.tags(spark, folder), catalogue_size(movies))
    return similarity.similar_top_n(vectors, movies, n=n)


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The similarity edge table, checkpointed: graph jobs read it many times."""
    return cut_lineage(similarity_edges_from_tables(spark, folder))


def node_metrics_from_tables(spark: SparkSession, folder: str, rounded: bool = True) -> DataFrame:
    from reelrank.operators import graph
    # The edges are read once, so they are summed where they are found and never stored.
    return graph.node_metrics(similarity_edges_from_tables(spark, folder), item_features_from_tables(spark, folder), rounded)


def important_nodes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import graph
    return graph.important_nodes(cut_lineage(node_metrics_from_tables(spark, folder, rounded=False)))


def important_nodes_approx_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import graph
    return graph.important_nodes_approx(cut_lineage(node_metrics_from_tables(spark, folder, rounded=False)))


def communities_from_tables(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """The partition; its modularity is written to ``report_path``."""
    from reelrank.operators import graph
    edges = graph_edges(spark, folder)
    assignment, _q, _rounds = graph.communities(edges)
    _report(graph.modularity(edges, assignment), report_path)
    return assignment


def graph_modularity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    from reelrank.operators import graph
    edges = graph_edges(spark, folder)
    assignment, _q, _rounds = graph.communities(edges)
    return graph.modularity(edges, assignment)
