"""Hybrid re-ranking of candidate items: year cut-off, recency, normalisation, blend, top k.

The stages are exposed one by one (each is a query of its own) and composed by
``hybrid_rank``, which plans the whole chain for every user at once: candidates
meet their rating times, then their items, then their users, and only narrow rows
are left when a user's largest score is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.functions.timefmt import utc_year
from reelrank.operators import content

RECENCY_DECAY_PER_DAY = 0.003
SECONDS_PER_DAY = 86400.0
# Weights of normalised score, content similarity and recency in the final score.
DEFAULT_WEIGHTS = (0.6, 0.2, 0.2)
DEFAULT_K = 10
RANK_DECIMALS = 9


def user_horizon(history: DataFrame) -> DataFrame:
    """(user_id, latest_ts, horizon_year): each user's latest rating time and its UTC year."""
    latest = history.groupBy("user_id").agg(F.max("ts").alias("latest_ts"))
    return latest.select("user_id", "latest_ts", utc_year(F.col("latest_ts")).alias("horizon_year"))


def item_years(movies: DataFrame) -> DataFrame:
    """(item_id, year) for catalogue items with a known release year."""
    return (movies.select("item_id", text.release_year(F.col("title")).alias("year"))
            .where(F.col("year").isNotNull()))


def year_cutoff(candidates: DataFrame, history: DataFrame, movies: DataFrame,
                horizon: DataFrame | None = None) -> DataFrame:
    """Candidates whose item year is known and at most the user's horizon year + 1."""
    horizon = horizon if horizon is not None else user_horizon(history)
    kept = (candidates.join(item_years(movies), "item_id")
            .join(horizon.select("user_id", "horizon_year"), "user_id")
            .where(F.col("year") <= F.col("horizon_year") + 1))
    return kept.select(*candidates.columns, "year")


def recency_expr(latest_ts, rated_ts):
    return F.coalesce(F.exp(F.lit(-RECENCY_DECAY_PER_DAY) * (latest_ts - rated_ts) / F.lit(SECONDS_PER_DAY)),
                      F.lit(0.0))


def recency_score(kept: DataFrame, history: DataFrame, horizon: DataFrame | None = None) -> DataFrame:
    """One row per (kept candidate, matching history row of the same user and item), with the candidate's columns.

    A candidate the user never rated gives one row with null rated_ts and recency 0.
    """
    horizon = horizon if horizon is not None else user_horizon(history)
    rated = history.select("user_id", "item_id", F.col("ts").alias("rated_ts"))
    # The cut-off left the candidates with their users, so these are joined first.
    j = (kept.join(horizon.select("user_id", "latest_ts"), "user_id")
         .join(rated, ["user_id", "item_id"], "left"))
    return j.select(*kept.columns, "rated_ts",
                    recency_expr(F.col("latest_ts"), F.col("rated_ts")).alias("recency"))


def _normalized(score_col: str, max_col: str):
    return F.when(F.col(max_col) == 0, F.col(score_col)).otherwise(F.col(score_col) / F.abs(F.col(max_col)))


def score_normalize(kept: DataFrame) -> DataFrame:
    """norm = score / |largest kept score of the user| (score itself when that maximum is 0)."""
    topped = kept.where(F.col("user_id").isNotNull()).withColumn("_max", F.max("score").over(Window.partitionBy("user_id")))
    return topped.select("user_id", "item_id", "score", _normalized("score", "_max").alias("norm"))


def blend(norm, similarity, recency, weights=DEFAULT_WEIGHTS):
    w1, w2, w3 = weights
    return F.lit(w1) * norm + F.lit(w2) * similarity + F.lit(w3) * recency


def hybrid_score(rated: DataFrame, similarity: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Every ``recency_score`` row of normalised candidates, with its similarity and the blended final score."""
    j = rated.join(similarity.select("user_id", "item_id", "similarity"), ["user_id", "item_id"])
    return j.select("user_id", "item_id", "score", "norm", "similarity", "recency",
                    blend(F.col("norm"), F.col("similarity"), F.col("recency"), weights).alias("final_score"))


def best_per_pair(scored: DataFrame) -> DataFrame:
    """The highest-final-score row per (user, item), by an explicit arg-max."""
    cols = [c for c in scored.columns if c not in ("user_id", "item_id")]
    best = scored.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct(*cols), F.col("final_score")).alias("_b"))
    return best.select("user_id", "item_id", *[F.col(f"_b.{c}").alias(c) for c in cols])


def top_k(best: DataFrame, k: int = DEFAULT_K, score_col: str = "final_score", rank_col: str = "rank") -> DataFrame:
    """Each user's k best rows by rounded score descending, then item_id; ranks 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which trims each
    partition to k rows per user before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.round(F.col(score_col), RANK_DECIMALS).desc(),
                                              F.col("item_id").asc())
    return best.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def hybrid_parts(candidates: DataFrame, history: DataFrame, movies: DataFrame, vectors: DataFrame) -> DataFrame:
    """The candidates that pass the cut-offs, with what the blend weighs.

    candidates: (user_id, item_id, score); history: (user_id, item_id, rating, ts)
    rows to read profiles, horizons and recency from; vectors: long hashed TF-IDF
    (item_id, bucket, weight).  Returns user_id, item_id, score, similarity, recency, norm.
    """
    # History is reduced once to (user, item): the latest rating time (only the latest
    # rating of a pair can win the arg-max) and the row count (profile weights).
    pairs = history.groupBy("user_id", "item_id").agg(
        F.max("ts").alias("rated_ts"), F.count(F.lit(1)).alias("_rows"))
    coded, buckets, weights = content.coded_items(vectors, movies)
    described = coded.join(item_years(movies), "item_id", "left")
    # History and candidates take their items to their users together, in one small row each.
    # Ratings of unknown items go along: they count for the user's latest time.
    rows = (content.history_and_candidates(pairs, candidates.select("user_id", "item_id", "score"))
            .where(F.col("user_id").isNotNull()).join(described, "item_id", "left"))
    of_user = Window.partitionBy("user_id")
    dated = rows.withColumn("latest_ts", F.max("rated_ts").over(of_user))
    kept = F.col("_candidate") & F.col("codes").isNotNull() & (F.col("year") <= utc_year(F.col("latest_ts")) + 1)
    dated = dated.withColumn("_candidate", F.coalesce(kept, F.lit(False))).drop("year")
    topped = dated.withColumn("_max", F.max(F.when(F.col("_candidate"), F.col("score"))).over(of_user))
    return content.similarity_to_history(topped, buckets, weights).select(
        "user_id", "item_id", "score", "similarity",
        recency_expr(F.col("latest_ts"), F.col("rated_ts")).alias("recency"),
        _normalized("score", "_max").alias("norm"))


def blended_top(parts: DataFrame, k: int = DEFAULT_K, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Each user's k best of ``hybrid_parts`` under the given weights."""
    final_score = blend(F.col("norm"), F.col("similarity"), F.col("recency"), weights)
    ranked = top_k(parts.withColumn("final_score", final_score), k)
    return ranked.select("user_id", "item_id", "score", "similarity", "recency", "final_score",
                         F.col("rank").cast("int").alias("rank"))


def hybrid_rank(candidates: DataFrame, history: DataFrame, movies: DataFrame, vectors: DataFrame,
                k: int = DEFAULT_K, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The whole re-ranking chain for every user in one plan.

    Returns user_id, item_id, score, similarity, recency, final_score, rank.
    """
    return blended_top(hybrid_parts(candidates, history, movies, vectors), k, weights)


#: Weights of score, similarity and recency whose effect on coverage is compared; the first is the rule in use.
COVERAGE_SETTINGS = {
    "hybrid": DEFAULT_WEIGHTS,
    "no_similarity": (0.6, 0.0, 0.2),
    "no_recency": (0.6, 0.2, 0.0),
    "score_only": (1.0, 0.0, 0.0),
}


def top_by_setting(parts: DataFrame, settings: dict[str, tuple], k: int = DEFAULT_K) -> DataFrame:
    """Each user's k best under every setting: (setting, user_id, item_id, final_score, rank)."""
    tops = [blended_top(parts, k, weights).select(F.lit(name).alias("setting"), "user_id", "item_id", "final_score", "rank")
            for name, weights in settings.items()]
    return reduce(DataFrame.unionByName, tops)


def item_coverage(tops: DataFrame, movies: DataFrame, settings: dict[str, tuple]) -> DataFrame:
    """Share of the catalogue that anybody's list holds, one row a setting; null for an empty catalogue."""
    items = movies.count()
    names = movies.sparkSession.createDataFrame([(name,) for name in settings], "setting string")
    found = tops.groupBy("setting").agg(F.count_distinct("item_id").alias("recommended_items"))
    return names.join(found, "setting", "left").select(
        "setting", F.lit(items).cast("long").alias("catalogue_items"),
        F.coalesce("recommended_items", F.lit(0)).alias("recommended_items"),
        (F.coalesce("recommended_items", F.lit(0)) / F.lit(items or None).cast("double")).alias("coverage"))


def recommendation_sort(recs: DataFrame, sort_by: str = "final_score", limit: int | None = 10) -> DataFrame:
    """Per user, rows ordered by ``sort_by`` descending then item_id, cut to ``limit`` (None = all)."""
    if sort_by not in ("final_score", "score", "similarity"):
        raise ValueError(f"sort_by must be final_score, score or similarity, not {sort_by!r}")
    w = Window.partitionBy("user_id").orderBy(F.col(sort_by).desc(), F.col("item_id").asc())
    out = recs.withColumn("position", F.row_number().over(w))
    if limit is not None:
        out = out.where(F.col("position") <= limit)
    return out.select("user_id", "item_id", "score", "similarity", "final_score",
                      F.col("position").cast("int").alias("position"))
