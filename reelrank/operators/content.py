"""Content features: item documents, TF-IDF weights, user profiles and cosine similarity.

Vectors are kept in long form, one row per (item, feature) with a weight.  This
is what the hashed recipe, the exact-vocabulary recipe and the raw-token recipe
share: only the tokenizer and the token-to-feature step differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators import catalog

CONTENT_BUCKETS = 100
RAW_TOKEN_BUCKETS = 262_144


# ---------------------------------------------------------------- documents

def item_document(features: DataFrame) -> DataFrame:
    """title, genres, tag and year joined by single spaces; a null part is '' but keeps its separator."""
    parts = [F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("genres"), F.lit("")),
             F.coalesce(F.col("tag"), F.lit("")), F.coalesce(F.col("year").cast("string"), F.lit(""))]
    return features.select("item_id", F.concat_ws(" ", *parts).alias("document"))


def _prefixed(field: Column, prefix: str) -> Column:
    return F.array_join(F.transform(F.split(F.coalesce(field, F.lit("")), " "),
                                    lambda w: F.concat(F.lit(prefix), w)), " ")


def item_document_prefixed(features: DataFrame) -> DataFrame:
    """Variant in which every genre word is 'genres_<w>' and every tag word 'tag_<w>'."""
    parts = [F.coalesce(F.col("title"), F.lit("")), _prefixed(F.col("genres"), "genres_"),
             _prefixed(F.col("tag"), "tag_"), F.coalesce(F.col("year").cast("string"), F.lit(""))]
    return features.select("item_id", F.concat_ws(" ", *parts).alias("document"))


# ---------------------------------------------------------------- tokenizers

def hashed_tokens(documents: DataFrame) -> DataFrame:
    """(item_id, token): lower-case, split at every single white-space character.

    Empty tokens between separators or at the start are kept and trailing ones
    dropped, which is how MLlib's Tokenizer splits.
    """
    lowered = F.regexp_replace(F.lower("document"), r"\s+\z", "")
    tokens = F.when(lowered == "", F.array().cast("array<string>")).otherwise(F.split(lowered, r"\s"))
    return documents.select("item_id", F.explode(tokens).alias("token"))


def exact_tokens(documents: DataFrame) -> DataFrame:
    """(item_id, token): lower-case, split on runs of white space, empty tokens dropped."""
    return (documents.select("item_id", F.explode(F.split(F.lower("document"), r"\s+")).alias("token"))
            .where(F.col("token") != ""))


def raw_tokens(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """(item_id, token) of the raw-token recipe: raw genre pieces, then every raw tag word.

    Genres split on '|' without trimming or lower-casing (none for null genres);
    each non-null tag split on single spaces; an item without tags adds one ''.
    """
    genre_tokens = (movies.where(F.col("genres").isNotNull())
                    .select("item_id", F.explode(F.split("genres", r"\|")).alias("token")))
    known = tags.where(F.col("tag").isNotNull()).join(movies.select("item_id"), "item_id", "left_semi")
    tag_tokens = known.select("item_id", F.explode(F.split("tag", " ")).alias("token"))
    untagged = (movies.select("item_id").join(known.select("item_id"), "item_id", "left_anti")
                .select("item_id", F.lit("").alias("token")))
    return genre_tokens.unionByName(tag_tokens).unionByName(untagged)


# ---------------------------------------------------------------- TF-IDF

def with_buckets(terms: DataFrame, num_buckets: int) -> DataFrame:
    """``terms`` with ``feature``, the HashingTF bucket of each ``token``."""
    hashing = HashingTF(inputCol="_words", outputCol="_vector", numFeatures=num_buckets)
    hashed = hashing.transform(terms.withColumn("_words", F.array("token")))
    return hashed.select(*terms.columns, F.unwrap_udt("_vector")["indices"][0].alias("feature"))


def term_frequencies(tokens: DataFrame, num_buckets: int | None) -> DataFrame:
    """(item_id, feature, tf).  With ``num_buckets`` the feature is the HashingTF bucket, else the term."""
    tf = tokens.groupBy("item_id", "token").agg(F.count(F.lit(1)).alias("tf"))
    if num_buckets is None:
        return tf.withColumnRenamed("token", "feature")
    return with_buckets(tf, num_buckets).groupBy("item_id", "feature").agg(F.sum("tf").alias("tf"))


def tfidf(tokens: DataFrame, num_items: int, num_buckets: int | None) -> DataFrame:
    """(item_id, feature, weight) with weight = tf * ln((N + 1) / (df + 1))."""
    tf = term_frequencies(tokens, num_buckets)
    df_ = tf.groupBy("feature").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("feature", F.log((F.lit(num_items) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    return tf.join(idf, "feature").select("item_id", "feature", (F.col("tf") * F.col("idf")).alias("weight"))


def item_tfidf_hashed(documents: DataFrame, num_items: int, num_buckets: int = CONTENT_BUCKETS) -> DataFrame:
    v = tfidf(hashed_tokens(documents), num_items, num_buckets)
    return v.select("item_id", F.col("feature").cast("int").alias("bucket"), "weight")


def item_tfidf_exact(documents: DataFrame, num_items: int) -> DataFrame:
    v = tfidf(exact_tokens(documents), num_items, None)
    return v.select("item_id", F.col("feature").alias("term"), "weight")


def raw_token_tfidf(movies: DataFrame, tags: DataFrame, num_items: int,
                    num_buckets: int = RAW_TOKEN_BUCKETS) -> DataFrame:
    v = tfidf(raw_tokens(movies, tags), num_items, num_buckets)
    return v.select("item_id", F.col("feature").cast("int").alias("bucket"), "weight")


# ---------------------------------------------------------------- profiles and similarity

def user_profile(history: DataFrame, vectors: DataFrame, items: DataFrame) -> DataFrame:
    """(user_id, bucket, weight): unweighted mean of the vectors of the user's history rows.

    Only rows whose item is in the catalogue count; re-ratings count once per row.
    """
    pairs = history.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_rows"))
    return profile_from_pairs(pairs, vectors, items)


def item_entries(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """(item_id, buckets, weights) of every catalogue item: its vector's non-empty buckets as two arrays.

    The arrays are null for an item whose document yields no token.
    """
    entries = F.sort_array(F.collect_list(F.struct("bucket", F.col("weight").cast("double").alias("weight"))))
    sparse = vectors.groupBy("item_id").agg(entries.alias("_e")).select(
        "item_id", F.col("_e.bucket").alias("buckets"), F.col("_e.weight").alias("weights"))
    return items.select("item_id").distinct().join(sparse, "item_id", "left")


def profile_from_pairs(pairs: DataFrame, vectors: DataFrame, items: DataFrame) -> DataFrame:
    """User profiles from history pre-aggregated to (user_id, item_id, _rows).

    An item's vector travels to its users as one small row.  It is expanded only where
    all of a user's rows have met, so the expanded rows are never shuffled.
    """
    rows = (pairs.where(F.col("user_id").isNotNull()).select("user_id", "item_id", "_rows")
            .join(item_entries(vectors, items), "item_id")
            .select("user_id", "_rows", "buckets", "weights").repartition("user_id"))
    # A null bucket with weight 1 counts the user's rows.
    no_bucket, one = F.array(F.lit(None).cast("int")), F.array(F.lit(1.0))
    entries = F.arrays_zip(F.concat(no_bucket, F.coalesce("buckets", F.array().cast("array<int>"))).alias("bucket"),
                           F.concat(one, F.coalesce("weights", F.array().cast("array<double>"))).alias("weight"))
    summed = (rows.select("user_id", "_rows", F.inline(entries).alias("bucket", "weight"))
              .groupBy("user_id", "bucket").agg(F.sum(F.col("weight") * F.col("_rows")).alias("_sum")))
    total = F.max(F.when(F.col("bucket").isNull(), F.col("_sum"))).over(Window.partitionBy("user_id"))
    return (summed.withColumn("_total", total).where(F.col("bucket").isNotNull())
            .select("user_id", "bucket", (F.col("_sum") / F.col("_total")).alias("weight")))


# ---------------------------------------------------------------- similarity of candidates and profiles

def coded_items(vectors: DataFrame, items: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(item_id, codes) of every catalogue item, and the bucket and the weight that each code stands for.

    A weight is a term count times its bucket's inverse frequency, so entries repeat all over the
    catalogue: a short number for each keeps the vectors small on their way to the users.
    The codes are null for an item whose document yields no token.
    """
    entries = vectors.select("item_id", "bucket", F.col("weight").cast("double").alias("weight"))
    book = entries.select("bucket", "weight").distinct().toPandas().sort_values(["bucket", "weight"], ignore_index=True)
    code = "smallint" if len(book) < 1 << 15 else "int"
    known = items.sparkSession.createDataFrame(
        list(zip(book["bucket"].tolist(), book["weight"].tolist(), range(len(book)))), "bucket int, weight double, code int")
    coded = (entries.join(F.broadcast(known), ["bucket", "weight"]).groupBy("item_id")
             .agg(F.sort_array(F.collect_list(F.col("code").cast(code))).alias("codes")))
    return (items.select("item_id").distinct().join(coded, "item_id", "left"),
            book["bucket"].to_numpy(np.int64), book["weight"].to_numpy(np.float64))


def history_and_candidates(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``pairs`` (user_id, item_id, _rows, ...) and ``candidates`` as one table, so that both travel together.

    ``_candidate`` marks the candidates.  ``_rows`` is null where no history row is to be counted:
    on candidates that the user never rated, and on all but one of those that repeat a pair.
    """
    copy = F.row_number().over(Window.partitionBy("user_id", "item_id").orderBy("user_id"))
    met = pairs.join(candidates.withColumn("_copy", copy), ["user_id", "item_id"], "full_outer")
    return (met.withColumn("_rows", F.when(F.coalesce("_copy", F.lit(1)) == 1, F.col("_rows")).cast("int"))
            .withColumn("_candidate", F.col("_copy").isNotNull()).drop("_copy"))


def _similarity_kernel(buckets: np.ndarray, weights: np.ndarray):
    """Rows sorted by user, history first: the candidates with their cosine to the sum of the user's history.

    Only the open user's term counts are kept between batches.  They are whole numbers, so the
    result does not depend on where a batch ends.
    """
    size, width = len(buckets), int(buckets.max(initial=0)) + 1

    def kernel(batches):
        last, open_counts = None, np.zeros(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            users, codes = batch.column("user_id"), batch.column("codes")
            ids, named = users.fill_null(0).to_numpy(), users.is_valid().to_numpy(zero_copy_only=False)
            new = np.ones(len(ids), dtype=bool)
            new[1:] = (ids[1:] != ids[:-1]) | (named[1:] != named[:-1])
            new[0] = last != (ids[0], named[0])
            if new[0]:
                open_counts = np.zeros(size)
            user = np.cumsum(new) - new[0]
            last = (ids[-1], named[-1])

            row = np.repeat(np.arange(len(ids)), pc.list_value_length(codes).fill_null(0).to_numpy())
            code = codes.flatten().to_numpy().astype(np.int64)
            candidate = batch.column("_candidate").to_numpy(zero_copy_only=False)
            rated = ~candidate[row]
            keys, at = np.unique(user[row[rated]] * size + code[rated], return_inverse=True)
            counts = np.bincount(at, batch.column("_rows").fill_null(0).to_numpy()[row[rated]], len(keys))
            of, term = keys // size, keys % size
            open_counts[term[of == 0]] += counts[of == 0]
            sums = np.bincount(of * width + buckets[term], counts * weights[term], (user[-1] + 1) * width).reshape(-1, width)
            sums[0] = np.bincount(buckets, open_counts * weights, width)
            if user[-1] > 0:
                open_counts = np.zeros(size)
                open_counts[term[of == user[-1]]] = counts[of == user[-1]]

            dots = np.bincount(row, sums[user[row], buckets[code]] * weights[code], len(ids))
            norms = np.sqrt(np.bincount(row, weights[code] ** 2, len(ids))) * np.sqrt((sums ** 2).sum(axis=1))[user]
            similarity = np.divide(dots, norms, out=np.zeros(len(ids)), where=norms != 0)
            kept = batch.drop_columns(["_rows", "_candidate", "codes"]).append_column("similarity", pa.array(similarity))
            yield kept.filter(pa.array(candidate))
    return kernel


def similarity_to_history(rows: DataFrame, buckets: np.ndarray, weights: np.ndarray) -> DataFrame:
    """The candidates among ``rows``, with ``similarity``, the cosine to the user's profile.

    rows: those of ``history_and_candidates`` with their item's ``codes``, dealt by user.  A rated
    candidate is doubled here, where its user's rows have met, so that a profile is complete before
    its first candidate comes up.
    """
    roles = F.array_compact(F.array(F.when(F.col("_rows").isNotNull(), F.lit(False)),
                                    F.when(F.col("_candidate"), F.lit(True))))
    carried = [c for c in rows.columns if c != "_candidate"]
    ordered = rows.select(*carried, F.explode(roles).alias("_candidate")).sortWithinPartitions("user_id", "_candidate")
    kept = [f for f in rows.schema.fields if f.name not in ("_rows", "_candidate", "codes")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["similarity double"])
    return ordered.mapInArrow(_similarity_kernel(buckets, weights), schema)


def content_similarity(candidates: DataFrame, history: DataFrame, vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Candidates on catalogue items, with the cosine of the user's profile over ``history`` and the item's vector.

    The profile is that of ``user_profile``, up to a factor that no cosine shows.  An item whose
    document yields no token has a zero vector and similarity 0.
    """
    coded, buckets, weights = coded_items(vectors, items)
    known = history.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    pairs = known.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = history_and_candidates(pairs, candidates).join(coded, "item_id").repartition("user_id")
    return similarity_to_history(rows, buckets, weights).select(*candidates.columns, "similarity")


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

ITEM_DOCUMENT_SQL = r"""
SELECT item_id, concat_ws(' ', COALESCE(title, ''), COALESCE(genres, ''), COALESCE(tag, ''),
                          COALESCE(CAST(year AS VARCHAR), '')) AS document
FROM (""" + catalog.ITEM_FEATURES_SQL + r""") f
"""

ITEM_DOCUMENT_PREFIXED_SQL = r"""
SELECT item_id, concat_ws(' ', COALESCE(title, ''),
       array_to_string(list_transform(string_split(COALESCE(genres, ''), ' '), lambda w: 'genres_' || w), ' '),
       array_to_string(list_transform(string_split(COALESCE(tag, ''), ' '), lambda w: 'tag_' || w), ' '),
       COALESCE(CAST(year AS VARCHAR), '')) AS document
FROM (""" + catalog.ITEM_FEATURES_SQL + r""") f
"""

ITEM_TFIDF_EXACT_SQL = r"""
WITH t AS (SELECT item_id, unnest(regexp_split_to_array(lower(document), '\s+')) AS term
           FROM (""" + ITEM_DOCUMENT_SQL + r""") d),
tf AS (SELECT item_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY item_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM movies)
SELECT tf.item_id, tf.term, tf.tf * ln((n.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term) CROSS JOIN n
"""
