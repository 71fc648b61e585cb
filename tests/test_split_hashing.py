"""Skew-safe numbering, the chronological split and term hashing."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.functions.numbering import global_index, number_within_groups
from reelrank.operators import content
from tests.helpers import sf_dir


def test_sliced_numbering_equals_window(spark):
    ratings = spark.read.parquet(f"{sf_dir('sf0.01')}/ratings.parquet").where("ts IS NOT NULL AND rating IS NOT NULL")
    rows = ratings.dropDuplicates()
    order = [F.col("ts"), F.col("item_id"), F.col("rating")]
    sliced = number_within_groups(rows, ["user_id"], order, F.col("ts"), out_col="pos", rows_per_slice=7)
    w = Window.partitionBy("user_id").orderBy(*order)
    plain = rows.withColumn("expected", F.row_number().over(w) - 1)
    joined = sliced.join(plain, ["user_id", "item_id", "rating", "ts"])
    assert joined.count() == rows.count()
    assert joined.where(F.col("pos") != F.col("expected")).count() == 0


def test_bucket_matches_mllib(spark):
    # Made-up terms of varied byte lengths and scripts.
    terms = ["", "a", "ab", "abc", "abcd", "drama", "sci-fi", "amélie", "夜の港", "дорога", "🎬 film"]
    df = spark.createDataFrame([(t,) for t in terms], "token string")
    mine = {r["token"]: r["feature"] for r in content.with_buckets(df, 100).collect()}
    tf = HashingTF(inputCol="words", outputCol="v", numFeatures=100)
    for t in terms:
        vec = tf.transform(spark.createDataFrame([([t],)], "words array<string>")).first()["v"]
        assert list(vec.indices) == [mine[t]]


def test_global_index_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(x,) for x in [5, 3, 9, 1, 7]], "x long").repartition(3)
    got = [(r["x"], r["idx"]) for r in global_index(df, [F.col("x").desc()]).collect()]
    assert sorted(got, key=lambda p: p[1]) == [(9, 0), (7, 1), (5, 2), (3, 3), (1, 4)]
