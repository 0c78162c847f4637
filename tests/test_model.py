from pyspark.sql import functions as F

from cinestar.operators import clean, model
from tests.fixture_data import ratings_df


def test_dense_ids_are_one_to_n(spark):
    for parts in (1, 3, 11):
        base = spark.range(0, 5000, numPartitions=parts).select(F.col("id").alias("x"))
        ids = model.with_dense_id(base, "rid")
        stats = ids.agg(F.min("rid"), F.max("rid"), F.count("*"), F.countDistinct("rid")).first()
        assert tuple(stats) == (1, 5000, 5000, 5000)


def test_fact_keeps_every_clean_row(spark):
    ratings = clean.clean_ratings(ratings_df(spark, partitions=4))
    fact = model.fact_ratings(ratings)
    assert fact.count() == ratings.count() == 39
    assert sorted(r.rating_id for r in fact.collect()) == list(range(1, 40))


def test_genre_tokens_positions(spark):
    movies = spark.createDataFrame([(1, "a|b||a"), (2, ""), (3, None)], "movie_id bigint, genres string")
    got = [tuple(r) for r in model.movie_genre_tokens(movies).orderBy("movie_id", "position").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, ""), (1, 4, "a")]
