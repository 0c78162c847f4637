import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinestar.operators import clean, model, quality, reports
from tests.fixture_data import MOVIES, movies_df, ratings_df

MARCH = (dt.date(2003, 3, 1), dt.date(2003, 4, 1))


@pytest.fixture(scope="module")
def layers(spark):
    movies = clean.clean_movies(movies_df(spark))
    ratings = clean.clean_ratings(ratings_df(spark, partitions=3))
    return movies, ratings


def test_clean_counts(spark, layers):
    movies, ratings = layers
    assert movies.count() == 7
    assert ratings.count() == 39
    assert model.dim_user(ratings).count() == 9
    assert model.dim_date(ratings).count() == 5
    titles = {r.movie_id: r.title for r in movies.collect()}
    assert titles[1] == "Alpha, The (1994)"


def test_dim_date_row(layers):
    _, ratings = layers
    row = model.dim_date(ratings).where(F.col("date") == F.lit(dt.date(2003, 3, 1))).first()
    assert tuple(row)[1:] == (20030301, 2003, 3, "March    ", "Q1", "Saturday ", True)


def test_reporting_master(layers):
    movies, ratings = layers
    master = model.reporting_master(model.fact_ratings(ratings), movies)
    assert master.count() == 34
    years = {r.movie_id: r.release_year for r in master.select("movie_id", "release_year").distinct().collect()}
    assert [m for m, y in years.items() if y is None] == [5]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_march_reports_in_order(layers):
    movies, ratings = layers
    window = reports.in_window(ratings, *MARCH)
    out = reports.window_reports(window, movies)
    m = ("title", "num_ratings", "avg_rating")
    g = ("genre", "total_ratings")
    d = Decimal
    assert _rows(out[reports.TOP_MOVIES], m) == [
        ("Alpha, The (1994)", 8, d("4.13")),
        ("Twin (1990)", 5, d("3.00")),
        ("Twin (1990)", 5, d("3.00")),
        ("No Genre (2000)", 5, d("2.00")),
        ('Say "Hi"', 5, d("0.50")),
    ]
    assert _rows(out[reports.LEAST_MOVIES], m) == [
        ('Say "Hi"', 5, d("0.50")),
        ("No Genre (2000)", 5, d("2.00")),
        ("Twin (1990)", 5, d("3.00")),
        ("Twin (1990)", 5, d("3.00")),
        ("Alpha, The (1994)", 8, d("4.13")),
    ]
    assert _rows(out[reports.TOP_GENRES], g) == [("Drama", 18), ("Crime", 8), ("(none)", 5), ("Action", 5), ("Comedy", 4)]
    assert _rows(out[reports.LEAST_GENRES], g) == [("Comedy", 4), ("(none)", 5), ("Action", 5), ("Crime", 8), ("Drama", 18)]


def test_february_is_empty(layers):
    movies, ratings = layers
    window = reports.in_window(ratings, dt.date(2003, 2, 1), dt.date(2003, 3, 1))
    assert all(df.count() == 0 for df in reports.window_reports(window, movies).values())


def test_pre_aggregated_genres_equal_naive(layers):
    movies, ratings = layers
    got = {tuple(r) for r in reports.genre_rating_counts(ratings, movies).collect()}
    tokens = movies.select(F.col("movie_id").cast("long").alias("mid"), F.explode(F.split("genres", "[|]", -1)).alias("genre"))
    naive = (
        ratings.join(tokens, ratings.movie_id.cast("long") == tokens.mid)
        .where(F.col("genre").isNotNull())
        .groupBy("genre")
        .count()
    )
    assert got == {tuple(r) for r in naive.collect()}


def test_results_do_not_depend_on_partitioning(spark):
    movies = clean.clean_movies(movies_df(spark))
    one = clean.clean_ratings(ratings_df(spark, partitions=1))
    many = clean.clean_ratings(ratings_df(spark, partitions=7))
    for a, b in zip(reports.window_reports(one, movies).values(), reports.window_reports(many, movies).values()):
        assert a.collect() == b.collect()


def test_threshold_is_a_parameter(layers):
    movies, ratings = layers
    stats = reports.movie_rating_stats(reports.in_window(ratings, *MARCH), movies, min_count=6)
    assert [r.movie_id for r in stats.collect()] == [1]


def test_duplicate_movie_id_fails(spark):
    staged = movies_df(spark, [(1, "A", "x"), (1, "B", "y"), (2, None, "z")])
    with pytest.raises(quality.KeyViolationError):
        quality.require_key(clean.clean_movies(staged), ["movie_id"], "clean_movies")
    audit = clean.rejected_movies(staged).collect()
    assert sorted(r.reason for r in audit) == ["duplicate_movie_id", "duplicate_movie_id", "null_title"]


def test_null_user_breaks_user_key(spark):
    staged = ratings_df(spark, [(None, 1, Decimal("4.0"), 1), (2, 1, Decimal("4.0"), 1)])
    users = model.dim_user(clean.clean_ratings(staged))
    with pytest.raises(quality.KeyViolationError):
        quality.require_key(users, ["user_id"], "dim_user")


def test_rejected_ratings_account_for_every_row(spark):
    staged = ratings_df(spark)
    rejected = clean.rejected_ratings(staged)
    assert rejected.count() + clean.clean_ratings(staged).count() == staged.count()
    assert sorted(r.reason for r in rejected.collect()) == [
        "null_rating", "null_timestamp", "rating_out_of_range", "rating_out_of_range",
    ]


def test_top_movies_per_genre_lists_a_movie_once(layers):
    movies, ratings = layers
    out = reports.top_movies_per_genre(reports.in_window(ratings, *MARCH), movies).collect()
    drama = [r.movie_id for r in out if r.genre == "Drama"]
    assert drama == [1, 3]


def test_repeated_movie_ids_fail_or_count_once(spark, tmp_path):
    from cinestar import jobs
    from cinestar.operators.quality import KeyViolationError

    ratings_df(spark).write.parquet(str(tmp_path / "ratings.parquet"))
    movies_df(spark, MOVIES + [(1, "Alpha, again (1994)", "Crime")]).write.parquet(str(tmp_path / "movies.parquet"))
    for job in (jobs.top_10_movies_by_avg_rating, jobs.genre_rating_counts, jobs.reporting_master, jobs.movie_rating_stats):
        with pytest.raises(KeyViolationError):
            job(spark, str(tmp_path)).count()
    stats = jobs.monthly_movie_stats(spark, str(tmp_path))
    assert stats.count() == stats.select("month", "movie_id").distinct().count() > 0


def test_sums_beyond_a_hundred_billion(spark):
    from cinestar.functions import rounded_mean
    from cinestar.functions.ratings import star_total

    total = spark.range(1).selectExpr("explode(array_repeat(cast(99999999999.5 as decimal(12,1)), 4)) as rating").agg(star_total().alias("sum"))
    assert total.select(rounded_mean("sum", F.lit(10**11))).first()[0] == Decimal("4.00")
