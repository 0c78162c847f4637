"""Month-by-month views over all of history: the aggregates the monthly reports and trends read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar import schemas
from cinestar.functions import month_start, rounded_mean
from cinestar.functions.ratings import star_total
from cinestar.operators import reports


def with_month(ratings: DataFrame, name: str = "month") -> DataFrame:
    """Add ``name``, the first day of each rating's UTC month (reuses ``rating_month`` when stored)."""
    if "rating_month" in ratings.columns:
        return ratings.withColumn(name, F.col("rating_month"))
    return ratings.withColumn(name, month_start("rating_time"))


def monthly_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``month, movie_id, num_ratings, rating_sum, avg_rating`` per month and clean movie with ratings."""
    stats = reports.per_movie_counts(with_month(ratings), ["month"])
    known = movies.select(F.col("movie_id").cast("long").alias("movie_id"))
    return stats.join(known, "movie_id", "left_semi").select(
        "month",
        "movie_id",
        "num_ratings",
        F.col("rating_sum").cast(schemas.RATING_SUM).alias("rating_sum"),
        rounded_mean("rating_sum", "num_ratings").alias("avg_rating"),
    )


def monthly_genre_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``month, genre, total_ratings``: the genre counts of every month at once."""
    return reports.genre_rating_counts(with_month(ratings), movies, ["month"]).select("month", "genre", "total_ratings")


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """``month, rating_count, distinct_users, distinct_movies, avg_rating`` of all clean ratings."""
    return (
        with_month(ratings)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("user_id").alias("distinct_users"),
            F.countDistinct("movie_id").alias("distinct_movies"),
            star_total().alias("_sum"),
        )
        .select("month", "rating_count", "distinct_users", "distinct_movies", rounded_mean("_sum", "rating_count").alias("avg_rating"))
    )


def rating_value_distribution(ratings: DataFrame) -> DataFrame:
    """``month, rating, rating_count``: how often each stored value was given per month."""
    return with_month(ratings).groupBy("month", "rating").agg(F.count(F.lit(1)).alias("rating_count"))


def month_sequence(spark, first: dt.date, last: dt.date, name: str = "month") -> DataFrame:
    """One row per month from ``first`` through ``last`` (first days); none if ``first`` is later."""
    months = F.when(F.lit(first <= last), F.sequence(F.lit(first), F.lit(max(first, last)), F.expr("interval 1 month")))
    return spark.range(1).select(F.explode(months).alias(name))


def report_month_calendar(
    ratings: DataFrame, movies: DataFrame, first: dt.date, last: dt.date, min_count: int = reports.MIN_COUNT
) -> DataFrame:
    """Every month the scheduled reports cover, with its data volume; empty months have zeros.

    ``month, rating_count`` (all clean ratings, orphans included),
    ``rated_movies`` (clean movies rated) and ``qualifying_movies`` (clean movies
    with at least ``min_count`` ratings that month).
    """
    spark = ratings.sparkSession
    monthly = with_month(ratings).where((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last)))
    volume = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("rating_count"))
    # A row per month and movie, also where the catalog lists an id twice, so rows are counted, not distinct ids.
    known = movies.select(F.col("movie_id").cast("long").alias("movie_id"))
    per_movie = reports.per_movie_counts(monthly, ["month"]).join(known, "movie_id", "left_semi")
    movies_per_month = per_movie.groupBy("month").agg(
        F.count(F.lit(1)).alias("rated_movies"), F.count_if(F.col("num_ratings") >= min_count).alias("qualifying_movies")
    )
    return (
        month_sequence(spark, first, last)
        .join(volume, "month", "left")
        .join(movies_per_month, "month", "left")
        .select(
            "month",
            F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
            F.coalesce("rated_movies", F.lit(0)).cast("long").alias("rated_movies"),
            F.coalesce("qualifying_movies", F.lit(0)).cast("long").alias("qualifying_movies"),
        )
    )


def backlog_months(ratings: DataFrame, movies: DataFrame, through: dt.date) -> DataFrame:
    """``month, rating_count, rated_movies`` of clean ratings of clean movies in months up to ``through``.

    These are the months a scheduled run has already covered; ratings that
    arrive late for them are only picked up by a manual rerun.
    """
    per_movie = reports.movie_rating_stats(with_month(ratings), movies, 1, ["month"]).where(
        F.col("month") <= F.lit(through)
    )
    # Counted per movie id, so a catalog id listed twice is one movie.
    counts = per_movie.select("month", "movie_id", "num_ratings").dropDuplicates(["month", "movie_id"])
    return counts.groupBy("month").agg(
        F.sum("num_ratings").cast("long").alias("rating_count"), F.count(F.lit(1)).alias("rated_movies")
    )


def backfill_movie_reports(stats: DataFrame, k: int = reports.MOVIE_K, min_count: int = reports.MIN_COUNT) -> DataFrame:
    """Best and worst ``k`` movies of every month of ``stats`` (``monthly_movie_stats`` joined to titles).

    ``report_month, report, rank, title, num_ratings, avg_rating``; each list is
    a row_number per month cut at ``k``, which Spark plans as a group limit
    before the shuffle.
    """
    eligible = stats.where(F.col("num_ratings") >= min_count)
    out = None
    for name, desc in ((reports.TOP_MOVIES, True), (reports.LEAST_MOVIES, False)):
        part = reports.ranked_per_group(eligible, ["month"], "avg_rating", "movie_id", k, desc).select(
            F.col("month").alias("report_month"),
            F.lit(name).alias("report"),
            "rank",
            "title",
            "num_ratings",
            "avg_rating",
        )
        out = part if out is None else out.unionByName(part)
    return out


def backfill_genre_reports(counts: DataFrame, k: int = reports.GENRE_K) -> DataFrame:
    """Most and least rated ``k`` genres of every month of ``counts`` (``monthly_genre_trend``)."""
    out = None
    for name, desc in ((reports.TOP_GENRES, True), (reports.LEAST_GENRES, False)):
        part = reports.ranked_per_group(counts, ["month"], "total_ratings", "genre", k, desc).select(
            F.col("month").alias("report_month"), F.lit(name).alias("report"), "rank", "genre", "total_ratings"
        )
        out = part if out is None else out.unionByName(part)
    return out
