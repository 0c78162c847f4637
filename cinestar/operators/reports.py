"""The four window reports and the aggregates behind them.

Plan shape for one window: pruned scan of the window's months, filter on the
exact bounds, per-movie partial and final aggregate (one shuffle of at most one
row per movie per map task, so a hot movie costs nothing extra), join of that
small aggregate to the catalog, then a distributed top-k. Genre counts reuse the
same per-movie counts: counts are joined to the movies' genre tokens and summed,
instead of exploding every rating.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar import schemas
from cinestar.functions import genre_tokens, rounded_mean
from cinestar.functions.ratings import epoch_seconds, star_total, time_bounds
from cinestar.session import stored

TOP_MOVIES = "top_10_movies_by_avg_rating"
LEAST_MOVIES = "least_10_movies_by_avg_rating"
TOP_GENRES = "top_5_genres_by_ratings"
LEAST_GENRES = "least_5_genres_by_ratings"
# The standard reports, in the order they run and are delivered.
REPORT_NAMES = (TOP_MOVIES, LEAST_MOVIES, TOP_GENRES, LEAST_GENRES)
MOVIE_REPORTS = (TOP_MOVIES, LEAST_MOVIES)
GENRE_REPORTS = (TOP_GENRES, LEAST_GENRES)

MOVIE_K = 10
GENRE_K = 5
MIN_COUNT = 5


def in_window(ratings: DataFrame, start, end, time_col: str = "rating_time") -> DataFrame:
    """Rows with ``start <= time < end``, bounds at 00:00 UTC of the given dates.

    When the rows carry the storage column ``rating_month`` (a month-partitioned
    table), the month range is filtered too, so only the months the window
    overlaps are opened; the exact bounds still apply for mid-month windows.
    """
    lo, hi = time_bounds(start, end)
    cond = (F.col(time_col) >= F.lit(lo)) & (F.col(time_col) < F.lit(hi))
    if "rating_month" in ratings.columns:
        first_month = dt.date(lo.year, lo.month, 1)
        cond = cond & (F.col("rating_month") >= F.lit(first_month)) & (F.col("rating_month") < F.lit(hi.date()))
    return ratings.where(cond)


def staged_in_window(staged: DataFrame, start, end) -> DataFrame:
    """The same window on staged ratings, stated on the raw epoch column so Parquet skips row groups."""
    lo, hi = epoch_seconds(time_bounds(start, end)[0]), epoch_seconds(time_bounds(start, end)[1])
    return staged.where((F.col("rating_timestamp") >= F.lit(lo)) & (F.col("rating_timestamp") < F.lit(hi)))


def _catalog(movies: DataFrame) -> DataFrame:
    return movies.select(F.col("movie_id").cast("long").alias("movie_id"), "title", "genres")


def per_movie_counts(ratings: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``[group...,] movie_id (bigint), num_ratings, rating_sum`` over ratings with a movie id."""
    keys = list(group or []) + ["movie_id"]
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("num_ratings"), star_total().alias("rating_sum"))
        .withColumn("movie_id", F.col("movie_id").cast("long"))
    )


def movie_rating_stats(
    ratings: DataFrame, movies: DataFrame, min_count: int = MIN_COUNT, group: list[str] | None = None
) -> DataFrame:
    """Per movie (and per ``group`` key, e.g. month): ``movie_id, title, num_ratings, rating_sum, avg_rating``.

    ``ratings`` are clean ratings already cut to the window; only movies of
    ``movies`` (the clean catalog, one row per id) count. Movies with fewer than
    ``min_count`` ratings are dropped.
    """
    return stats_of_counts(per_movie_counts(ratings, group), movies, min_count, group)


def stats_of_counts(
    counts: DataFrame, movies: DataFrame, min_count: int = MIN_COUNT, group: list[str] | None = None
) -> DataFrame:
    """``movie_rating_stats`` from the result of ``per_movie_counts``."""
    if min_count > 1:
        counts = counts.where(F.col("num_ratings") >= min_count)
    joined = counts.join(_catalog(movies).select("movie_id", "title"), "movie_id")
    cols = list(group or []) + ["movie_id", "title", "num_ratings"]
    return joined.select(*cols, F.col("rating_sum").cast(schemas.RATING_SUM).alias("rating_sum"), rounded_mean("rating_sum", "num_ratings").alias("avg_rating"))


def genre_rating_counts(ratings: DataFrame, movies: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``[group...,] genre, total_ratings``: each rating counts once per genre token of its movie.

    Per-movie counts are aggregated first and then multiplied out over the
    movie's tokens, which gives the same sums as exploding every rating.
    """
    return genres_of_counts(per_movie_counts(ratings, group), movies, group)


def genres_of_counts(counts: DataFrame, movies: DataFrame, group: list[str] | None = None) -> DataFrame:
    """``genre_rating_counts`` from the result of ``per_movie_counts``."""
    keys = list(group or [])
    counts = counts.select(*keys, "movie_id", "num_ratings")
    tokens = _catalog(movies).select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))
    return (
        counts.join(tokens, "movie_id")
        .groupBy(*keys, "genre")
        .agg(F.sum("num_ratings").cast("long").alias("total_ratings"))
    )


def _order(metric: str, key: str, descending: bool) -> list[Column]:
    # Ties are broken on the key so results are repeatable; any order of tied
    # rows is a valid answer.
    return [F.col(metric).desc() if descending else F.col(metric).asc(), F.col(key).asc()]


def ranked(df: DataFrame, metric: str, key: str, k: int, descending: bool) -> DataFrame:
    """The top (or bottom) ``k`` rows by ``metric`` with ``rank`` 1..k (a distributed take-ordered)."""
    order = _order(metric, key, descending)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_per_group(df: DataFrame, group: list[str], metric: str, key: str, k: int, descending: bool) -> DataFrame:
    """Top (or bottom) ``k`` rows per group with ``rank``; planned as a per-partition group limit."""
    w = Window.partitionBy(*group).orderBy(*_order(metric, key, descending))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def movie_report(stats: DataFrame, descending: bool, k: int = MOVIE_K) -> DataFrame:
    """``rank, title, num_ratings, avg_rating`` of the best (or worst) ``k`` movies of ``stats``."""
    return ranked(stats, "avg_rating", "movie_id", k, descending).select("rank", "title", "num_ratings", "avg_rating")


def genre_report(counts: DataFrame, descending: bool, k: int = GENRE_K) -> DataFrame:
    """``rank, genre, total_ratings`` of the most (or least) rated ``k`` genres."""
    return ranked(counts, "total_ratings", "genre", k, descending).select("rank", "genre", "total_ratings")


def top_movies(ratings: DataFrame, movies: DataFrame, k: int = MOVIE_K, min_count: int = MIN_COUNT) -> DataFrame:
    return movie_report(movie_rating_stats(ratings, movies, min_count), True, k)


def least_movies(ratings: DataFrame, movies: DataFrame, k: int = MOVIE_K, min_count: int = MIN_COUNT) -> DataFrame:
    return movie_report(movie_rating_stats(ratings, movies, min_count), False, k)


def top_genres(ratings: DataFrame, movies: DataFrame, k: int = GENRE_K) -> DataFrame:
    return genre_report(genre_rating_counts(ratings, movies), True, k)


def least_genres(ratings: DataFrame, movies: DataFrame, k: int = GENRE_K) -> DataFrame:
    return genre_report(genre_rating_counts(ratings, movies), False, k)


def as_report_rows(report: str, df: DataFrame) -> DataFrame:
    """A movie or genre report in the common ``report, rank, label, num_ratings, avg_rating`` shape."""
    if "title" in df.columns:
        return df.select(
            F.lit(report).alias("report"), "rank", F.col("title").alias("label"), "num_ratings", "avg_rating"
        )
    return df.select(
        F.lit(report).alias("report"),
        "rank",
        F.col("genre").alias("label"),
        F.col("total_ratings").alias("num_ratings"),
        F.lit(None).cast(schemas.MEAN).alias("avg_rating"),
    )


def window_reports(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The four standard reports over window-cut clean ratings, by report name.

    All four read the same stored counts per movie, so the ratings are scanned once.
    """
    per_movie = stored(per_movie_counts(ratings), "movie-counts")
    stats = stats_of_counts(per_movie, movies, MIN_COUNT)
    counts = genres_of_counts(per_movie, movies)
    return {
        TOP_MOVIES: movie_report(stats, True),
        LEAST_MOVIES: movie_report(stats, False),
        TOP_GENRES: genre_report(counts, True),
        LEAST_GENRES: genre_report(counts, False),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as one ``report, rank, label, num_ratings, avg_rating`` frame."""
    out = None
    for name in REPORT_NAMES:
        rows = as_report_rows(name, reports[name])
        out = rows if out is None else out.unionByName(rows)
    return out


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = MOVIE_K, min_count: int = MIN_COUNT
) -> DataFrame:
    """For each genre token, the ``k`` best-rated qualifying movies carrying it.

    ``genre, rank, movie_id, title, num_ratings, avg_rating``; a token repeated
    within one movie lists that movie once.
    """
    stats = movie_rating_stats(ratings, movies, min_count)
    tokens = (
        _catalog(movies).select("movie_id", F.explode(genre_tokens("genres")).alias("genre")).distinct()
    )
    per_genre = stats.join(tokens, "movie_id")
    return ranked_per_group(per_genre, ["genre"], "avg_rating", "movie_id", k, True).select(
        "genre", "rank", "movie_id", "title", "num_ratings", "avg_rating"
    )
