"""Cleaning of the staged catalog and ratings, and audits of what cleaning drops."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.functions import epoch_to_time

# Valid star values, both ends inclusive. Off-grid values such as 2.7 pass.
MIN_RATING = Decimal("0.5")
MAX_RATING = Decimal("5.0")


def clean_movies(staged: DataFrame) -> DataFrame:
    """Movies with a non-NULL id and title; the title loses leading and trailing spaces only.

    Tabs, line breaks and inner spaces stay; a title of only spaces becomes ''.
    Genres are untouched. Nothing is deduplicated: the movie key is checked by
    ``quality.require_key`` before anything is published.
    """
    return staged.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()).select(
        "movie_id", F.trim(F.col("title")).alias("title"), "genres"
    )


def _valid_rating() -> F.Column:
    return F.col("rating").between(F.lit(MIN_RATING), F.lit(MAX_RATING))


def clean_ratings(staged: DataFrame) -> DataFrame:
    """Ratings with a non-NULL in-range rating and a non-NULL time, epoch converted to a timestamp.

    Repeated rows, unknown movies, future dates and NULL ids are all kept.
    """
    return staged.where(
        F.col("rating").isNotNull() & _valid_rating() & F.col("rating_timestamp").isNotNull()
    ).select("user_id", "movie_id", "rating", epoch_to_time("rating_timestamp").alias("rating_time"))


def rejected_ratings(staged: DataFrame) -> DataFrame:
    """Staged ratings that ``clean_ratings`` drops, each with the first rule it breaks.

    ``reason`` is 'null_rating', 'rating_out_of_range' or 'null_timestamp'. With
    ``clean_ratings`` it accounts for every input row exactly once.
    """
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~_valid_rating(), F.lit("rating_out_of_range"))
        .when(F.col("rating_timestamp").isNull(), F.lit("null_timestamp"))
    )
    return (
        staged.select("user_id", "movie_id", "rating", "rating_timestamp", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def rejected_movies(staged: DataFrame) -> DataFrame:
    """Staged movie rows that cleaning drops or that would break the movie key.

    ``reason`` is 'null_movie_id', else 'null_title', else 'duplicate_movie_id'
    for every titled row whose id another titled row shares. Key counts come from
    a grouped count joined back on the id, not a window, so a hot id is counted
    with partial aggregation and the join can be split by skew handling.
    """
    titled = staged.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
    shared = titled.groupBy("movie_id").count().where(F.col("count") > 1).select("movie_id")
    duplicates = titled.join(shared, "movie_id", "left_semi").select(
        "movie_id", "title", "genres", F.lit("duplicate_movie_id").alias("reason")
    )
    dropped = staged.where(F.col("movie_id").isNull() | F.col("title").isNull()).select(
        "movie_id",
        "title",
        "genres",
        F.when(F.col("movie_id").isNull(), F.lit("null_movie_id")).otherwise(F.lit("null_title")).alias("reason"),
    )
    return dropped.unionByName(duplicates)
