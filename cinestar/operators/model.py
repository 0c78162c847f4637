"""The star schema: movie, user and date dimensions, the rating fact and the flat reporting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.functions import (
    date_id,
    day_name,
    is_weekend,
    month_name,
    month_start,
    quarter_label,
    release_year,
)

# monotonically_increasing_id puts the partition index in the upper 31 bits and
# the row's position within the partition in the lower 33.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def dim_movie(clean_movies: DataFrame) -> DataFrame:
    """Every clean movie, rated or not."""
    return clean_movies.select("movie_id", "title", "genres")


def dim_user(clean_ratings: DataFrame) -> DataFrame:
    """Distinct users with at least one clean rating. A NULL user_id is a key violation."""
    return clean_ratings.select("user_id").distinct()


def dim_date(clean_ratings: DataFrame) -> DataFrame:
    """Distinct UTC dates on which clean ratings were made, with calendar attributes.

    Only observed dates: no calendar gaps are filled.
    """
    dates = clean_ratings.select(F.to_date("rating_time").alias("date")).distinct()
    return dates.select(
        "date",
        date_id("date").alias("date_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        month_name("date").alias("month_name"),
        quarter_label("date").alias("quarter"),
        day_name("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
    )


def with_dense_id(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a dense surrogate id 1..N, each value once, without a global sort.

    Each row's position within its input partition comes from
    ``monotonically_increasing_id``; a tiny table of per-partition row counts
    (one row per input split) gives each partition its offset by a running sum,
    and is broadcast back. No task ever sees more than its own split, so a hot
    month, movie or group of repeated rows cannot pile onto one task.

    ``df`` must be a deterministic scan (a stored table, possibly filtered), so
    the counting pass and the numbering pass see the same rows in the same
    partitions, also when a lost task is recomputed.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.select(part.alias("_part")).groupBy("_part").count()
    # Bounded by the number of input partitions, so safe to broadcast.
    offsets = counts.select(
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    ident = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    return numbered.select(ident.cast("long").alias(name), *[F.col(c) for c in df.columns])


def fact_ratings(clean_ratings: DataFrame) -> DataFrame:
    """One row per clean rating, repeats kept, with a dense ``rating_id`` 1..N.

    Movies are not consulted: unknown and NULL movie ids stay in the fact.
    """
    return with_dense_id(
        clean_ratings.select("user_id", "movie_id", "rating", "rating_time"), "rating_id"
    )


def with_rating_month(df: DataFrame, time_col: str = "rating_time") -> DataFrame:
    """Add the storage column ``rating_month``: the first day of the rating's UTC month."""
    return df.withColumn("rating_month", month_start(time_col))


def reporting_master(fact: DataFrame, movies: DataFrame) -> DataFrame:
    """Every fact rating of a known movie joined to its title and genres, plus ``release_year``.

    NULL and unknown movie ids drop out (inner join). The join is left to the
    planner: a broadcast when the catalog is small by runtime statistics, else a
    sort-merge join whose skewed partitions (a hot movie) adaptive execution
    splits.
    """
    movies = movies.select(
        F.col("movie_id").alias("_dim_movie_id"), "title", "genres", release_year("title").alias("release_year")
    )
    joined = fact.join(movies, fact["movie_id"].cast("long") == F.col("_dim_movie_id"))
    cols = [
        "rating_id",
        "user_id",
        "rating",
        "rating_time",
        F.col("_dim_movie_id").alias("movie_id"),
        "title",
        "genres",
        "release_year",
    ]
    if "rating_month" in fact.columns:
        cols.append("rating_month")
    return joined.select(*cols)


def movie_genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per genre token of each movie: ``movie_id, position`` (1-based) ``, genre``."""
    from cinestar.functions import genre_tokens

    return movies.select("movie_id", F.posexplode(genre_tokens("genres")).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre"
    )


def movie_release_years(movies: DataFrame) -> DataFrame:
    """``movie_id, title, release_year`` for each movie."""
    return movies.select("movie_id", "title", release_year("title").alias("release_year"))
