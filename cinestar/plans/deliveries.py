"""Adding zipped deliveries to the published warehouse, and finding the months that they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.operators import clean
from cinestar.plans.warehouse import Warehouse, refresh_warehouse
from cinestar.session import stored
from cinestar.sinks import files
from cinestar.sources.archives import movie_records, rating_chunks
from cinestar.sources.csv_fields import movie_rows, parse_rating_lines, rating_lines, require_wellformed

#: Archives whose rows are part of a published warehouse.
LEDGER = "loaded_archives"

#: Additions that readers may have to put together.
MOST_PARTS = 20


def staged_archives(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Movie and rating rows of all archives, each with its ``delivery``; a malformed rating line raises."""
    parsed = stored(parse_rating_lines(rating_lines(rating_chunks(archives))), "parsed-ratings")
    require_wellformed(parsed)
    movies = movie_rows(movie_records(archives)).withColumnRenamed("path", "delivery")
    return movies, parsed.select("user_id", "movie_id", "rating", "rating_timestamp", F.col("path").alias("delivery"))


def add_deliveries(warehouse: Warehouse, archives: DataFrame) -> int:
    """Publish the warehouse with the rows of archives it lacks; return how many there were.

    ``archives`` are known by their ``path``, so each is added once, however often this runs. Only the rows
    that they add to each layer are written, under the same checks as a refresh; a failure leaves the
    published warehouse as it was. After ``MOST_PARTS`` additions all layers are built again as one.
    """
    snapshot = warehouse.current()
    new = archives
    if files.exists(files.join(snapshot, LEDGER)):
        new = archives.join(warehouse.table(LEDGER).select("path"), "path", "left_anti")
    names = stored(new.select("path").distinct(), "new-archives")
    count = names.count()
    if count or new is archives:  # without a ledger, the staging tables don't tell deliveries apart yet
        movies, ratings = staged_archives(new)
        extend = len(warehouse.parts()) <= MOST_PARTS
        if not extend:
            movies, ratings = [warehouse.table(f"staging_{t}").unionByName(more) for t, more in (("movies", movies), ("ratings", ratings))]
            names = warehouse.table(LEDGER).select("path").union(names)
        refresh_warehouse(warehouse.spark, movies, ratings, warehouse.root, warehouse.built_from(), {LEDGER: names}, extend)
    return count


def changed_months(warehouse: Warehouse, before: dt.date) -> DataFrame:
    """``window_id, window_start, window_end`` of the months before ``before`` that deliveries changed.

    These hold a clean rating of a clean movie where either came with a delivery; so an old rating counts
    whose movie only arrived with one.
    """
    known = warehouse.movies().select("movie_id")
    delivered = clean.clean_movies(warehouse.table("staging_movies").where("delivery is not null")).select("movie_id")
    rated = clean.clean_ratings(warehouse.table("staging_ratings").where("delivery is not null"))
    of_ratings = rated.join(known, "movie_id", "left_semi").select(F.trunc("rating_time", "month").alias("month"))
    of_movies = warehouse.fact().join(delivered, "movie_id", "left_semi").select("rating_month")
    months = of_ratings.union(of_movies).distinct().where(F.col("month") < F.lit(before))
    return months.select(F.date_format("month", "yyyy-MM-dd").alias("window_id"), F.col("month").alias("window_start"), F.add_months("month", 1).alias("window_end"))
